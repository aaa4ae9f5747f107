"""DuckDB batch SQL equivalents of the final results of the jobs in `streams`."""

from vinledger.queries import cleaning_sql
from vinledger.queries.pricing_sql import RANKED_SCORES
from vinledger.queries.sql_fragments import IS_LATE, exceeds, union_queries, with_ctes
from vinledger.schemas import COLUMNS


def _hourly_metrics(source: str, query: str, key: str) -> str:
    return f"""
    SELECT '{source}' AS source_name, date_trunc('hour', received_at) AS window_start,
           count(*) AS row_count, count(*) - count({key}) AS missing_key_rows,
           count(*) FILTER ({IS_LATE}) AS late_rows
    FROM (SELECT DISTINCT * FROM ({query})) GROUP BY window_start
    """


ERP_INTAKE = f"""
SELECT DISTINCT row_no, export_month, {", ".join(COLUMNS["erp"])},
       row_no IN (SELECT row_no {cleaning_sql.valid_erp("erp_monthly")}) AS accepted,
       {IS_LATE} AS late
FROM ({cleaning_sql.typed_erp("erp_monthly")})
"""

WEB_WINNERS = f"""
SELECT DISTINCT ON (sku) sku, export_month, row_no, post_title, post_status, total_sales
{cleaning_sql.valid_web("web_monthly")}
ORDER BY export_month DESC, {cleaning_sql.WEB_DEDUP_ORDER}
"""

DELIVERY_METRICS = union_queries(
    _hourly_metrics("erp", cleaning_sql.typed_erp("erp_monthly"), "product_id"),
    _hourly_metrics("web", cleaning_sql.typed_web("web_monthly"), "sku"),
    _hourly_metrics("link", cleaning_sql.typed_links("link_monthly"), "product_id"),
)

PREMIUM_ALERTS = with_ctes(
    f"""
    SELECT DISTINCT row_no, export_month, product_id, price, arrivals.z_score,
           segment AS base_segment
    FROM arrivals LEFT JOIN base USING (product_id)
    WHERE {exceeds("arrivals.z_score", "2")}
      AND {exceeds("price", "SELECT max(upper_fence) FROM base")}
    """,
    base=RANKED_SCORES,
    arrivals=f"""
    SELECT *, (price - (SELECT max(mean_price) FROM base))
              / (SELECT nullif(max(stddev_price), 0) FROM base) AS z_score
    {cleaning_sql.valid_erp("erp_monthly")}
    """,
)
