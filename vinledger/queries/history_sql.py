"""DuckDB SQL equivalents of the queries in `history`."""

from vinledger.queries import cleaning_sql
from vinledger.queries.sql_fragments import (
    IS_LATE,
    fenced_scores,
    names_where,
    with_ctes,
)
from vinledger.schemas import ERP_VALUE_COLUMNS, SOURCES

_VALUES = ", ".join(ERP_VALUE_COLUMNS)


def _join_previous_month(snapshots_sql: str, calendar_table: str) -> str:
    """Build SQL that full outer joins each monthly snapshot to the previous one by product.

    `calendar_table` defines the sequence of months. Its first month is excluded from the output.
    """
    return with_ctes(
        """
        SELECT export_month, product_id, old, new
        FROM (SELECT later AS export_month, product_id, snapshots AS old
              FROM snapshots JOIN steps ON export_month = earlier)
        FULL JOIN (SELECT export_month, product_id, snapshots AS new
                   FROM snapshots JOIN steps ON export_month = later)
        USING (export_month, product_id)
        """,
        snapshots=snapshots_sql,
        steps=f"""
        SELECT lag(export_month) OVER (ORDER BY export_month) AS earlier, export_month AS later
        FROM (SELECT DISTINCT export_month FROM {calendar_table}) QUALIFY earlier IS NOT NULL
        """,
    )


MONTHLY_REVENUE = with_ctes(
    """
    SELECT erp.export_month, product_id, sku, post_title, price AS unit_price,
           total_sales AS quantity_sold, price * total_sales AS revenue
    FROM erp JOIN links USING (export_month, product_id)
    JOIN web ON web.export_month = erp.export_month AND sku = id_web
    WHERE price >= 0 AND total_sales >= 0
    """,
    erp=cleaning_sql.CLEAN_ERP_BY_MONTH,
    web=cleaning_sql.CLEAN_WEB_BY_MONTH,
    links=cleaning_sql.CLEAN_LINKS_BY_MONTH,
)

MONTHLY_SCORES = f"""
SELECT * EXCLUDE (mean_price, stddev_price, q1, q3, iqr, above_z, above_fence)
FROM ({fenced_scores(MONTHLY_REVENUE, "unit_price", "unit_price > 0", by="export_month")})
"""

ERP_MASTER = f"""
SELECT *, bool_or(last_month IS NULL) OVER (PARTITION BY product_id) AS in_base FROM (
    SELECT *, NULL::DATE AS last_month FROM ({cleaning_sql.CLEAN_ERP})
    UNION ALL
    SELECT product_id, {_VALUES}, export_month FROM ({cleaning_sql.CLEAN_ERP_BY_MONTH})
) QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_month DESC NULLS LAST) = 1
"""

PRICE_HISTORY = with_ctes(
    """
    SELECT product_id, valid_from, lead(valid_from) OVER history AS valid_to, price,
           lag(price) OVER history AS previous_price, months_seen
    FROM runs WINDOW history AS (PARTITION BY product_id ORDER BY valid_from)
    """,
    numbered=f"""
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY export_month)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY export_month) AS run
    FROM ({cleaning_sql.CLEAN_ERP_BY_MONTH})
    """,
    runs="""
    SELECT product_id, price, min(export_month) AS valid_from, count(*)::INTEGER AS months_seen
    FROM numbered GROUP BY product_id, price, run
    """,
)

PRICE_SLIPS = f"""
SELECT export_month, product_id, row_no, price, median(price) OVER history AS usual_price,
       price / 10 ** round(log10(price / usual_price)) AS suggested_price
FROM ({cleaning_sql.CLEAN_ERP_BY_MONTH}) WHERE price > 0 WINDOW history AS (PARTITION BY product_id)
QUALIFY count(*) OVER history >= 3 AND suggested_price <> price
    AND round(greatest(suggested_price / usual_price, usual_price / suggested_price), 9) <= 1.5
"""

MONTHLY_CATALOG_CHANGES = f"""
SELECT export_month, product_id,
       CASE WHEN old.price IS NULL THEN 'added' WHEN new.price IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       {names_where(**{name: f"old.{name} <> new.{name}" for name in ERP_VALUE_COLUMNS})}
           AS changed_columns,
       old.price AS old_price, new.price AS new_price
FROM ({_join_previous_month(cleaning_sql.CLEAN_ERP_BY_MONTH, "erp_monthly")})
WHERE change_kind <> 'changed' OR len(changed_columns) > 0
"""

MONTHLY_REVENUE_FROM_COUNTERS = with_ctes(
    """
    SELECT now.export_month, product_id, sku, now.unit_price,
           now.quantity_sold - if(now.quantity_sold < old.quantity_sold, 0, old.quantity_sold)
               AS month_units,
           month_units * now.unit_price AS month_revenue,
           now.quantity_sold < old.quantity_sold AS counter_reset
    FROM priced now JOIN priced old USING (product_id, sku)
    WHERE now.export_month = old.export_month + INTERVAL 1 MONTH
    """,
    priced=MONTHLY_REVENUE,
)

SEGMENT_MIGRATION = f"""
SELECT export_month, coalesce(old.segment, 'ABSENT') AS from_segment,
       coalesce(new.segment, 'ABSENT') AS to_segment, count(*) AS products,
       count(*) FILTER (old.unit_price = new.unit_price) AS same_price_products,
       coalesce(sum(new.revenue), 0) AS revenue
FROM ({_join_previous_month(MONTHLY_SCORES, "snapshots")}) GROUP BY ALL
"""

_PUBLISHED_SCORES = with_ctes(
    f"FROM ({MONTHLY_SCORES})",
    **{
        f"{name}_monthly": f"FROM main.{name}_monthly WHERE NOT {IS_LATE}"
        for name in SOURCES
    },
)

LATE_ROW_CORRECTIONS = f"""
SELECT export_month, product_id,
       CASE WHEN p.sku IS NULL THEN 'insert' WHEN f.sku IS NULL THEN 'delete'
            WHEN (p.sku, p.unit_price, p.quantity_sold) <> (f.sku, f.unit_price, f.quantity_sold)
                THEN 'update'
            WHEN p.segment <> f.segment THEN 'relabel' END AS correction,
       p.revenue AS published_revenue, f.revenue AS final_revenue,
       p.segment AS published_segment, f.segment AS final_segment
FROM ({_PUBLISHED_SCORES}) p FULL JOIN ({MONTHLY_SCORES}) f USING (export_month, product_id)
WHERE correction IS NOT NULL
"""
