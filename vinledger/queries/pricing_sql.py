"""DuckDB SQL equivalents of the queries in `pricing`."""

from vinledger.queries.cleaning_sql import (
    CLEAN_ERP,
    FIRST_SEEN_SOURCES,
    GATED_SOURCES,
    RANKED_SOURCES,
    TYPED_ERP_ROWS,
)
from vinledger.queries.linking_sql import CONSOLIDATED_PRODUCTS, SOURCE_JOIN
from vinledger.queries.sql_fragments import (
    exceeds,
    fenced_scores,
    segment,
    union_queries,
    stripped,
    timestamp,
    with_ctes,
)

PRODUCT_REVENUE = f"""
SELECT product_id, sku, post_title, price AS unit_price, total_sales AS quantity_sold,
       price * total_sales AS revenue
FROM ({CONSOLIDATED_PRODUCTS}) WHERE price >= 0 AND total_sales >= 0
"""

RANKED_SCORES = f"""
SELECT * EXCLUDE (above_z, above_fence)
FROM ({fenced_scores(PRODUCT_REVENUE, "unit_price", "unit_price > 0")})
"""

_FIRST_SEEN_REVENUE = with_ctes(
    f"""
    SELECT product_id, id_web, sku, post_title, post_status, onsale_web, price, stock_quantity,
           stock_status, total_sales, average_rating, rating_count, post_date, post_modified,
           price * total_sales AS revenue
    FROM {SOURCE_JOIN} WHERE price >= 0 AND total_sales >= 0
    """,
    **FIRST_SEEN_SOURCES,
)

FIRST_SEEN_SCORES = f"""
SELECT * EXCLUDE (mean_price, stddev_price, q1, q3, iqr, upper_fence)
FROM ({fenced_scores(_FIRST_SEEN_REVENUE, "price")})
"""

GATED_SCORES = with_ctes(
    f"SELECT *, {segment(exceeds('z_score', '2'))} AS segment FROM standardized",
    **GATED_SOURCES,
    standardized=f"""
    SELECT product_id, sku, post_title, price, total_sales, price * total_sales AS revenue,
           (price - avg(price) OVER ()) / nullif(stddev_samp(price) OVER (), 0) AS z_score
    FROM {SOURCE_JOIN}
    """,
)

_SCORES_BY_PRESET = {
    "ranked": RANKED_SCORES,
    "first_seen": FIRST_SEEN_SCORES,
    "gated": GATED_SCORES,
}
_SOURCES_BY_PRESET = {
    "ranked": RANKED_SOURCES,
    "first_seen": FIRST_SEEN_SOURCES,
    "gated": GATED_SOURCES,
}


def _price_statistics(preset: str, price_expr: str) -> str:
    return f"""
    SELECT '{preset}' AS preset, count(price) AS price_count, avg(price) AS mean_price,
           stddev_pop(price) AS stddev_pop, stddev_samp(price) AS stddev_samp,
           quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3, q3 - q1 AS iqr,
           q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
    FROM (SELECT {price_expr} AS price FROM ({_SCORES_BY_PRESET[preset]}))
    """


def _run_summary(preset: str) -> str:
    return with_ctes(
        f"""
        SELECT '{preset}' AS preset, (SELECT count(*) FROM erp) AS erp_clean_rows,
               (SELECT count(*) FROM web) AS web_clean_rows,
               (SELECT count(*) FROM {SOURCE_JOIN}) AS valid_links,
               (SELECT count(*) FROM {SOURCE_JOIN}) AS consolidated_rows,
               coalesce(sum(revenue), 0) AS total_revenue,
               count(*) FILTER (segment = 'PREMIUM') AS premium_count,
               count(*) FILTER (segment = 'ORDINAIRE') AS ordinary_count
        FROM scored
        """,
        **_SOURCES_BY_PRESET[preset],
        scored=_SCORES_BY_PRESET[preset],
    )


PREMIUM_PRODUCTS = f"""
FROM ({RANKED_SCORES}) WHERE segment = 'PREMIUM' ORDER BY unit_price DESC, product_id
"""

REVENUE_BY_PRODUCT_FIRST_SEEN = f"""
SELECT product_id, post_title, price AS unit_price, total_sales AS quantity_sold, revenue,
       row_number() OVER (ORDER BY revenue DESC, product_id) AS line_no
FROM ({_FIRST_SEEN_REVENUE})
"""

SHARED_SKU_REVENUE = f"""
SELECT sku, count(*) AS products, min(product_id) AS first_product_id,
       min(quantity_sold) AS quantity_sold, min(unit_price) AS min_price,
       max(unit_price) AS max_price, sum(revenue) AS reported_revenue,
       sum(revenue) FILTER (place > 1) AS least_overstatement
FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY unit_price DESC) AS place
    FROM ({PRODUCT_REVENUE})
) GROUP BY sku HAVING products > 1
"""

_DAY_FIRST_TO_ISO = (
    rf"regexp_replace({stripped('post_date')}, '^(\d\d)/(\d\d)/(\d{{4}}) (\d\d:\d\d)$',"
    r" '\3-\2-\1 \4:00')"
)

STOCK_COVER = with_ctes(
    """
    SELECT *, nullif(greatest(DATE '2024-12-15' - listed_on, 0), 0)::INT AS days_listed,
           CASE WHEN total_sales > 0 THEN stock_units::DOUBLE * days_listed / total_sales
           END AS cover_days
    FROM pooled
    """,
    pooled=f"""
    SELECT sku, sum(greatest(stock_quantity, 0))::BIGINT AS stock_units,
           sum(greatest(stock_quantity, 0) * greatest(price, 0)) AS stock_value, total_sales,
           ({timestamp(_DAY_FIRST_TO_ISO)})::DATE AS listed_on
    FROM ({CONSOLIDATED_PRODUCTS}) GROUP BY sku, total_sales, post_date
    """,
)

RECOVERABLE_PRICES = with_ctes(
    """
    SELECT lost.*, CASE WHEN total_sales >= 0 THEN price * total_sales END AS revenue
    FROM lost LEFT JOIN links USING (product_id) LEFT JOIN web ON id_web = sku
    """,
    **RANKED_SOURCES,
    retyped=f"""
    SELECT typed.*, cells.price AS raw_price, {stripped("cells.price")} AS amount
    FROM ({TYPED_ERP_ROWS}) typed JOIN erp_export cells USING (row_no)
    """,
    lost=r"""
    SELECT DISTINCT ON (product_id) product_id, row_no, raw_price,
           replace(regexp_extract(amount, '[0-9.,]+'), ',', '.')::DOUBLE AS price
    FROM retyped ANTI JOIN erp USING (product_id)
    WHERE regexp_full_match(amount, '[0-9]{1,9}([.,][0-9]{1,2})?[\s\pZ]*€?')
      AND product_id NOTNULL AND onsale_web NOTNULL
      AND stock_quantity NOTNULL AND stock_status NOTNULL
    ORDER BY row_no
    """,
)

REVENUE_BY_SEGMENT_AND_STOCK = with_ctes(
    """
    SELECT CASE grouping(segment, stock_status) WHEN 0 THEN 'detail' WHEN 1 THEN 'segment'
                ELSE 'total' END AS grain,
           coalesce(segment, 'ALL') AS segment, coalesce(stock_status, 'ALL') AS stock_status,
           count(*) AS products, coalesce(sum(quantity_sold), 0)::BIGINT AS units_sold,
           coalesce(sum(revenue), 0) AS revenue,
           sum(revenue) / (SELECT nullif(sum(revenue), 0) FROM scored) AS revenue_share
    FROM scored JOIN erp USING (product_id) GROUP BY ROLLUP (segment, stock_status)
    """,
    scored=RANKED_SCORES,
    erp=CLEAN_ERP,
)

REVENUE_CONCENTRATION = f"""
SELECT product_id, segment, revenue, row_number() OVER earlier AS revenue_rank,
       sum(revenue) OVER earlier AS running_revenue,
       sum(revenue) OVER earlier / nullif(sum(revenue) OVER (), 0) AS running_share
FROM ({RANKED_SCORES}) WINDOW earlier AS (ORDER BY round(revenue, 6) DESC, product_id)
"""

PRICE_STATISTICS = union_queries(
    _price_statistics("ranked", "nullif(unit_price, 0)"),
    _price_statistics("first_seen", "price"),
    _price_statistics("gated", "price"),
)

SEGMENT_COUNTS = f"""
SELECT count(*) FILTER (above_z) AS above_z_count,
       count(*) FILTER (above_fence) AS above_fence_count,
       count(*) FILTER (segment = 'PREMIUM') AS premium_count,
       count(*) FILTER (segment = 'ORDINAIRE') AS ordinary_count, count(*) AS total_count
FROM ({FIRST_SEEN_SCORES})
"""

RUN_SUMMARY_BY_PRESET = union_queries(*map(_run_summary, _SCORES_BY_PRESET))

PRESET_DISAGREEMENTS = with_ctes(
    """
    SELECT product_id,
           CASE WHEN r.segment || f.segment || g.segment IS NULL THEN 'presence'
                WHEN r.quantity_sold <> f.total_sales OR f.total_sales <> g.total_sales
                    THEN 'quantity'
                WHEN r.segment <> f.segment OR f.segment <> g.segment THEN 'segment'
           END AS difference,
           r.revenue AS ranked_revenue, f.revenue AS first_seen_revenue, g.revenue AS gated_revenue,
           r.segment AS ranked_segment, f.segment AS first_seen_segment, g.segment AS gated_segment
    FROM ranked r FULL JOIN first_seen f USING (product_id) FULL JOIN gated g USING (product_id)
    WHERE difference IS NOT NULL
    """,
    **_SCORES_BY_PRESET,
)

_VINTAGES = f"""
SELECT product_id, unit_price, segment AS overall_segment,
       [run FOR run IN regexp_extract_all(post_title, '[0-9]+')
            IF len(run) = 4 AND run BETWEEN '1900' AND '2099'][-1]::INTEGER AS vintage
FROM ({RANKED_SCORES})
"""

SEGMENTS_WITHIN_VINTAGE = f"""
SELECT product_id, vintage, unit_price, z_score, upper_fence, segment AS vintage_segment,
       overall_segment
FROM ({fenced_scores(_VINTAGES, "unit_price", "unit_price > 0", by="vintage")})
"""

THRESHOLD_SENSITIVITY = f"""
SELECT z_threshold, fence_factor, count(product_id) AS premium_count,
       coalesce(sum(revenue), 0) AS premium_revenue, min(unit_price) AS lowest_premium_price
FROM (
    SELECT z_threshold, unnest([1, 1.5, 3]::DOUBLE[]) AS fence_factor
    FROM (SELECT unnest([1.5, 2, 2.5, 3]::DOUBLE[]) AS z_threshold)
) LEFT JOIN ({RANKED_SCORES})
    ON {exceeds("z_score", "z_threshold")} AND {exceeds("unit_price", "q3 + fence_factor * iqr")}
GROUP BY z_threshold, fence_factor
"""

EVENT_VALUE_OUTLIERS = f"""
SELECT event_id, event_type, value, z_score, upper_fence
FROM ({fenced_scores("FROM events WHERE isfinite(value)", "value")}) WHERE segment = 'PREMIUM'
"""
