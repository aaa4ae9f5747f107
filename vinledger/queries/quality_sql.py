"""DuckDB SQL equivalents of the queries in `quality`."""

from collections.abc import Callable

from vinledger.queries import cleaning_sql
from vinledger.queries.linking_sql import (
    CONSOLIDATED_PRODUCTS,
    SOURCE_JOIN,
    LINK_COVERAGE,
)
from vinledger.queries.pricing_sql import GATED_SCORES, RANKED_SCORES
from vinledger.queries.sql_fragments import (
    integer,
    number,
    union_queries,
    stripped,
    timestamp,
    with_ctes,
)
from vinledger.schemas import COLUMNS, WEB_EXTRA_COLUMNS


def _count(table: str, condition: str = "true") -> str:
    return f"(SELECT count(*) FROM {table} WHERE {condition})"


def _count_duplicate_keys(table: str, key: str) -> str:
    return _count(f"(SELECT {key} FROM {table} GROUP BY {key} HAVING count({key}) > 1)")


def _count_nulls(table: str, *columns: str) -> str:
    return " + ".join(_count(table, f"{name} IS NULL") for name in columns)


def _missing_values(source: str, relation: str) -> str:
    return f"""
    SELECT '{source}' AS source_name, column_name, row_count - filled AS missing_count, row_count,
           (rank() OVER (ORDER BY filled))::INTEGER AS missing_rank
    FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (row_no))) FROM {relation})
        ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
    ) WHERE filled < row_count
    """


def _duplicates(source: str, key: str, condition: str = "true") -> str:
    table = f"{source}_export"
    return f"""
    SELECT '{source}' AS source_name, {_count(table)} AS row_count,
           {_count(table)} - {_count(f"(SELECT DISTINCT * EXCLUDE (row_no) FROM {table})")}
               AS identical_rows,
           count(*) FILTER (copies > 1) AS repeated_keys,
           coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
    FROM (SELECT count(*) AS copies FROM {table} WHERE {condition} GROUP BY {key})
    """


def _cast_failures(
    source: str, column: str, cast: Callable[[str], str], extra_metrics: str = ""
) -> str:
    return f"""
    SELECT '{source}' AS source_name, '{column}' AS column_name, count(cell) AS non_null_count,
           count(cell) - count(typed) AS lost_count, {extra_metrics}
           coalesce(
               (list(cell ORDER BY row_no) FILTER (cell IS NOT NULL AND typed IS NULL))[:10], []
           ) AS examples
    FROM (SELECT row_no, {column} AS cell, {cast(column)} AS typed FROM {source}_export)
    """


_WEB_PRODUCTS = f"""(
    SELECT typed.* EXCLUDE (incomplete), tax_status, tax_class, {", ".join(WEB_EXTRA_COLUMNS)}
    FROM ({cleaning_sql.TYPED_WEB_ROWS}) typed JOIN web_export USING (row_no)
    WHERE typed.post_type = 'product'
)"""

MISSING_VALUE_PROFILE = union_queries(
    *(_missing_values(source, f"{source}_export") for source in COLUMNS),
    _missing_values("web_products", _WEB_PRODUCTS),
)

DUPLICATE_SCAN = union_queries(
    _duplicates("erp", "product_id"),
    _duplicates("web", "sku", "post_type = 'product'"),
    _duplicates("link", "product_id"),
)

NUMERIC_COERCION_REPORT = union_queries(
    *(
        _cast_failures("erp", name, integer)
        for name in ("product_id", "onsale_web", "stock_quantity")
    ),
    *(_cast_failures("web", name, integer) for name in ("total_sales", "rating_count")),
    _cast_failures("erp", "price", number),
    _cast_failures("web", "average_rating", number),
    _cast_failures("link", "product_id", integer),
)

_DATE_METRICS = rf"""
count(try_strptime({stripped("cell")}, '%d/%m/%Y %H:%M'))
    FILTER (regexp_full_match({stripped("cell")}, '\d\d/\d\d/\d{{4}} \d\d:\d\d')
            AND NOT contains(cell, '/0000')) AS day_first_count,
min(typed) AS earliest, max(typed) AS latest,
"""

TIMESTAMP_COERCION_REPORT = with_ctes(
    "SELECT * EXCLUDE (source_name) FROM losses",
    losses=union_queries(
        _cast_failures("web", "post_date", timestamp, _DATE_METRICS),
        _cast_failures("web", "post_modified", timestamp, _DATE_METRICS),
    ),
)

RULE_VIOLATION_COUNTS = with_ctes(
    f"""
    FROM (VALUES
        ('negative_price', {_count("erp", "price < 0")}, {_count("erp")}),
        ('negative_stock', {_count("erp", "stock_quantity < 0")}, {_count("erp")}),
        ('negative_sales', {_count("web", "total_sales < 0")}, {_count("web")}),
        ('unusable_for_revenue', {_count(SOURCE_JOIN, "price < 0 OR total_sales < 0")}, {_count(SOURCE_JOIN)})
    ) rules(rule_name, violations, rows_checked)
    """,
    **cleaning_sql.RANKED_SOURCES,
)

_NAN_STATUS = f"lower({stripped('stock_status')}) IN ('', 'nan')"
_NAN_LINK = f"coalesce(lower({stripped('id_web')}), '') IN ('', 'nan')"

FIRST_SEEN_FINDINGS = with_ctes(
    f"""
    SELECT {_count("erp_rows", f"incomplete OR {_NAN_STATUS}")} AS erp_incomplete_rows,
           {_count("products", "incomplete")} AS web_incomplete_rows,
           {_count("link_rows", f"product_id ISNULL OR {_NAN_LINK}")} AS link_incomplete_rows,
           {_count("products")} AS web_product_rows,
           {_count("products")} - {_count("(SELECT DISTINCT sku FROM products)")}
               AS web_product_surplus_rows,
           {_count("links")} AS link_clean_rows,
           {_count("erp", "price < 0")} AS negative_price,
           {_count("erp", "stock_quantity < 0")} AS negative_stock,
           {_count("web", "total_sales < 0")} AS negative_sales,
           {_count("links ANTI JOIN erp USING (product_id)")} AS links_missing_in_erp,
           {_count("links ANTI JOIN web ON id_web = sku")} AS links_missing_in_web,
           {_count(SOURCE_JOIN, "price < 0 OR total_sales < 0")} AS unusable_for_revenue
    """,
    **cleaning_sql.FIRST_SEEN_SOURCES,
    erp_rows=cleaning_sql.TYPED_ERP_ROWS,
    link_rows=cleaning_sql.typed_links("link_export"),
    products=f"FROM ({cleaning_sql.TYPED_WEB_ROWS}) WHERE post_type = 'product'",
)

_SEVERITY = "if(check_name = 'erp_price_sign', 'warning', 'error') AS severity"
_UNLABELLED_COUNT = _count("scored", "segment NOT IN ('PREMIUM', 'ORDINAIRE')")

RAW_QUALITY_REPORT = with_ctes(
    f"""
    SELECT check_name, {_SEVERITY}, observed, observed = 0 AS passed FROM (VALUES
        ('erp_unique', {_count_duplicate_keys("erp", "product_id")}),
        ('web_unique', {_count_duplicate_keys("web", "sku")}),
        ('link_unique', {_count_duplicate_keys("links", "product_id")}),
        ('erp_price_filled', {_count_nulls("erp", "price")}),
        ('erp_price_sign', {_count("erp", "price < 0")}),
        ('web_products_only', {_count("web", "post_type NOT IN ('', 'product')")}),
        ('web_sku_filled', {_count_nulls("web", "sku")}),
        ('link_null_cells', {_count_nulls("links", "product_id", "id_web")}),
        ('link_in_erp', {_count("links ANTI JOIN erp USING (product_id)", "product_id NOTNULL")}),
        ('link_in_web', {_count("links ANTI JOIN web ON id_web = sku", "id_web NOTNULL")})
    ) checks(check_name, observed)
    """,
    erp=cleaning_sql.typed_erp("erp_export"),
    web=cleaning_sql.typed_web("web_export"),
    links=cleaning_sql.typed_links("link_export"),
)

RANKED_QUALITY_REPORT = with_ctes(
    f"""
    SELECT check_name, stage_name, {_SEVERITY}, observed, rows_checked, observed = 0 AS passed
    FROM (VALUES
        ('erp_unique', 'erp', {_count_duplicate_keys("erp", "product_id")}),
        ('erp_price_filled', 'erp', {_count_nulls("erp", "price")}),
        ('erp_price_sign', 'erp', {_count("erp", "price < 0")}),
        ('web_unique', 'web', {_count_duplicate_keys("web", "sku")}),
        ('web_products_only', 'web', {_count("web", "post_type <> 'product'")}),
        ('web_sku_filled', 'web', {_count_nulls("web", "sku")}),
        ('link_unique', 'link', {_count_duplicate_keys("links", "product_id")}),
        ('link_keys_filled', 'link', {_count("links", "product_id ISNULL OR id_web ISNULL")}),
        ('valid_in_erp', 'merge', {_count("resolved ANTI JOIN erp USING (product_id)")}),
        ('valid_in_web', 'merge', {_count("resolved ANTI JOIN web ON id_web = sku")}),
        ('same_count', 'merge', abs({_count("resolved")} - {_count(f"({CONSOLIDATED_PRODUCTS})")})),
        ('revenue_sign', 'scores', {_count("scored", "revenue < 0")}),
        ('segments_complete', 'scores', {_UNLABELLED_COUNT}),
        ('premium_rule', 'scores',
         {_count("scored", "segment = 'PREMIUM' AND (z_score <= 2 OR unit_price <= upper_fence)")})
    ) checks(check_name, stage_name, observed)
    JOIN (VALUES
        ('erp', {_count("erp")}), ('web', {_count("web")}), ('link', {_count("links")}),
        ('merge', {_count("resolved")}), ('scores', {_count("scored")})
    ) stages(stage_name, rows_checked) USING (stage_name)
    """,
    **cleaning_sql.RANKED_SOURCES,
    resolved="FROM links SEMI JOIN erp USING (product_id) SEMI JOIN web ON id_web = sku",
    scored=RANKED_SCORES,
)

_GATED_TABLES = {**cleaning_sql.GATED_SOURCES, "scored": GATED_SCORES}
_EMPTY_SOURCES = " + ".join(
    f"({_count(f'{source}_export')} = 0)::INTEGER" for source in COLUMNS
)

GATED_QUALITY_REPORT = with_ctes(
    f"""
    SELECT check_name, stage_name, observed::DOUBLE AS observed,
           CASE WHEN check_name = 'web_orphan_rate' THEN observed <= 5
                WHEN check_name IN ('merged_rows', 'price_deviation') THEN (observed > 0) IS TRUE
                ELSE observed = 0 END AS passed
    FROM (VALUES
        ('empty_sources', 'inputs', {_EMPTY_SOURCES}),
        ('missing_columns', 'inputs', 0),
        ('erp_unique', 'cleaning', {_count_duplicate_keys("erp", "product_id")}),
        ('web_unique', 'cleaning', {_count_duplicate_keys("web", "sku")}),
        ('link_unique', 'cleaning', {_count_duplicate_keys("links", "product_id")}),
        ('null_cells', 'cleaning', {_count_nulls("erp", *COLUMNS["erp"])}
                                   + {_count_nulls("web", "sku", "post_title", "total_sales")}
                                   + {_count_nulls("links", *COLUMNS["link"])}),
        ('erp_orphans', 'coherence', (SELECT bad_join_erp FROM coverage)),
        ('web_orphan_rate', 'coherence', (SELECT pct_bad_web FROM coverage)),
        ('merged_rows', 'merge', {_count("scored")}),
        ('null_product_ids', 'merge', {_count_nulls("scored", "product_id")}),
        ('negative_revenue', 'revenue', {_count("scored", "revenue < 0")}),
        ('price_deviation', 'segmentation', (SELECT stddev_samp(price) FROM scored)),
        ('segments_complete', 'segmentation', {_UNLABELLED_COUNT})
    ) checks(check_name, stage_name, observed)
    """,
    **_GATED_TABLES,
    coverage=LINK_COVERAGE,
)

STAGE_METRICS = with_ctes(
    f"""
    SELECT stage_name, metric, figure::DOUBLE AS metric_value FROM (VALUES
        ('erp_metrics', 'raw_rows', {_count("erp_export")}),
        ('erp_metrics', 'clean_rows', {_count("erp")}),
        ('erp_metrics', 'negative_price', {_count("erp", "price < 0")}),
        ('erp_metrics', 'negative_stock', {_count("erp", "stock_quantity < 0")}),
        ('web_metrics', 'raw_rows', {_count("web_export")}),
        ('web_metrics', 'products_rows_after_filter', {_count("products")}),
        ('web_metrics', 'clean_rows_after_dedup', {_count("web")}),
        ('liaison_metrics', 'raw_rows', {_count("link_export")}),
        ('liaison_metrics', 'clean_rows', {_count("links")}),
        ('valid_links', 'valid_rows', {_count(SOURCE_JOIN)}),
        ('final_metrics', 'rows_final', {_count(SOURCE_JOIN)}),
        ('ca_metrics', 'rows_used', {_count("scored")}),
        ('ca_metrics', 'ca_total',
         (SELECT coalesce(round(sum(revenue::DECIMAL(38, 8)), 2), 0)::DOUBLE FROM scored)),
        ('zscore_metrics', 'mean_price', (SELECT round(avg(price), 4) FROM scored)),
        ('zscore_metrics', 'std_price', (SELECT round(stddev_samp(price), 4) FROM scored)),
        ('zscore_metrics', 'premium_count', {_count("scored", "segment = 'PREMIUM'")}),
        ('zscore_metrics', 'ordinary_count', {_count("scored", "segment = 'ORDINAIRE'")}),
        ('zscore_metrics', 'total_count', {_count("scored")})
    ) figures(stage_name, metric, figure)
    """,
    **_GATED_TABLES,
    products=cleaning_sql.WEB_PRODUCTS_GATED,
)

DASHBOARD_LINES = """
FROM (VALUES
    (1, 'erp_after_dedup', 825::DOUBLE, 'erp_metrics', 'clean_rows'),
    (2, 'liaison_after_dedup', 825, 'liaison_metrics', 'clean_rows'),
    (3, 'web_after_cleaning', 1428, 'web_metrics', 'products_rows_after_filter'),
    (4, 'web_after_dedup', 714, 'web_metrics', 'clean_rows_after_dedup'),
    (5, 'merged_rows', 714, 'final_metrics', 'rows_final'),
    (6, 'ca_total', 70568.60, 'ca_metrics', 'ca_total'),
    (7, 'premium_count', 30, 'zscore_metrics', 'premium_count')
) lines(line_no, label, expected, stage_name, metric)
"""

GATED_DASHBOARD = f"""
SELECT label AS metric, expected, metric_value AS actual
FROM ({DASHBOARD_LINES}) JOIN ({STAGE_METRICS}) USING (stage_name, metric)
"""
