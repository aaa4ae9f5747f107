"""DuckDB reference SQL for the queries in `cleaning`."""

from vinledger.queries.sql_fragments import (
    integer,
    names_where,
    number,
    union_queries,
    stripped,
    timestamp,
    trimmed,
)
from vinledger.schemas import COLUMNS, ERP_VALUE_COLUMNS, WEB_VALUE_COLUMNS

_ERP_COLUMNS = ", ".join(COLUMNS["erp"])
_WEB_COLUMNS = ", ".join(["sku", *WEB_VALUE_COLUMNS])
_ALL_WEB_COLUMNS = ", ".join(COLUMNS["web"])
_WEB_REQUIRED = ("sku", "post_title", "total_sales")

WEB_DEDUP_ORDER = "post_status IS DISTINCT FROM 'publish', total_sales DESC, row_no"


def _all_not_null(*columns: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def _nullify_nan(column: str) -> str:
    return f"CASE WHEN lower({stripped(column)}) NOT IN ('', 'nan') THEN {stripped(column)} END"


def _nullify_placeholders(column: str) -> str:
    text = stripped(column)
    return f"CASE WHEN {text} NOT IN ('', 'nan', 'None', '<NA>') THEN {text} END"


def _first(query: str, partition_by: str, order_by: str = "row_no") -> str:
    return f"FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def typed_erp(
    table: str, status_expr: str = f"nullif({trimmed('stock_status')}, '')"
) -> str:
    """Build a query that casts the columns of an ERP table."""
    return f"""
    SELECT * REPLACE (
        {integer("product_id")} AS product_id, {integer("onsale_web")} AS onsale_web,
        {number("price")} AS price, {integer("stock_quantity")} AS stock_quantity,
        {status_expr} AS stock_status
    ) FROM {table}
    """


def typed_web(table: str) -> str:
    """Build a query that casts the five main columns of a web table."""
    return f"""
    SELECT * REPLACE (
        nullif({trimmed("sku")}, '') AS sku, nullif({trimmed("post_title")}, '') AS post_title,
        {trimmed("post_status")} AS post_status, {trimmed("post_type")} AS post_type,
        {integer("total_sales")} AS total_sales
    ) FROM {table}
    """


def typed_links(
    table: str, id_web_expr: str = f"nullif({trimmed('id_web')}, '')"
) -> str:
    """Build a query that casts the columns of a link table."""
    return f"""
    SELECT * REPLACE ({integer("product_id")} AS product_id, {id_web_expr} AS id_web) FROM {table}
    """


def valid_erp(table: str) -> str:
    """Build a query that selects the complete rows of an ERP table."""
    return f"FROM ({typed_erp(table)}) WHERE {_all_not_null(*COLUMNS['erp'])}"


def valid_web(table: str) -> str:
    """Build a query that selects the complete product rows of a web table."""
    return f"FROM ({typed_web(table)}) WHERE post_type = 'product' AND {_all_not_null(*_WEB_REQUIRED)}"


def _complete_links(table: str) -> str:
    return f"FROM ({typed_links(table)}) WHERE {_all_not_null(*COLUMNS['link'])}"


def _rejected(
    source: str, query: str, required: tuple[str, ...], order_by: str, row_filter: str
) -> str:
    return f"""
    SELECT '{source}' AS source_name, row_no,
           CASE WHEN NOT wanted THEN 'not_product' WHEN NOT valid THEN 'incomplete'
                ELSE 'duplicate_key' END AS reason,
           {names_where(**{name: f"wanted AND {name} IS NULL" for name in required})}
               AS bad_columns,
           CASE WHEN valid THEN first(row_no) OVER rivals END AS kept_row_no
    FROM (SELECT *, {row_filter} AS wanted, wanted AND {_all_not_null(*required)} AS valid FROM ({query}))
    WINDOW rivals AS (PARTITION BY valid, {required[0]} ORDER BY {order_by})
    QUALIFY kept_row_no IS DISTINCT FROM row_no
    """


TYPED_ERP_ROWS = f"""
SELECT row_no, {_ERP_COLUMNS}, NOT ({_all_not_null(*COLUMNS["erp"])}) AS incomplete
FROM ({typed_erp("erp_export")})
"""

TYPED_WEB_ROWS = f"""
SELECT *, NOT ({_all_not_null(*_WEB_REQUIRED)}) AS incomplete FROM (
    SELECT row_no, {_nullify_nan("sku")} AS sku, {_nullify_nan("post_title")} AS post_title,
           {_nullify_nan("post_status")} AS post_status, {_nullify_nan("post_type")} AS post_type,
           {_nullify_nan("post_name")} AS post_name, {number("total_sales")} AS total_sales,
           {number("average_rating")} AS average_rating, {integer("rating_count")} AS rating_count,
           {timestamp("post_date")} AS post_date, {timestamp("post_modified")} AS post_modified
    FROM web_export
)
"""

CLEAN_ERP = f"SELECT {_ERP_COLUMNS} {_first(valid_erp('erp_export'), 'product_id')}"

CLEAN_WEB = f"""
SELECT * REPLACE (
    {number("average_rating")} AS average_rating, {integer("rating_count")} AS rating_count
) FROM (SELECT {_WEB_COLUMNS} {_first(valid_web("web_export"), "sku", WEB_DEDUP_ORDER)})
"""

CLEAN_LINKS = (
    f"SELECT product_id, id_web {_first(_complete_links('link_export'), 'product_id')}"
)

CLEAN_ERP_BY_MONTH = _first(valid_erp("erp_monthly"), "export_month, product_id")
CLEAN_WEB_BY_MONTH = _first(
    valid_web("web_monthly"), "export_month, sku", WEB_DEDUP_ORDER
)
CLEAN_LINKS_BY_MONTH = _first(
    _complete_links("link_monthly"), "export_month, product_id"
)

CLEAN_ERP_FIRST_SEEN = f"""
SELECT {_ERP_COLUMNS} FROM ({_first(typed_erp("erp_export", _nullify_nan("stock_status")), "product_id")})
WHERE {_all_not_null(*COLUMNS["erp"])}
"""

CLEAN_WEB_FIRST_SEEN = f"""
SELECT * EXCLUDE (row_no, incomplete)
FROM ({_first(f"FROM ({TYPED_WEB_ROWS}) WHERE post_type = 'product'", "sku")}) WHERE NOT incomplete
"""

CLEAN_LINKS_FIRST_SEEN = f"""
SELECT product_id, id_web
FROM ({_first(typed_links("link_export", _nullify_nan("id_web")), "product_id")})
WHERE {_all_not_null(*COLUMNS["link"])}
"""

WEB_PRODUCTS_GATED = f"""
SELECT * REPLACE (
    {_nullify_placeholders("sku")} AS sku, {_nullify_placeholders("post_title")} AS post_title,
    'product' AS post_type, {number("total_sales")} AS total_sales
) FROM web_export WHERE {stripped("web_export.post_type")} = 'product'
"""

CLEAN_WEB_GATED = f"""
SELECT {_ALL_WEB_COLUMNS}
{_first(f"FROM ({WEB_PRODUCTS_GATED}) WHERE {_all_not_null(*_WEB_REQUIRED)}", "sku", WEB_DEDUP_ORDER)}
"""

CLEAN_LINKS_GATED = (
    f"SELECT product_id, {stripped('id_web')} AS id_web FROM ({CLEAN_LINKS})"
)

RANKED_SOURCES = {"erp": CLEAN_ERP, "web": CLEAN_WEB, "links": CLEAN_LINKS}
GATED_SOURCES = {"erp": CLEAN_ERP, "web": CLEAN_WEB_GATED, "links": CLEAN_LINKS_GATED}
FIRST_SEEN_SOURCES = {
    "erp": CLEAN_ERP_FIRST_SEEN,
    "web": CLEAN_WEB_FIRST_SEEN,
    "links": CLEAN_LINKS_FIRST_SEEN,
}

REJECTED_ROWS = union_queries(
    _rejected("erp", typed_erp("erp_export"), COLUMNS["erp"], "row_no", "true"),
    _rejected("link", typed_links("link_export"), COLUMNS["link"], "row_no", "true"),
    _rejected(
        "web",
        typed_web("web_export"),
        _WEB_REQUIRED,
        WEB_DEDUP_ORDER,
        "post_type IS NOT DISTINCT FROM 'product'",
    ),
)

CONFLICTING_DUPLICATES = f"""
SELECT product_id, count(*) AS row_count, count(DISTINCT ({", ".join(ERP_VALUE_COLUMNS)})) AS versions,
       {names_where(**{name: f"count(DISTINCT {name}) > 1" for name in ERP_VALUE_COLUMNS})}
           AS differing_columns,
       min(price) AS min_price, max(price) AS max_price, arg_min(price, row_no) AS kept_price
FROM ({valid_erp("erp_export")}) GROUP BY product_id HAVING versions > 1
"""

DISTINCT_WEB_ROWS = f"""
SELECT min(row_no) AS row_no, {_ALL_WEB_COLUMNS}, count(*) AS copies FROM web_export GROUP BY {_ALL_WEB_COLUMNS}
"""
