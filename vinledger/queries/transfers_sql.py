"""DuckDB SQL equivalents of the queries in `transfers` that do not parse uploaded files."""

from vinledger.queries.cleaning_sql import WEB_PRODUCTS_GATED
from vinledger.queries.linking_sql import CONSOLIDATED_PRODUCTS
from vinledger.queries.pricing_sql import FIRST_SEEN_SCORES, RANKED_SCORES
from vinledger.queries.sql_fragments import union_queries
from vinledger.schemas import COLUMNS


def _empty_as_null(*columns: str) -> str:
    return ", ".join(f"nullif({name}, '') AS {name}" for name in columns)


STAGED_TABLE_MANIFEST = union_queries(*(f"""
        SELECT '{source}' AS source_name, count(*) AS row_count, {len(columns)} AS column_count,
               {list(columns)} AS column_names
        FROM {source}_export
        """ for source, columns in COLUMNS.items()))

SEGMENT_CSV_LINES = f"""
SELECT *, row_number() OVER (PARTITION BY segment ORDER BY unit_price DESC, product_id) AS line_no
FROM ({RANKED_SCORES})
"""

SEGMENT_CSV_LINES_WITH_BOM = (
    f"SELECT *, true AS file_has_bom FROM ({FIRST_SEEN_SCORES})"
)

WEB_PRODUCT_CSV_LINES = f"""
SELECT * REPLACE ({_empty_as_null(*(name for name in COLUMNS["web"] if name != "total_sales"))})
FROM ({WEB_PRODUCTS_GATED})
"""

CONSOLIDATED_WORKBOOK_LINES = f"""
SELECT * REPLACE (
    {_empty_as_null("post_status", "tax_status", "tax_class")},
    {_empty_as_null("post_date", "post_modified", "post_name")}
), row_number() OVER (ORDER BY product_id) AS line_no
FROM ({CONSOLIDATED_PRODUCTS})
"""
