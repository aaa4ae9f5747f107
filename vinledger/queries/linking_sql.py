"""DuckDB SQL equivalents of the queries in `linking`."""

from vinledger.queries.cleaning_sql import (
    CLEAN_LINKS_BY_MONTH,
    CLEAN_WEB,
    GATED_SOURCES,
    RANKED_SOURCES,
)
from vinledger.queries.sql_fragments import stripped, with_ctes
from vinledger.schemas import ERP_VALUE_COLUMNS, WEB_VALUE_COLUMNS

SOURCE_JOIN = "erp JOIN links USING (product_id) JOIN web ON id_web = sku"


def _plain(key: str) -> str:
    return (
        rf"nullif(ltrim(regexp_replace(lower({stripped(key)}), '\.0$', ''), '0'), '')"
    )


CONSOLIDATED_PRODUCTS = with_ctes(
    f"SELECT product_id, id_web, sku, {', '.join(ERP_VALUE_COLUMNS + WEB_VALUE_COLUMNS)} FROM {SOURCE_JOIN}",
    **RANKED_SOURCES,
)

VALID_LINKS = with_ctes(
    f"SELECT product_id, id_web FROM {SOURCE_JOIN}", **RANKED_SOURCES
)

ORPHAN_LINKS = with_ctes(
    """
    SELECT *, product_id NOT IN (SELECT product_id FROM erp) AS missing_in_erp,
           id_web NOT IN (SELECT sku FROM web) AS missing_in_web
    FROM links WHERE missing_in_erp OR missing_in_web
    """,
    **RANKED_SOURCES,
)

ORPHAN_KEYS = with_ctes(
    """
    SELECT 'erp' AS side, product_id::VARCHAR AS key_text, count(*) AS link_rows
    FROM links ANTI JOIN erp USING (product_id) GROUP BY product_id
    UNION ALL
    SELECT 'web', id_web, count(*) FROM links ANTI JOIN web ON id_web = sku GROUP BY id_web
    """,
    **GATED_SOURCES,
)

LINK_COVERAGE = with_ctes(
    """
    SELECT *,
           ((20000 * bad_join_web + link_rows) // greatest(2 * link_rows, 1)) / 100 AS pct_bad_web,
           bad_join_erp = 0 AS erp_passed, pct_bad_web <= 5 AS web_passed
    FROM (
        SELECT (SELECT count(*) FROM links) AS link_rows,
               count(*) FILTER (side = 'erp') AS bad_join_erp,
               count(*) FILTER (side = 'web') AS bad_join_web
        FROM orphans
    )
    """,
    links=GATED_SOURCES["links"],
    orphans=ORPHAN_KEYS,
)

UNMATCHED_CATALOG_ENTRIES = with_ctes(
    """
    SELECT 'erp' AS side, product_id::VARCHAR AS key_text,
           if(product_id IN (SELECT product_id FROM links), 'broken_link', 'no_link') AS reason,
           price, NULL::BIGINT AS total_sales
    FROM erp ANTI JOIN matched USING (product_id)
    UNION ALL
    SELECT 'web', sku, if(sku IN (SELECT id_web FROM links), 'broken_link', 'no_link'),
           NULL, total_sales
    FROM web ANTI JOIN matched USING (sku)
    """,
    **RANKED_SOURCES,
    matched=f"SELECT product_id, sku FROM {SOURCE_JOIN}",
)

# Compares all orphan/SKU pairs. Levenshtein distance is byte-based, so this assumes ASCII keys.
ORPHAN_REPAIRS = with_ctes(
    """
    SELECT id_web, sku, if(orphans.plain = skus.plain, 'format', 'typo') AS match_kind, link_rows,
           count(*) OVER (PARTITION BY id_web) AS candidates
    FROM orphans JOIN skus ON orphans.plain = skus.plain OR levenshtein(id_web, sku) = 1
    """,
    **RANKED_SOURCES,
    skus=f"SELECT sku, {_plain('sku')} AS plain FROM web",
    orphans=f"""
    SELECT id_web, {_plain("id_web")} AS plain, count(*) AS link_rows
    FROM links ANTI JOIN web ON id_web = sku GROUP BY id_web
    """,
)

REPAIRED_LINKS = with_ctes(
    """
    SELECT product_id, id_web AS old_id_web, action, target AS new_id_web,
           CASE WHEN action = 'repaired' AND price >= 0 AND total_sales >= 0
                THEN price * total_sales END AS recovered_revenue
    FROM judged LEFT JOIN web ON target = sku
    """,
    **RANKED_SOURCES,
    repairs=ORPHAN_REPAIRS,
    candidates=f"""
    SELECT id_web, count(*) AS choices, min(sku) AS choice FROM repairs
    WHERE match_kind = 'format'
       OR id_web NOT IN (SELECT id_web FROM repairs WHERE match_kind = 'format')
          AND sku NOT IN (SELECT sku FROM {SOURCE_JOIN})
    GROUP BY id_web
    """,
    judged="""
    SELECT product_id, id_web, price,
           CASE WHEN price IS NULL THEN 'no_product'
                WHEN sku IS NOT NULL THEN 'kept'
                WHEN choices = 1 THEN 'repaired'
                WHEN choices > 1 THEN 'ambiguous' ELSE 'no_listing' END AS action,
           CASE action WHEN 'kept' THEN id_web WHEN 'repaired' THEN choice END AS target
    FROM links LEFT JOIN erp USING (product_id) LEFT JOIN candidates USING (id_web)
    LEFT JOIN web ON id_web = sku
    """,
)

DUPLICATE_LISTINGS = with_ctes(
    """
    SELECT sku, min(sku) OVER alike AS group_sku, count(*) OVER alike AS listings,
           (sum(total_sales) OVER alike)::BIGINT AS group_sales
    FROM worded WHERE len(words) > 0 WINDOW alike AS (PARTITION BY words) QUALIFY listings > 1
    """,
    web=CLEAN_WEB,
    worded=r"""
    SELECT *, list_sort(list_distinct(
        regexp_extract_all(strip_accents(lower(post_title)), '[\pL\p{Nd}]+')
    )) AS words FROM web
    """,
)

SHIFTED_LINKS = with_ctes(
    """
    SELECT export_month, product_id, id_web, row_no, previous_id_web, shift AS "offset",
           min(row_no) OVER together AS run_row_no, count(*) OVER together AS run_links
    FROM runs WHERE shift NOTNULL WINDOW together AS (PARTITION BY export_month, shift, run)
    QUALIFY run_links > 1
    """,
    links=f"""
    SELECT *, lag(id_web) OVER (PARTITION BY product_id ORDER BY export_month) AS previous_id_web
    FROM ({CLEAN_LINKS_BY_MONTH})
    """,
    compared="""
    SELECT *, row_number() OVER sheet AS line,
           CASE WHEN coalesce(id_web = previous_id_web, true) THEN NULL
                WHEN id_web = lag(previous_id_web) OVER sheet THEN -1
                WHEN id_web = lead(previous_id_web) OVER sheet THEN 1 END AS shift
    FROM links WINDOW sheet AS (PARTITION BY export_month ORDER BY row_no)
    """,
    runs="""
    SELECT *, line - rank() OVER (PARTITION BY export_month, shift ORDER BY line) AS run
    FROM compared
    """,
)

LINK_IDENTITY_GROUPS = f"""
WITH RECURSIVE pairs AS (SELECT DISTINCT product_id, id_web FROM ({CLEAN_LINKS_BY_MONTH})),
spokes AS (SELECT product_id, min(product_id) OVER (PARTITION BY id_web) AS hub FROM pairs),
steps(here, there) AS (SELECT product_id, hub FROM spokes UNION SELECT hub, product_id FROM spokes),
reached(product_id, origin) AS (
    SELECT hub, hub FROM spokes
    UNION
    SELECT there, origin FROM reached JOIN steps ON here = product_id WHERE there > origin
),
members AS (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id)
SELECT product_id, group_id, group_products, group_skus FROM members JOIN (
    SELECT group_id, count(DISTINCT product_id) AS group_products,
           count(DISTINCT id_web) AS group_skus
    FROM members JOIN pairs USING (product_id) GROUP BY group_id
) USING (group_id)
"""
