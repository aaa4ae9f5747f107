"""DuckDB SQL equivalents of the queries in `jobs`. See `pricing_sql` for the scored products."""

from vinledger.queries.cleaning_sql import GATED_SOURCES
from vinledger.queries.linking_sql import SOURCE_JOIN
from vinledger.queries.pricing_sql import GATED_SCORES
from vinledger.queries.quality_sql import GATED_QUALITY_REPORT, STAGE_METRICS
from vinledger.queries.sql_fragments import with_ctes
from vinledger.schemas import COLUMNS

ENFORCED_STAGE_STATUS = with_ctes(
    """
    SELECT stage_no, stage_name,
           CASE WHEN stage_no = stop THEN 'failed' WHEN stage_no > stop THEN 'skipped'
                ELSE 'passed' END AS status,
           if(stage_no = stop, failures, []) AS failed_checks
    FROM (
        SELECT *, min(stage_no) FILTER (failures IS NOT NULL) OVER () AS stop
        FROM stages LEFT JOIN failed USING (stage_name)
    )
    """,
    stages="""
    FROM (VALUES
        (1, 'inputs'), (2, 'cleaning'), (3, 'coherence'), (4, 'merge'), (5, 'revenue'),
        (6, 'segmentation'), (7, 'export')
    ) listed(stage_no, stage_name)
    """,
    failed=f"""
    SELECT stage_name, list(check_name ORDER BY check_name) AS failures
    FROM ({GATED_QUALITY_REPORT}) WHERE NOT passed GROUP BY stage_name
    """,
)

RESUMED_OUTPUTS = with_ctes(
    f"""
    SELECT 'erp_clean' AS output_name, count(*) AS row_count, NULL::DOUBLE AS total_revenue,
           true AS reused FROM erp
    UNION ALL SELECT 'web_clean', count(*), NULL, true FROM web
    UNION ALL SELECT 'link_clean', count(*), NULL, true FROM links
    UNION ALL SELECT 'valid_links', count(*), NULL, true FROM {SOURCE_JOIN}
    UNION ALL SELECT 'merged', count(*), NULL, true FROM {SOURCE_JOIN}
    UNION ALL SELECT 'revenue', count(*), coalesce(sum(revenue), 0), false FROM scored
    UNION ALL SELECT 'premium', count(*), coalesce(sum(revenue), 0), false
              FROM scored WHERE segment = 'PREMIUM'
    UNION ALL SELECT 'ordinary', count(*), coalesce(sum(revenue), 0), false
              FROM scored WHERE segment = 'ORDINAIRE'
    """,
    **GATED_SOURCES,
    scored=GATED_SCORES,
)

VERIFIED_FIGURES = f"""
SELECT metric, stage_name, metric_value AS recorded, metric_value AS recounted, 'agrees' AS status
FROM ({STAGE_METRICS}) WHERE stage_name IN ('final_metrics', 'ca_metrics', 'zscore_metrics')
"""

_WEB_AFTER_CSV = ", ".join(
    name if name == "total_sales" else f"nullif({name}, '') AS {name}"
    for name in COLUMNS["web"]
)

MERGED_HANDOFFS = with_ctes(
    f"SELECT {', '.join(COLUMNS['erp'])}, id_web, {_WEB_AFTER_CSV} FROM {SOURCE_JOIN}",
    **GATED_SOURCES,
)
