"""DuckDB reference SQL for the queries in `audits`."""

from vinledger.queries.quality_sql import DASHBOARD_LINES
from vinledger.queries.sql_fragments import with_ctes

_RUNS = "SELECT DISTINCT shop_id, run_month FROM audit_records"


def _metric_value(stage: str, metric: str) -> str:
    return f"max(metric_value) FILTER (stage_name = '{stage}' AND metric = '{metric}')"


AUDIT_FIGURES = with_ctes(
    """
    SELECT shop_id, run_month, stage_name, metric, figure::DOUBLE AS metric_value, attempt
    FROM members WHERE json_type(figure) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    """,
    counted="""
    FROM audit_records
    WHERE CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'OBJECT' END
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, run_month, stage_name ORDER BY attempt DESC, record_id DESC
    ) = 1
    """,
    members="""
    SELECT *, coalesce(member -> '$.rows', member) AS figure FROM (
        SELECT *, unnest(json_keys(json_text)) AS metric, unnest(json_text -> '$.*') AS member
        FROM counted
    )
    """,
)

AUDIT_SUMMARY_DOCUMENTS = with_ctes(
    """
    SELECT shop_id, run_month,
           list({metric: label, expected: expected, actual: metric_value} ORDER BY line_no)
               AS comparison,
           (count(*) - count(metric_value))::INTEGER AS missing_figures,
           to_json({
               comparison: comparison,
               actual: map(list(label ORDER BY line_no), list(metric_value ORDER BY line_no))
           })::VARCHAR AS summary_json
    FROM (SELECT *, unnest((SELECT list(lines) FROM lines), recursive := true) FROM runs)
    LEFT JOIN figures USING (shop_id, run_month, stage_name, metric)
    GROUP BY shop_id, run_month
    """,
    runs=_RUNS,
    lines=DASHBOARD_LINES,
    figures=AUDIT_FIGURES,
)

AUDIT_GATE_REPLAY = with_ctes(
    """
    SELECT *, CASE inputs_ok AND erp_links_ok AND web_links_ok AND segments_ok AND variance_ok
                   WHEN true THEN 'passed' WHEN false THEN 'failed' ELSE 'incomplete' END AS verdict
    FROM gates
    """,
    gates=f"""
    SELECT shop_id, run_month,
           count(*) FILTER (stage_name = 'input_manifest' AND metric_value > 0
                            AND metric IN ('erp.xlsx', 'web.xlsx', 'liaison.xlsx'))
               = 3 AS inputs_ok,
           {_metric_value("join_coherence", "bad_join_erp")} = 0 AS erp_links_ok,
           {_metric_value("join_coherence", "pct_bad_web")} <= 5 AS web_links_ok,
           {_metric_value("zscore_metrics", "premium_count")}
               + {_metric_value("zscore_metrics", "ordinary_count")}
               = {_metric_value("zscore_metrics", "total_count")} AS segments_ok,
           {_metric_value("zscore_metrics", "std_price")} <> 0 AS variance_ok
    FROM ({_RUNS}) LEFT JOIN ({AUDIT_FIGURES}) USING (shop_id, run_month)
    GROUP BY shop_id, run_month
    """,
)

AUDIT_METRIC_DRIFT = with_ctes(
    """
    SELECT now.shop_id, now.run_month, now.stage_name, now.metric, now.metric_value AS actual,
           earlier.run_month AS previous_month, earlier.metric_value AS expected,
           100 * (actual - expected) / nullif(abs(expected), 0) AS change_pct
    FROM figures now ASOF LEFT JOIN figures earlier
        ON now.shop_id = earlier.shop_id AND now.stage_name = earlier.stage_name
        AND now.metric = earlier.metric AND now.run_month > earlier.run_month
    """,
    figures=AUDIT_FIGURES,
)
