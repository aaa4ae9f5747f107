"""Run the audited job's validation and merge stages standalone on pre-cleaned CSV files.

Quality gate results are written to `gates/` in the output directory. The valid links, merged rows
and their audit records are published together under `exports/`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.functions.casts import to_double, to_long
from vinledger.operators import quality, rows
from vinledger.plans import gated_stages
from vinledger.plans.presets import GATED
from vinledger.runtime import Tables, run_in_parallel, materialize, materialize_all
from vinledger.schemas import COLUMNS
from vinledger.sources import files
from vinledger.sources.csv_files import write_csv
from vinledger.sources.exports import SourcePaths, read_sources
from vinledger.sources.json_files import write_metrics, write_reports
from vinledger.sources.publishing import publish

MERGED_COLUMNS = (*COLUMNS["erp"], "id_web", *COLUMNS["web"])

# All other columns pass through unchanged as strings.
_CASTS = {
    "erp": {
        "product_id": to_long,
        "onsale_web": to_long,
        "price": to_double,
        "stock_quantity": to_long,
    },
    "web": {"total_sales": to_double},
    "link": GATED.sources["link"].casts,
}


def run(
    spark: SparkSession, sources: SourcePaths, output_dir: str, enforce: bool = True
) -> DataFrame:
    """Validate and merge the three source files or directories, and return the merged rows.

    Columns are matched by exact name. Missing or uncastable values become null, which fails a
    quality gate if the column is required. With `enforce`, a failed gate raises `GateFailed`
    and nothing is published.
    """
    tables, gate_reports = _load_clean_tables(spark, sources), []

    def audit_stages(*stages: gated_stages.Stage) -> Tables:
        metrics_df = materialize(gated_stages.measure(tables, stages))
        gate_reports.append(metrics_df.select(F.inline("checks")).drop("rows_checked"))
        write_metrics(rows.union_all(gate_reports), files.join(output_dir, "gates"))
        if enforce:
            quality.enforce(gate_reports[-1])
        return gated_stages.audit_reports(metrics_df)

    audit_records = audit_stages(gated_stages.PRECLEANED_INPUTS, gated_stages.COHERENCE)
    tables |= materialize_all(gated_stages.MERGE.build(tables, ()))
    audit_records |= audit_stages(gated_stages.MERGE)
    merged = tables["merged"].select(*MERGED_COLUMNS)
    with publish(spark, output_dir) as exports_dir:
        run_in_parallel(
            spark,
            partial(
                write_csv, tables["valid_links"], files.join(exports_dir, "valid_links")
            ),
            partial(write_csv, merged, files.join(exports_dir, "merged")),
            partial(write_reports, audit_records, files.join(exports_dir, "audit")),
        )
    return merged


def _load_clean_tables(spark: SparkSession, sources: SourcePaths) -> Tables:
    tables = {}
    for source, df in read_sources(spark, sources).items():
        aligned_df = rows.add_missing_columns(df, COLUMNS[source]).select(
            *COLUMNS[source]
        )
        tables[f"{source}_clean"] = rows.apply_schema(aligned_df, _CASTS[source])
    return tables
