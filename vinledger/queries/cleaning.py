"""Type casting, validation and deduplication of the three exports."""

from pyspark.sql import DataFrame, SparkSession

from vinledger.operators import dedup
from vinledger.operators.rows import union_with_label
from vinledger.plans import cleaning
from vinledger.plans.presets import FIRST_SEEN, GATED, RANKED, Preset
from vinledger.queries.inputs import export, exports, resolve_output_dir
from vinledger.schemas import COLUMNS, ROW_NO_COL
from vinledger.sources import files
from vinledger.sources.tables import TableStore


def _load_typed_source(
    spark: SparkSession, data_dir: str, source: str, preset: Preset
) -> DataFrame:
    rules = preset.sources[source]
    typed_df = cleaning.cast_source_rows(export(spark, data_dir, source), rules)
    return typed_df.select(ROW_NO_COL, *rules.casts, "incomplete")


def _clean(
    spark: SparkSession, data_dir: str, source: str, preset: Preset
) -> DataFrame:
    raw_df = export(spark, data_dir, source)
    return cleaning.clean_source(raw_df, preset.sources[source]).drop(ROW_NO_COL)


def type_erp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ERP rows (unparsable values become null) and flag any with a null in the five fields."""
    return _load_typed_source(spark, data_dir, "erp", RANKED)


def type_web_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast web rows, converting placeholders to null and parsing dates; flag incomplete rows."""
    return _load_typed_source(spark, data_dir, "web", FIRST_SEEN)


def clean_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete ERP row per product. Negative prices and stock levels are kept."""
    return _clean(spark, data_dir, "erp", RANKED)


def clean_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one complete product row per SKU, preferring published rows, then highest sales."""
    return _clean(spark, data_dir, "web", RANKED)


def clean_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first link per product that has both keys. Products may share a SKU."""
    return _clean(spark, data_dir, "link", RANKED)


def clean_erp_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ERP row per product, dropping the product if that row is incomplete."""
    return _clean(spark, data_dir, "erp", FIRST_SEEN)


def clean_web_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first product row per SKU, dropping the SKU if that row is incomplete."""
    return _clean(spark, data_dir, "web", FIRST_SEEN)


def clean_links_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first link per product, dropping the product if that link is blank."""
    return _clean(spark, data_dir, "link", FIRST_SEEN)


def clean_web_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate product rows by SKU like the audited job: all columns, fractional sales."""
    return _clean(spark, data_dir, "web", GATED)


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rejection reason for each row dropped by the recommended cleaning rules.

    The rejected rows are saved with their raw values to `quarantine/<source>`.
    """
    rejected_by_source = {
        source: cleaning.find_rejected_rows(raw_df, RANKED.sources[source])
        for source, raw_df in exports(spark, data_dir).items()
    }
    store = TableStore(
        spark, files.join(resolve_output_dir(spark, output_dir), "quarantine")
    )
    rejected_df = union_with_label(store.save(rejected_by_source), "source_name")
    return rejected_df.select(
        "source_name", ROW_NO_COL, "reason", "bad_columns", "kept_row_no"
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ERP products with conflicting duplicate rows, where deduplication order matters."""
    return cleaning.find_conflicting_keys(
        export(spark, data_dir, "erp"), RANKED.sources["erp"], "price"
    )


def distinct_web_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw web export, keeping the first occurrence."""
    raw_df = export(spark, data_dir, "web").select(ROW_NO_COL, *COLUMNS["web"])
    return dedup.dedup_exact(raw_df, ROW_NO_COL)


def any_row_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one intact, complete ERP row per product, regardless of the export's row order."""
    rules = RANKED.sources["erp"]
    valid_df = cleaning.valid_rows(export(spark, data_dir, "erp"), rules)
    return dedup.dedup_any(valid_df.select(*rules.casts), [rules.key])
