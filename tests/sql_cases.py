"""Map each entry point that has a SQL equivalent to its reference query."""

from vinledger.queries import (
    audits,
    audits_sql,
    cleaning,
    cleaning_sql,
    history,
    history_sql,
    jobs,
    jobs_sql,
    linking,
    linking_sql,
    pricing,
    pricing_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    transfers,
    transfers_sql,
)

CASES = {
    jobs.run_ranked_job: pricing_sql.RANKED_SCORES,
    jobs.run_first_seen_job: pricing_sql.FIRST_SEEN_SCORES,
    jobs.run_gated_job: pricing_sql.GATED_SCORES,
    jobs.run_gated_job_enforced: jobs_sql.ENFORCED_STAGE_STATUS,
    jobs.resume_gated_job: jobs_sql.RESUMED_OUTPUTS,
    jobs.verify_published_run: jobs_sql.VERIFIED_FIGURES,
    jobs.merge_from_csv_handoffs: jobs_sql.MERGED_HANDOFFS,
    cleaning.type_erp_rows: cleaning_sql.TYPED_ERP_ROWS,
    cleaning.type_web_rows: cleaning_sql.TYPED_WEB_ROWS,
    cleaning.clean_erp: cleaning_sql.CLEAN_ERP,
    cleaning.clean_web: cleaning_sql.CLEAN_WEB,
    cleaning.clean_links: cleaning_sql.CLEAN_LINKS,
    cleaning.clean_erp_first_seen: cleaning_sql.CLEAN_ERP_FIRST_SEEN,
    cleaning.clean_web_first_seen: cleaning_sql.CLEAN_WEB_FIRST_SEEN,
    cleaning.clean_links_first_seen: cleaning_sql.CLEAN_LINKS_FIRST_SEEN,
    cleaning.clean_web_gated: cleaning_sql.CLEAN_WEB_GATED,
    cleaning.quarantine_rejected_rows: cleaning_sql.REJECTED_ROWS,
    cleaning.conflicting_duplicates: cleaning_sql.CONFLICTING_DUPLICATES,
    cleaning.distinct_web_rows: cleaning_sql.DISTINCT_WEB_ROWS,
    linking.consolidate_products: linking_sql.CONSOLIDATED_PRODUCTS,
    linking.valid_links: linking_sql.VALID_LINKS,
    linking.orphan_links: linking_sql.ORPHAN_LINKS,
    linking.orphan_keys: linking_sql.ORPHAN_KEYS,
    linking.link_coverage: linking_sql.LINK_COVERAGE,
    linking.unmatched_catalog_entries: linking_sql.UNMATCHED_CATALOG_ENTRIES,
    linking.suggest_orphan_repairs: linking_sql.ORPHAN_REPAIRS,
    linking.repair_link_table: linking_sql.REPAIRED_LINKS,
    linking.duplicate_listings: linking_sql.DUPLICATE_LISTINGS,
    linking.shifted_links: linking_sql.SHIFTED_LINKS,
    linking.link_identity_groups: linking_sql.LINK_IDENTITY_GROUPS,
    pricing.product_revenue: pricing_sql.PRODUCT_REVENUE,
    pricing.premium_products: pricing_sql.PREMIUM_PRODUCTS,
    pricing.revenue_by_product_first_seen: pricing_sql.REVENUE_BY_PRODUCT_FIRST_SEEN,
    pricing.shared_sku_revenue: pricing_sql.SHARED_SKU_REVENUE,
    pricing.stock_cover: pricing_sql.STOCK_COVER,
    pricing.recoverable_prices: pricing_sql.RECOVERABLE_PRICES,
    pricing.revenue_by_segment_and_stock: pricing_sql.REVENUE_BY_SEGMENT_AND_STOCK,
    pricing.revenue_concentration: pricing_sql.REVENUE_CONCENTRATION,
    pricing.price_statistics: pricing_sql.PRICE_STATISTICS,
    pricing.segment_counts: pricing_sql.SEGMENT_COUNTS,
    pricing.run_summary_by_preset: pricing_sql.RUN_SUMMARY_BY_PRESET,
    pricing.preset_disagreements: pricing_sql.PRESET_DISAGREEMENTS,
    pricing.segment_within_vintage: pricing_sql.SEGMENTS_WITHIN_VINTAGE,
    pricing.threshold_sensitivity: pricing_sql.THRESHOLD_SENSITIVITY,
    pricing.event_value_outliers: pricing_sql.EVENT_VALUE_OUTLIERS,
    quality.missing_value_profile: quality_sql.MISSING_VALUE_PROFILE,
    quality.duplicate_scan: quality_sql.DUPLICATE_SCAN,
    quality.numeric_coercion_report: quality_sql.NUMERIC_COERCION_REPORT,
    quality.timestamp_coercion_report: quality_sql.TIMESTAMP_COERCION_REPORT,
    quality.rule_violation_counts: quality_sql.RULE_VIOLATION_COUNTS,
    quality.first_seen_findings: quality_sql.FIRST_SEEN_FINDINGS,
    quality.raw_quality_report: quality_sql.RAW_QUALITY_REPORT,
    quality.ranked_quality_report: quality_sql.RANKED_QUALITY_REPORT,
    quality.gated_quality_report: quality_sql.GATED_QUALITY_REPORT,
    quality.stage_metrics: quality_sql.STAGE_METRICS,
    quality.gated_dashboard: quality_sql.GATED_DASHBOARD,
    audits.read_audit_records: audits_sql.AUDIT_FIGURES,
    audits.audit_summary_documents: audits_sql.AUDIT_SUMMARY_DOCUMENTS,
    audits.audit_gate_replay: audits_sql.AUDIT_GATE_REPLAY,
    audits.audit_metric_drift: audits_sql.AUDIT_METRIC_DRIFT,
    transfers.stage_raw_tables: transfers_sql.STAGED_TABLE_MANIFEST,
    transfers.export_segment_csv: transfers_sql.SEGMENT_CSV_LINES,
    transfers.export_segment_csv_bom: transfers_sql.SEGMENT_CSV_LINES_WITH_BOM,
    transfers.export_web_products_csv: transfers_sql.WEB_PRODUCT_CSV_LINES,
    transfers.export_consolidated_workbooks: transfers_sql.CONSOLIDATED_WORKBOOK_LINES,
    history.backfill_monthly_runs: history_sql.MONTHLY_SCORES,
    history.upsert_erp_master: history_sql.ERP_MASTER,
    history.price_history: history_sql.PRICE_HISTORY,
    history.price_slips: history_sql.PRICE_SLIPS,
    history.monthly_catalog_changes: history_sql.MONTHLY_CATALOG_CHANGES,
    history.monthly_revenue_from_counters: history_sql.MONTHLY_REVENUE_FROM_COUNTERS,
    history.segment_migration: history_sql.SEGMENT_MIGRATION,
    history.late_row_corrections: history_sql.LATE_ROW_CORRECTIONS,
    streams.stream_erp_intake: streams_sql.ERP_INTAKE,
    streams.stream_web_winners: streams_sql.WEB_WINNERS,
    streams.stream_delivery_metrics: streams_sql.DELIVERY_METRICS,
    streams.stream_premium_alerts: streams_sql.PREMIUM_ALERTS,
    streams.stream_monthly_reconciliation: history_sql.MONTHLY_REVENUE,
}
