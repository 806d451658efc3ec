"""Compare each registered query with its reference SQL on sample, edge-case and empty tables."""

import re

import pyarrow.parquet as pq
import pytest

from churnlake.plans import (
    behaviour,
    cataloging,
    changes,
    events,
    layers,
    learning,
    model,
    quality,
    get_query_registry,
    reports,
    retention,
    streams,
)
from churnlake.session import changed_settings
from tests.comparison import assert_matches_sql, get_physical_plan, recorded_executions
from tests.samples import (
    make_edge_case_bank_data,
    make_categories,
    make_df,
    write_parquet,
)

# Queries that depend only on the two datasets and the category lookup tables.
BANK_QUERIES = {
    layers.type_transactions_run: layers.TYPED_TRANSACTIONS_RUN_SQL,
    layers.type_customers_run: layers.TYPED_CUSTOMERS_RUN_SQL,
    layers.backfill_with_restart: layers.TYPED_HISTORY_SQL,
    layers.read_load_columns: layers.LOAD_COLUMNS_SQL,
    cataloging.catalog_crawl: cataloging.CRAWLED_COLUMNS_SQL,
    model.customer_activity: model.CUSTOMER_TOTALS_SQL,
    model.customer_360: model.CUSTOMER_360_SQL,
    model.activity_gaps: model.ACTIVE_DAYS_SQL,
    model.activity_episodes: model.EPISODES_SQL,
    model.dim_customer: model.CUSTOMER_DIMENSION_SQL,
    model.dim_time: model.TIME_DIMENSION_SQL,
    model.dim_channel: model.CHANNEL_DIMENSION_SQL,
    model.dim_transaction_type: model.TYPE_DIMENSION_SQL,
    model.fact_transactions: model.TRANSACTION_FACT_SQL,
    model.fact_churn: model.CHURN_FACT_SQL,
    model.fact_reactivation: model.REACTIVATION_FACT_SQL,
    model.build_star_schema: model.CONTROL_TOTALS_SQL,
    model.reconcile_layers: model.RECONCILED_LOADS_SQL,
    model.star_resolved_transactions: model.DENORMALIZED_TRANSACTIONS_SQL,
    model.star_volume_rollup: model.VOLUME_ROLLUP_SQL,
    reports.report_customer_preview: reports.CUSTOMER_PREVIEW_SQL,
    reports.report_segment_sizes: reports.SEGMENT_SIZES_SQL,
    reports.report_top_churned: reports.TOP_CHURNED_SQL,
    reports.report_churn_by_segment: reports.CHURN_BY_SEGMENT_SQL,
    reports.report_churn_summary: reports.CHURN_SUMMARY_SQL,
    reports.report_reactivations: reports.LATEST_REACTIVATIONS_SQL,
    reports.report_reactivation_summary: reports.REACTIVATION_SUMMARY_SQL,
    reports.report_dashboard: reports.DASHBOARD_SQL,
    reports.report_stored_model: reports.BUSINESS_REPORTS_SQL,
    reports.export_churn_list: reports.CHURN_LIST_SQL,
    reports.churn_rate_cube: reports.CHURN_RATE_CUBE_SQL,
    reports.at_risk_customers: reports.AT_RISK_CUSTOMERS_SQL,
    quality.quarantine_transactions: quality.QUARANTINE_SQL,
    quality.load_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.amount_format_audit: quality.AMOUNT_FORMATS_SQL,
    quality.normalize_customer_text: quality.NORMALIZED_CUSTOMERS_SQL,
    quality.orphan_customer_ids: quality.ORPHAN_IDS_SQL,
    quality.misspelled_customer_ids: quality.MISSPELLED_IDS_SQL,
    quality.load_mix_drift: quality.LOAD_DRIFT_SQL,
    quality.repeated_transactions: quality.DUPLICATE_TRANSACTIONS_SQL,
    quality.late_arrival_profile: quality.ARRIVAL_PROFILE_SQL,
    quality.churn_undone_by_late_rows: quality.FALSE_CHURN_SQL,
    changes.merge_reactivation_fact: changes.REACTIVATION_CHANGES_SQL,
    changes.upsert_customer_master: changes.UPSERTED_MASTER_SQL,
    changes.extend_channel_dimension: changes.EXTENDED_CHANNELS_SQL,
    changes.master_snapshot_changes: changes.SNAPSHOT_CHANGES_SQL,
    changes.customer_history_versions: changes.CUSTOMER_VERSIONS_SQL,
    changes.volume_by_historic_segment: changes.HISTORIC_SEGMENT_VOLUME_SQL,
    changes.erase_customers: changes.ERASURE_AUDIT_SQL,
    retention.monthly_status_snapshots: retention.MONTHLY_STATUS_SQL,
    retention.month_end_balances: retention.MONTH_END_BALANCES_SQL,
    retention.status_transitions: retention.STATUS_TRANSITIONS_SQL,
    retention.rolling_active_customers: retention.ROLLING_ACTIVE_SQL,
    retention.cohort_retention: retention.COHORT_RETENTION_SQL,
    retention.reactivation_before_after: retention.REACTIVATION_ACTIVITY_SQL,
    retention.churn_threshold_sweep: retention.THRESHOLD_SWEEP_SQL,
    retention.churn_survival_curve: retention.SURVIVAL_CURVE_SQL,
    retention.return_chance_by_absence: retention.REACTIVATION_PROBABILITY_SQL,
    retention.monthly_volume_bridge: retention.VOLUME_BRIDGE_SQL,
    behaviour.rfm_scores: behaviour.RFM_SCORES_SQL,
    behaviour.customer_channel_mix: behaviour.CHANNEL_MIX_SQL,
    behaviour.churn_by_last_channel: behaviour.CHURN_BY_LAST_CONTACT_SQL,
    streams.stream_customer_status: streams.CUSTOMER_STATUS_SQL,
    streams.stream_reactivation_alerts: streams.REACTIVATION_ALERTS_SQL,
    streams.stream_abandonment_alerts: streams.ABANDONMENT_ALERTS_SQL,
    streams.stream_daily_channel_totals: streams.DAILY_CHANNEL_TOTALS_SQL,
    streams.stream_segment_sliding_volume: streams.SLIDING_SEGMENT_VOLUME_SQL,
}

QUERIES = BANK_QUERIES | {
    layers.type_alternate_date_layout: layers.TYPED_LEGACY_TRANSACTIONS_SQL,
    layers.type_undated_layout: layers.TYPED_LEGACY_CUSTOMERS_SQL,
    layers.stage_row_counts: layers.STAGE_ROW_COUNTS_SQL,
    events.dispatch_upload_events: events.DISPATCHED_EVENTS_SQL,
    events.upload_record_manifest: events.RECORD_MANIFEST_SQL,
    events.upload_outcomes: events.UPLOAD_OUTCOMES_SQL,
    cataloging.catalog_schema_drift: cataloging.MERGED_SCHEMAS_SQL,
    quality.csv_shape_audit: quality.CSV_STRUCTURE_SQL,
    streams.stream_upload_monitor: streams.HOURLY_UPLOADS_SQL,
    streams.stream_uploads_ready: streams.UPLOAD_READINESS_SQL,
}

QUERIES_WITHOUT_SQL = [
    cataloging.catalog_partition_stats,
    retention.project_status_mix,
    behaviour.approx_active_customers,
    behaviour.approx_amount_quantiles,
    behaviour.approx_busiest_customers,
    behaviour.sample_churned_by_segment,
    behaviour.link_customer_identities,
    learning.predict_churn,
    learning.churn_score_lift,
    learning.predict_reactivation,
    learning.predict_customer_amount,
    learning.score_current_customers,
    learning.cluster_customer_behaviour,
    learning.flag_unusual_behaviour,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def run_with_scalability_checks(query, spark, data_dir: str):
    """Run a query and return its result, asserting that no plan (including intermediate writes)
    uses a Cartesian product, nested loop join, collect_list or row-at-a-time Python UDF.
    """
    with recorded_executions(spark) as executions:
        result_df = query(spark, data_dir)
    plans = [
        get_physical_plan(result_df),
        *(execution.physicalPlanDescription() for execution in executions),
    ]
    forbidden_pattern = "CartesianProduct|NestedLoopJoin|collect_list|BatchEvalPython"
    assert re.findall(forbidden_pattern, "".join(plans)) == []
    return result_df


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = {
        name: make_df(spark, name, rows)
        for name, rows in make_edge_case_bank_data(seed=1).items()
    }
    tables["canal_categorias"], tables["tipo_categorias"] = make_categories(spark)
    for name, df in tables.items():
        write_parquet(df, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_folder(data_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for path in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return str(data_dir)


def test_all_registered_queries_are_covered():
    tested_queries = {*QUERIES, *QUERIES_WITHOUT_SQL, learning.explain_churn_odds}
    assert tested_queries == set(get_query_registry().values())


@parametrize_queries(QUERIES)
def test_matches_sql_on_sample_tables(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        run_with_scalability_checks(query, spark, data_dir), data_dir, QUERIES[query]
    )


@parametrize_queries(QUERIES_WITHOUT_SQL)
def test_returns_rows_on_sample_tables(spark, data_root, query):
    assert run_with_scalability_checks(
        query, spark, str(data_root / "sf0.001")
    ).collect()


@parametrize_queries(BANK_QUERIES)
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, awkward_folder, no_broadcasts, query
):
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        assert_matches_sql(query(spark, awkward_folder), awkward_folder, QUERIES[query])


@parametrize_queries(QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_folder, query):
    assert_matches_sql(query(spark, empty_folder), empty_folder, QUERIES[query])


@parametrize_queries(QUERIES_WITHOUT_SQL)
def test_returns_no_rows_on_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
