"""Compare each SQL-expressible job with its reference query on sample, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from rosterlake.plans import (
    audit,
    audit_sql,
    history,
    history_sql,
    incremental,
    incremental_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    records,
    records_sql,
    warehouse,
    warehouse_sql,
    workforce,
    workforce_sql,
)
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    get_sample_data_dir,
    watching_writes,
)

SQL_BY_JOB = {
    warehouse.warehouse_full_refresh: warehouse_sql.FULL_REFRESH_EFFECT,
    warehouse.seed_csv_load: warehouse_sql.UPLOADED_LISTS,
    warehouse.employees_current: warehouse_sql.CURRENT_EMPLOYEES,
    warehouse.employees_snapshot: warehouse_sql.CURRENT_EMPLOYEES,
    warehouse.fact_employee_history: warehouse_sql.HISTORY_FACT,
    warehouse.employee_scd: warehouse_sql.SNAPSHOT_HISTORY,
    warehouse.scd2_hard_deletes: warehouse_sql.DELETION_PERIODS,
    warehouse.scd2_source_drift: warehouse_sql.HISTORY_EXTRACT_RECONCILIATION,
    warehouse.history_backfill: warehouse_sql.BACKFILLED_FACT,
    warehouse.dim_departments: warehouse_sql.DEPARTMENT_DIMENSION,
    warehouse.dim_job_titles: warehouse_sql.JOB_TITLE_DIMENSION,
    warehouse.quality_gate: warehouse_sql.QUALITY_GATE_RESULTS,
    warehouse.warehouse_separate_targets: warehouse_sql.TARGET_CONTENTS,
    warehouse.warehouse_gate_release: warehouse_sql.RELEASED_RUNS,
    warehouse.seed_length_check: warehouse_sql.LIST_VALUE_LENGTHS,
    incremental.incremental_merge: incremental_sql.LAST_MERGED_RECORDS,
    incremental.incremental_merge_newer_only: incremental_sql.NEWEST_MERGED_RECORDS,
    incremental.incremental_delete_insert: incremental_sql.RESTATED_PAY_LINES,
    incremental.incremental_append_skip_existing: incremental_sql.FIRST_DELIVERED_RECORDS,
    incremental.truncate_if_exists: incremental_sql.RELOAD_COUNTS,
    incremental.retention_purge: incremental_sql.RETAINED_BY_MONTH,
    records.typed_projection_quarantine: records_sql.TYPED_RECORDS,
    records.latest_per_key: records_sql.LATEST_FEED_ROWS,
    records.union_all: records_sql.COMBINED_RECORDS,
    records.audit_columns: records_sql.EXTRACTS_WITH_LOAD_METADATA,
    records.surrogate_key: records_sql.RECORD_KEYS,
    records.cents_to_dollars: records_sql.DOLLAR_AMOUNTS,
    records.safe_divide: records_sql.HOURLY_RATES,
    history.scd2_timestamp: history_sql.NUMBERED_VERSIONS,
    history.scd2_as_of: history_sql.VERSIONS_AS_OF_DATE,
    history.scd2_as_of_lookup: history_sql.PAY_LINES_WITH_NAMES,
    history.scd2_change_log: history_sql.ATTRIBUTE_CHANGES,
    history.scd2_daily_replay: history_sql.REPLAYED_SNAPSHOTS,
    history.scd2_late_arrival_repair: history_sql.REPAIRED_VERSIONS,
    history.scd2_compaction: history_sql.COMPACTED_HISTORY,
    history.history_as_known_at: history_sql.HISTORICAL_AND_CURRENT_NAMES,
    history.history_timeline_alignment: history_sql.NAME_AND_JOB_PERIODS,
    history.history_interval_check: history_sql.ASSIGNMENT_INTERVAL_ISSUES,
    history.feed_extract_reconciliation: history_sql.FEED_EXTRACT_RECONCILIATION,
    history.extract_change_capture: history_sql.EXTRACT_CHANGES,
    profiles.null_percentage: profiles_sql.NULL_PROFILE,
    profiles.duplicate_count: profiles_sql.DUPLICATE_PROFILE,
    profiles.column_stats: profiles_sql.NUMERIC_STATS,
    profiles.compare_row_counts: profiles_sql.LAYER_ROW_COUNTS,
    profiles.flag_outliers_iqr: profiles_sql.SALARY_OUTLIERS,
    profiles.approx_hot_keys: profiles_sql.FREQUENT_KEYS,
    quality.source_freshness: quality_sql.EXTRACT_FRESHNESS,
    quality.quality_suite: quality_sql.ALL_RULE_RESULTS,
    quality.quality_suite_staging: quality_sql.STAGING_RULE_RESULTS,
    quality.quality_suite_fact: quality_sql.FACT_RULE_RESULTS,
    quality.quality_suite_dimensions: quality_sql.DIMENSION_RULE_RESULTS,
    quality.quality_suite_audit_log: quality_sql.AUDIT_LOG_RULE_RESULTS,
    quality.store_test_failures: quality_sql.FAILING_FEED_ROWS,
    quality.check_not_null: quality_sql.MISSING_VALUES,
    quality.check_positive_value: quality_sql.NON_POSITIVE_VALUES,
    quality.check_not_empty_string: quality_sql.BLANK_VALUES,
    quality.check_date_in_past: quality_sql.FUTURE_DATES,
    quality.check_unique: quality_sql.DUPLICATE_VALUES,
    quality.check_accepted_values: quality_sql.UNACCEPTED_VALUES,
    quality.check_referential_integrity: quality_sql.ORPHAN_VALUES,
    quality.check_relationships: quality_sql.ORPHAN_PAY_LINES,
    quality.check_pay_within_assignment: quality_sql.PAY_WITHOUT_ASSIGNMENT,
    quality.check_row_count_minimum: quality_sql.MINIMUM_COUNT_RESULTS,
    quality.custom_rule: quality_sql.PLAUSIBILITY_RESULTS,
    quality.quality_trend_by_source: quality_sql.NULL_TRENDS,
    quality.late_record_report: quality_sql.ARRIVAL_CLASSES,
    audit.audit_log_run: audit_sql.BUILD_LOG_EVENTS,
    audit.audit_log_id: audit_sql.EVENTS_WITH_LOG_ID,
    audit.audit_run_summary: audit_sql.BUILD_SUMMARIES,
    audit.audit_sla_report: audit_sql.MONTHLY_BUILD_METRICS,
    audit.audit_row_count_drift: audit_sql.ROW_COUNT_DRIFT,
    audit.audit_outages: audit_sql.OUTAGES,
    audit.audit_missed_days: audit_sql.MISSED_DAYS,
    workforce.employee_directory: workforce_sql.EMPLOYEE_DIRECTORY,
    workforce.headcount_monthly: workforce_sql.MONTH_END_HEADCOUNTS,
    workforce.workforce_age_tenure: workforce_sql.AGE_AND_TENURE_BANDS,
    workforce.hire_cohort_retention: workforce_sql.COHORT_RETENTION,
    workforce.pay_cost_rollup: workforce_sql.PAY_COSTS,
    workforce.salary_bands: workforce_sql.SALARY_QUARTILES,
    workforce.reporting_chain_check: workforce_sql.HIERARCHY_ROOTS,
    workforce.reporting_line_rollup: workforce_sql.MANAGER_ROLLUPS,
    workforce.duplicate_person_clusters: workforce_sql.PERSON_CLUSTERS,
}

# Run-dependent IDs and timings, excluded from the comparison and tested separately.
RUN_COLUMNS = {
    warehouse.dim_departments: ["invocation_id"],
    warehouse.dim_job_titles: ["invocation_id"],
    records.audit_columns: ["_invocation_id"],
    audit.audit_log_run: [
        "log_id",
        "invocation_id",
        "event_timestamp",
        "execution_time_ms",
        "created_at",
    ],
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "GlobalLimit",
)


def assert_scalable(plan):
    assert not [name for name in UNSCALABLE_OPERATORS if name in plan]


def check(job, session, data_dir):
    result_df = job(session, data_dir)
    assert_scalable(get_physical_plan(result_df))
    assert_matches_sql(
        result_df.drop(*RUN_COLUMNS.get(job, [])), SQL_BY_JOB[job], data_dir
    )


@pytest.fixture(scope="module")
def checks(request, spark, skewed_spark, awkward_data, empty_data):
    """Run the selected cases concurrently, since no single case saturates the machine.

    The physical plans of intermediate writes get the same scalability check as each job's result.
    """
    dataset_configs = {
        "sample": (spark, get_sample_data_dir("sf0.001")),
        "awkward": (skewed_spark, awkward_data),
        "empty": (spark, empty_data),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with watching_writes(assert_scalable), ThreadPoolExecutor(5) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(
                check, case["job"], *dataset_configs[case["data"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(checks, job, data):
    checks[job, data].result()
