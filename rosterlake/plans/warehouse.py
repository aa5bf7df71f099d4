"""Jobs that build the warehouse tables from daily extracts and manually maintained seed data."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from rosterlake.audit.log import MODEL_END
from rosterlake.context import Run
from rosterlake.functions.dates import timestamp_literal
from rosterlake.functions.text import lookup_label
from rosterlake.operators.compare import differing_fields
from rosterlake.operators.history import join_history_as_of
from rosterlake.operators.profiling import compare_row_counts, aggregate_per_column
from rosterlake.operators.shaping import union_all
from rosterlake.operators.snapshots import METADATA_COLUMNS, find_deletion_periods
from rosterlake.plans.common import (
    REPORT_DATE,
    REPORT_TIME,
    get_daily_runs,
    prepend_literal_columns,
    new_table,
    new_warehouse,
)
from rosterlake.quality.gate import Gate
from rosterlake.session import materialize, run_concurrently
from rosterlake.sources.inputs import read_input
from rosterlake.sources.literals import inline_rows
from rosterlake.sources.tables import by_period
from rosterlake.warehouse import daily, employees, models, seeds, store, upkeep
from rosterlake.warehouse.catch_up import scheduled_start_column
from rosterlake.warehouse.store import Warehouse

_INCREMENTAL_TABLES = (store.CURRENT, store.SNAPSHOT, store.FACT)


def _staged(
    spark: SparkSession, runs: Sequence[tuple[Run, DataFrame]]
) -> list[tuple[Run, DataFrame]]:
    """Pair each run with its staging batch. Staging is stateless, so batches are built concurrently."""
    batches = run_concurrently(
        spark, *[partial(models.stage, run, extract) for run, extract in runs]
    )
    return [(run, batch) for (run, _), batch in zip(runs, batches)]


def employees_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every daily extract into a table and return each employee's current record.

    An incoming row overwrites the existing one even if it is older, and departed employees are retained.
    Each run logs the number of unparseable dates.
    """
    warehouse = new_warehouse(spark)
    for run, batch in _staged(
        spark, get_daily_runs(spark, data_dir, at_least_one=True)
    ):
        models.load_current(warehouse, run, batch)
    return warehouse.read(store.CURRENT)


def employees_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same rows as ``employees_current`` using a daily delete+insert by employee id."""
    warehouse = new_warehouse(spark)
    for run, batch in _staged(
        spark, get_daily_runs(spark, data_dir, at_least_one=True)
    ):
        models.load_snapshot(warehouse, run, batch)
    return warehouse.read(store.SNAPSHOT)


def fact_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the append-only history fact: a full initial load, then the records dated on each run date."""
    warehouse = new_warehouse(spark)
    for run, batch in _staged(
        spark, get_daily_runs(spark, data_dir, at_least_one=True)
    ):
        models.load_current(warehouse, run, batch)
        models.load_fact(warehouse, run)
    return warehouse.read(store.FACT)


def employee_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history from daily full extracts.

    A hard delete closes the current version, and a new version opens if the employee reappears.
    """
    return _build_snapshot_history(spark, data_dir).drop(*METADATA_COLUMNS)


def _build_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_warehouse(spark)
    for run, extract in get_daily_runs(spark, data_dir, at_least_one=True):
        models.load_scd(warehouse, run, extract)
    return warehouse.read(store.SCD)


def scd2_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of each hard delete in the SCD2 history and when the employee reappeared, if ever."""
    return find_deletion_periods(
        _build_snapshot_history(spark, data_dir), employees.KEY_COLUMNS
    )


def scd2_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extract records that differ from the SCD2 history as of their extract date.

    Snapshots detect changes by record date, so a change without a newer date is never captured.
    ``differing_columns`` lists the mismatched columns; it is null if no version was valid at the time.
    """
    attributes = struct(*employees.ATTRIBUTE_COLUMNS)
    extracts = read_input(spark, data_dir, "employee_extracts").where(
        employees.has_valid_id_and_date()
    )
    source = employees.latest(extracts, ["extract_date"]).select(
        "extract_date", *employees.KEY_COLUMNS, attributes.alias("said")
    )
    history = employee_scd(spark, data_dir).select(
        *employees.KEY_COLUMNS, "valid_from", "valid_to", attributes.alias("shown")
    )
    differing_columns = differing_fields(
        col("said"), col("shown"), employees.ATTRIBUTE_COLUMNS
    )
    return (
        join_history_as_of(
            source,
            history,
            employees.KEY_COLUMNS,
            scheduled_start_column("extract_date"),
        )
        .where("said is distinct from shown")
        .withColumn(
            "differing_columns", when(col("shown").isNotNull(), differing_columns)
        )
        .select(
            "extract_date", *employees.KEY_COLUMNS, "valid_from", "differing_columns"
        )
    )


def dim_departments(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Rebuild the department dimension from its seed, adding run metadata."""
    warehouse = new_warehouse(spark)
    models.load_departments(
        warehouse, Run.for_date(day), read_input(spark, data_dir, "departments")
    )
    return warehouse.read(store.DEPARTMENTS)


def dim_job_titles(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Rebuild the job title dimension from its seed, adding level descriptions and run metadata."""
    warehouse = new_warehouse(spark)
    models.load_job_titles(
        warehouse, Run.for_date(day), read_input(spark, data_dir, "job_titles")
    )
    return warehouse.read(store.JOB_TITLES)


def seed_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest fully valid CSV upload for each schema and seed as typed rows."""
    warehouse = new_warehouse(spark)
    upkeep.load_seed_files(warehouse, read_input(spark, data_dir, "reference_files"))
    return union_all(warehouse.read(name) for name in upkeep.SEED_COLUMNS)


def quality_gate(spark: SparkSession, data_dir: str, gate: Gate = Gate()) -> DataFrame:
    """Evaluate the gate on the current table after each daily run, loading the fact only if it passes."""
    warehouse = new_warehouse(spark)
    results = []
    for run, batch in _staged(spark, get_daily_runs(spark, data_dir)):
        models.load_current(warehouse, run, batch)
        result = gate.verdict(warehouse.read(store.CURRENT)).first()
        if result.passed:
            models.load_fact(warehouse, run)
        results.append((run.execution_date, *result))
    return inline_rows(
        spark,
        results,
        "execution_date date, row_count bigint, worst_column string, null_count bigint, "
        "null_percentage decimal(5,2), passed boolean",
    )


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data each incremental table loses in a full refresh from the latest extract."""
    warehouse = new_warehouse(spark)

    def read_stored_ids() -> DataFrame:
        return union_all(
            prepend_literal_columns(
                warehouse.read(name).select("employee_id"), table_name=name
            )
            for name in _INCREMENTAL_TABLES
        )

    runs = _staged(spark, get_daily_runs(spark, data_dir, at_least_one=True))
    for run, batch in runs:
        _load_incremental_tables(warehouse, run, batch)
    ids_before = materialize(read_stored_ids())
    last_run, latest_batch = runs[-1]
    _load_incremental_tables(
        warehouse,
        Run.for_date(last_run.execution_date, full_refresh=True),
        latest_batch,
    )

    counts_by_id = compare_row_counts(
        ids_before, read_stored_ids(), ["table_name", "employee_id"]
    )
    table_names = inline_rows(
        spark, [(name,) for name in _INCREMENTAL_TABLES], "table_name string"
    )
    is_dropped = col("employee_id").isNotNull() & (col("second_rows") == 0)
    return (
        union_all([counts_by_id, table_names])
        .groupBy("table_name")
        .agg(
            F.sum("first_rows").alias("rows_before"),
            F.sum("second_rows").alias("rows_after"),
            count_if(is_dropped).alias("ids_dropped"),
        )
        .fillna(0)
    )


def _load_incremental_tables(warehouse: Warehouse, run: Run, batch: DataFrame) -> None:
    def load_current_and_fact() -> None:
        models.load_current(warehouse, run, batch)
        models.load_fact(warehouse, run)

    load_snapshot = partial(models.load_snapshot, warehouse, run, batch)
    run_concurrently(warehouse.spark, load_current_and_fact, load_snapshot)


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2022, 8, 1),
    last: date = date(2022, 8, 31),
    loaded_until: datetime = datetime(2022, 8, 15, 6),
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Build the fact table as of ``loaded_until``, then backfill ``first`` through ``last``.

    The backfill picks up late-arriving records in that range and leaves other dates unchanged.
    """
    feed = read_input(spark, data_dir, "employee_feed")
    fact = new_table(spark, store.FACT, by_period("record_date", "month"))
    initial_records = feed.where(col("received_at") < timestamp_literal(loaded_until))
    fact.replace(upkeep.fact_rows(initial_records, loaded_until))
    upkeep.backfill(fact, feed, first, last, now)
    return fact.read()


def warehouse_separate_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three targets concurrently into one warehouse and report their table and audit log counts.

    ``prod`` loads every extract, ``dev`` the latest and ``ci``, which has no audit logging, the earliest.
    """
    folder = new_warehouse(spark).folder
    runs = get_daily_runs(spark, data_dir)
    scope = daily.RunScope([store.FACT], rules=False, skip_existing=False)

    def load_and_count(
        target: str, target_runs: Sequence[tuple[Run, DataFrame]]
    ) -> DataFrame:
        for run, extract in target_runs:
            inputs = {daily.EXTRACT: extract}
            daily.load_day(
                spark,
                run.execution_date,
                inputs,
                folder,
                target=target,
                gate=None,
                scope=scope,
            )
        return prepend_literal_columns(
            _count_stored_and_logged_rows(Warehouse(spark, folder, target)),
            target=target,
        )

    loads = {"prod": runs, "dev": runs[-1:], "ci": runs[:1]}
    return union_all(
        run_concurrently(
            spark, *[partial(load_and_count, *load) for load in loads.items()]
        )
    )


def _count_stored_and_logged_rows(warehouse: Warehouse) -> DataFrame:
    tables = (store.RAW, store.CURRENT, store.FACT)
    count_exprs = (
        count("*").alias("row_count"),
        count_distinct("employee_id").alias("employees"),
    )
    stored_counts = [
        prepend_literal_columns(warehouse.read(name).agg(*count_exprs), table_name=name)
        for name in tables
        if warehouse.table(name).exists()
    ]
    end_events = warehouse.audit.read().where(
        (col("event_type") == MODEL_END) & col("model_name").isin(*tables)
    )
    logged_counts = end_events.selectExpr(
        "model_name as table_name", "1L as builds_logged", "row_count as rows_logged"
    )
    metrics = ("row_count", "employees", "builds_logged", "rows_logged")
    schema = ", ".join(
        ["table_name string", *[f"{metric} bigint" for metric in metrics]]
    )
    zero_counts = inline_rows(
        warehouse.spark, [(name, 0, 0, 0, 0) for name in tables], schema
    )
    totals = [F.sum(metric).alias(metric) for metric in metrics]
    return (
        union_all([zero_counts, *stored_counts, logged_counts])
        .groupBy("table_name")
        .agg(*totals)
    )


def warehouse_gate_release(
    spark: SparkSession,
    data_dir: str,
    gate: Gate = Gate(),
    relaxed_gate: Gate = Gate(15),
) -> DataFrame:
    """Run the daily loads, retry days that fail ``gate`` with ``relaxed_gate``, and return the run history.

    The first day is resubmitted at the end and rejected as out of order because later days are complete.
    """
    warehouse = new_warehouse(spark)
    runs = get_daily_runs(spark, data_dir)
    scope = daily.RunScope([store.FACT], rules=False)

    def load(run: Run, extract: DataFrame, run_gate: Gate) -> daily.RunReport:
        inputs = {daily.EXTRACT: extract}
        return daily.load_day(
            spark,
            run.execution_date,
            inputs,
            warehouse.folder,
            gate=run_gate,
            scope=scope,
        )

    for run, extract in runs:
        if not load(run, extract, gate).gate_passed:
            load(run, extract, relaxed_gate)
    if len(runs) > 1:
        with suppress(daily.OutOfOrderError):
            load(*runs[0], gate)

    def table_row_count(table_name: str) -> Column:
        return F.max(when(col("table_name") == table_name, col("row_count")))

    by_run = daily.completed_runs(warehouse).groupBy("execution_date", "outcome")
    return by_run.agg(
        table_row_count(store.CURRENT).alias("current_rows"),
        table_row_count(store.FACT).alias("fact_rows"),
    )


def seed_length_check(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Report each seed string column's maximum length and how many values exceed its declared length.

    Both seeds are stored, validated and built into dimensions as in a daily run. No rows are dropped
    and no values are truncated.
    """
    warehouse = new_warehouse(spark)
    run = Run.for_date(day)
    run_concurrently(
        spark,
        partial(
            models.load_departments,
            warehouse,
            run,
            read_input(spark, data_dir, "departments"),
        ),
        partial(
            models.load_job_titles,
            warehouse,
            run,
            read_input(spark, data_dir, "job_titles"),
        ),
    )
    seeds.record_overlong_values(warehouse)

    def profile_lengths(seed_name: str, dimension: str) -> DataFrame:
        limits = seeds.get_max_lengths(seed_name)
        stats = aggregate_per_column(
            warehouse.read(dimension),
            list(limits),
            [],
            longest="max(length({0}))",
            dimension_rows="count(*)",
        )
        return prepend_literal_columns(
            stats,
            list_name=seed_name,
            declared_length=lookup_label("column_name", limits),
        )

    join_keys = ["list_name", "column_name"]
    profiles = profile_lengths("departments", store.DEPARTMENTS).union(
        profile_lengths("job_titles", store.JOB_TITLES)
    )
    overlong_counts = warehouse.read(store.OVERLONG_VALUES).groupBy(*join_keys).count()
    return profiles.join(overlong_counts, join_keys, "left").select(
        *join_keys,
        "declared_length",
        "longest",
        coalesce("count", lit(0)).alias("overlong_rows"),
        when(col("count") > 0, "warn").otherwise("pass").alias("status"),
        "dimension_rows",
    )
