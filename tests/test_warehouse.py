"""End-to-end tests for the daily load and maintenance jobs. All employee data is synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from rosterlake.cli import main
from rosterlake.context import Run
from rosterlake.plans import audit, records
from rosterlake.quality.gate import Gate
from rosterlake.sources.deliveries import DeliverySchemaError
from rosterlake.sources.inputs import SCHEMAS, read_input
from rosterlake.warehouse import checks, daily, models, store, upkeep
from rosterlake.warehouse.store import Warehouse
from tests.awkward import DEPARTMENT_HEADER, JOB_TITLE_HEADER, write_inputs, write_table
from tests.support import collect_sorted_rows

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


def record(seq, employee_id, last_name, record_date, born="5-11-1980"):
    return (
        seq,
        employee_id,
        "Ada",
        last_name,
        born,
        "2020-01-06 09:00:00",
        str(record_date),
    )


@pytest.fixture
def inbox(spark, tmp_path):
    reference_dir = tmp_path / "inbox" / "lists"
    reference_dir.mkdir(parents=True)
    (reference_dir / "departments.csv").write_text(
        f"{DEPARTMENT_HEADER}\n1,Kilns,KI,K1,true\n1,Looms,LO,,false"
    )
    (reference_dir / "job_titles.csv").write_text(
        f"{JOB_TITLE_HEADER}\n1,Runner,1,Kilnwork,false"
    )
    return reference_dir.parent


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


def write_extract(inbox, extract_date, rows, schema=models.RAW_SCHEMA):
    write_table(
        inbox / "extracts" / f"extract_date={extract_date}" / "part.parquet",
        schema,
        rows,
    )


def get_audit_events(warehouse, model_name):
    events_df = (
        warehouse.audit.read()
        .where(col("model_name") == model_name)
        .orderBy("event_timestamp")
    )
    return [(row.event_type, row.status) for row in events_df.collect()]


def test_daily_loads_are_incremental_and_failed_quality_gate_blocks_mart(
    spark, inbox, warehouse
):
    def load(day, **options):
        return daily.load_day(spark, day, str(inbox), warehouse.folder, **options)

    def get_row_counts(report):
        return [report.row_counts[name] for name in store.MODELS]

    write_extract(
        inbox,
        FIRST,
        [record(1, 10, "Stone", "2024-02-20"), record(2, 11, None, "", born="?")],
    )
    report = load(FIRST)
    assert (report.freshness, report.gate_passed) == ("error", False)
    assert report.unreadable_dates == {
        "date_of_birth": 1,
        "hire_date": 0,
        "record_date": 1,
    }
    assert get_row_counts(report) == [2, 1, 2, 2, 0, 0, 0]
    assert collect_sorted_rows(warehouse.read(store.SCD_QUARANTINE), "source_seq") == [
        (2,)
    ]
    assert not warehouse.table(store.RULE_RESULTS).exists()

    write_extract(
        inbox, SECOND, [record(3, 11, "Reed", SECOND), record(4, 11, "Reid", SECOND)]
    )
    report = load(SECOND)
    assert (report.freshness, report.gate_passed) == ("pass", True)
    assert get_row_counts(report) == [2, 1, 2, 2, 2, 1, 2]
    assert collect_sorted_rows(warehouse.read(store.FACT), "last_name") == [
        ("Reid",),
        ("Stone",),
    ]
    rule_results_df = warehouse.read(store.RULE_RESULTS)
    assert rule_results_df.count() == 54
    assert report.failed_rules == ["unique on dim_departments.department_id"]
    assert collect_sorted_rows(
        rule_results_df.where("status = 'warn'"), "column_name"
    ) == [("department_id",)]
    assert (
        warehouse.failures.of_rule(store.DEPARTMENTS, "unique", "department_id").count()
        == 1
    )

    assert get_row_counts(load(SECOND, invocation_id="once more")) == [
        2,
        1,
        2,
        2,
        2,
        1,
        2,
    ]
    assert get_row_counts(load(SECOND, full_refresh=True)) == [2, 1, 1, 1, 2, 1, 1]
    assert warehouse.row_count(store.SCD) == 2


def list_warehouse_files(warehouse):
    return sorted(Path(warehouse.locate("")).rglob("*"))


def test_held_load_is_released_and_out_of_order_load_is_rejected(
    spark, inbox, warehouse
):
    def load(day, threshold):
        scope = daily.RunScope([store.SCD, store.FACT], rules=False)
        return daily.load_day(
            spark, day, str(inbox), warehouse.folder, gate=Gate(threshold), scope=scope
        ).outcome

    def get_recorded_outcomes():
        runs_df = daily.completed_runs(warehouse).where(
            col("table_name").isin(store.CURRENT, store.FACT)
        )
        return collect_sorted_rows(
            runs_df.where(col("execution_date") == SECOND),
            "table_name",
            "row_count",
            "outcome",
        )

    write_extract(inbox, FIRST, [record(1, 10, "Stone", FIRST)])
    write_extract(
        inbox, SECOND, [record(2, 10, "Lake", SECOND), record(3, None, "Moss", SECOND)]
    )
    assert [load(FIRST, 5), load(SECOND, 5), load(SECOND, 30)] == [
        "loaded",
        "held",
        "held",
    ]
    assert get_recorded_outcomes() == [
        (store.CURRENT, 2, "held"),
        (store.FACT, 1, "held"),
    ]
    assert [load(SECOND, 50), load(SECOND, 50)] == ["released"] * 2
    assert get_recorded_outcomes() == [
        (store.CURRENT, 2, "released"),
        (store.FACT, 3, "released"),
    ]
    assert warehouse.audit.read().select("invocation_id").distinct().count() == 5

    files_before = list_warehouse_files(warehouse)
    with pytest.raises(daily.OutOfOrderError):
        load(FIRST, 5)
    assert list_warehouse_files(warehouse) == files_before


def test_ci_run_uses_isolated_tables_and_skips_audit_log(spark, inbox, warehouse):
    write_extract(inbox, FIRST, [record(1, 10, "Stone", FIRST)])
    write_extract(inbox, SECOND, [record(2, 11, "Lake", SECOND)])
    scope = daily.RunScope([store.FACT], rules=False)
    daily.load_day(spark, SECOND, str(inbox), warehouse.folder, scope=scope)
    files_before = list_warehouse_files(warehouse)
    daily.load_day(spark, FIRST, str(inbox), warehouse.folder, target="ci", scope=scope)
    assert list_warehouse_files(warehouse) == files_before
    assert collect_sorted_rows(
        spark.table("ci_fact_employee_history"), "last_name"
    ) == [("Stone",)]
    assert not Warehouse(spark, warehouse.folder, "ci").table(store.AUDIT_LOG).exists()

    session = spark.newSession()
    Warehouse(session, warehouse.folder).register()
    assert collect_sorted_rows(
        session.table("dev_fact_employee_history"), "last_name"
    ) == [("Lake",)]


def test_overlong_reference_values_are_reported_without_truncation(
    spark, frame, inbox, warehouse
):
    max_length_code = "😀" * 10
    overlong_code = "L" * 10 + " "
    lines = [
        DEPARTMENT_HEADER,
        f"1,Kilns,{max_length_code},,",
        f"2,Looms,{overlong_code},,",
    ]
    (inbox / "lists" / "departments.csv").write_text("\n".join(lines), encoding="utf-8")
    (inbox / "lists" / "job_titles.csv").unlink()
    upload = (1, "dev", "job_titles", f"{JOB_TITLE_HEADER}\n7,Weaver,1,Looms,false")
    upkeep.load_seed_files(warehouse, frame([upload], SCHEMAS["reference_files"]))
    write_extract(inbox, FIRST, [record(1, 10, "Stone", FIRST)])
    scope = daily.RunScope([store.DEPARTMENTS, store.JOB_TITLES], rules=False)
    assert (
        daily.load_day(
            spark, FIRST, str(inbox), warehouse.folder, scope=scope
        ).overlong_values
        == 1
    )
    assert collect_sorted_rows(warehouse.read(store.OVERLONG_VALUES)) == [
        ("departments", "department_code", 10, overlong_code)
    ]
    assert collect_sorted_rows(
        warehouse.read(store.DEPARTMENTS), "department_code"
    ) == [(overlong_code,), (max_length_code,)]
    assert collect_sorted_rows(warehouse.read(store.JOB_TITLES), "job_title") == [
        ("Weaver",)
    ]


def test_standalone_checks_detect_duplicates_and_stale_data(
    spark, frame, warehouse, capsys
):
    def run_cli(*args):
        main(
            [*args, "--warehouse", warehouse.folder, "--clock", "2024-03-02T06:00"],
            spark,
        )
        return json.loads(capsys.readouterr().out)

    assert run_cli("freshness")["status"] == "error"
    inputs = {daily.EXTRACT: frame([record(1, 10, "Stone", FIRST)], models.RAW_SCHEMA)}
    daily.load_day(
        spark, FIRST, inputs, warehouse.folder, scope=daily.RunScope([], rules=False)
    )
    baseline_results_df = checks.check_rules(warehouse, datetime(2024, 3, 1))
    warehouse.read(store.CURRENT).write.mode("append").parquet(
        warehouse.table(store.CURRENT).path
    )
    assert [
        rule["rule_name"]
        for rule in run_cli("rules", store.CURRENT)
        if rule["failures"]
    ] == ["unique"]
    assert collect_sorted_rows(baseline_results_df.select("status").distinct()) == [
        ("pass",)
    ]
    assert run_cli("freshness")["status"] == "warn"


def test_audit_log_preserves_column_added_by_reload(spark, awkward_data, warehouse):
    warehouse.audit.reload(
        read_input(spark, awkward_data, "audit_events").withColumn("origin", lit("old"))
    )
    warehouse.build(
        Run.for_date(FIRST, invocation_id="later"), {"nothing": lambda: None}
    )
    origins_df = (
        warehouse.audit.read()
        .select(col("invocation_id") == "later", "origin")
        .distinct()
    )
    assert collect_sorted_rows(origins_df) == [(False, "old"), (True, None)]


def test_extract_with_missing_column_logs_error_and_leaves_raw_table_unchanged(
    spark, frame, inbox, warehouse
):
    existing_rows = [record(1, 10, "Stone", FIRST)]
    models.load_raw(
        warehouse, Run.for_date(FIRST), frame(existing_rows, models.RAW_SCHEMA)
    )
    write_extract(inbox, SECOND, [(2, 10)], "source_seq bigint, employee_id bigint")
    with pytest.raises(DeliverySchemaError, match="first_name"):
        daily.load_day(spark, SECOND, str(inbox), warehouse.folder)
    assert collect_sorted_rows(warehouse.read(store.RAW)) == existing_rows
    assert get_audit_events(warehouse, store.RAW) == [
        ("MODEL_START", "RUNNING"),
        ("ERROR", "FAILED"),
    ]


def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    spark, frame, warehouse, monkeypatch
):
    def load(run, extract_df):
        scope = daily.RunScope([store.FACT], rules=False, skip_existing=False)
        inputs = {daily.EXTRACT: extract_df}
        daily.run_daily_load(
            Warehouse(spark, warehouse.folder), run, inputs, gate=None, scope=scope
        )

    def fail_while_merging(warehouse, run, batch, load_current=models.load_current):
        load_current(
            warehouse,
            run,
            batch.withColumn("last_name", raise_error("stop").cast("string")),
        )

    load(
        Run.for_date(FIRST), frame([record(1, None, "Stone", FIRST)], models.RAW_SCHEMA)
    )
    run = Run.for_date(SECOND)
    extract_df = frame([record(2, None, "Lake", SECOND)], models.RAW_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(models, "load_current", fail_while_merging)
        load(run, extract_df)
    assert warehouse.row_count(store.CURRENT) == 1

    def load_fact_and_fail(*args, load_fact=models.load_fact, **options):
        load_fact(*args, **options)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(models, "load_fact", load_fact_and_fail)
        load(run, extract_df)
    load(run, extract_df)

    expected_events = [("MODEL_START", "RUNNING"), ("ERROR", "FAILED")]
    expected_events += [("MODEL_START", "RUNNING"), ("MODEL_END", "SUCCESS")]
    for name in (store.CURRENT, store.FACT):
        assert collect_sorted_rows(warehouse.read(name), "last_name") == [
            ("Lake",),
            ("Stone",),
        ]
        assert get_audit_events(warehouse, name)[2:] == expected_events


def test_audit_events_have_unique_ids_and_ordered_timestamps(spark, awkward_data):
    events = audit.audit_log_run(spark, awkward_data).collect()
    assert len({event.log_id for event in events if len(event.log_id) == 32}) == len(
        events
    )
    runs = {(event.run_started_at, event.invocation_id) for event in events}
    assert len(runs) == len(dict(runs)) == len(set(dict(runs).values())) == 4
    event_times = {
        (e.invocation_id, e.model_name, e.event_type): e.event_timestamp for e in events
    }
    for end_event in (event for event in events if event.event_type == "MODEL_END"):
        assert (
            end_event.created_at
            >= event_times[end_event.invocation_id, end_event.model_name, "MODEL_START"]
        )
        assert end_event.execution_time_ms >= 0


def test_audit_event_load_is_idempotent(spark, awkward_data, warehouse):
    events_df = read_input(spark, awkward_data, "audit_events")
    for batch_df in (events_df.where("event_type = 'ERROR'"), events_df, events_df):
        warehouse.audit.load(batch_df)
    main(["compact", store.AUDIT_LOG, "--warehouse", warehouse.folder], spark)
    assert collect_sorted_rows(
        warehouse.audit.read(), *events_df.columns
    ) == collect_sorted_rows(events_df.distinct())


def test_each_run_tags_rows_with_unique_invocation_id(spark, awkward_data):
    runs = set(
        collect_sorted_rows(
            records.audit_columns(spark, awkward_data), "extract_date", "_invocation_id"
        )
    )
    assert len(runs) == len(dict(runs)) == len(set(dict(runs).values())) == 4


def test_rejected_seed_file_preserves_existing_rows_and_empty_file_clears_them(
    frame, warehouse
):
    def upload(*files):
        rows = [
            (file_id, schema, "departments", f"{DEPARTMENT_HEADER}\n{body}")
            for file_id, schema, body in files
        ]
        upkeep.load_seed_files(warehouse, frame(rows, SCHEMAS["reference_files"]))

    upload((1, "a", "1,Kilns,,,"), (2, "b", "2,Looms,,,"), (3, "c", "3,Docks,,,"))
    upload((4, "a", "4,Vats,,,\n5,Mills,,,maybe"), (5, "b", ""), (6, "c", "6,Yards,,,"))
    assert collect_sorted_rows(
        warehouse.read("departments"), "schema_name", "department_id"
    ) == [("a", 1), ("c", 6)]
    rejected_files = collect_sorted_rows(
        warehouse.read(upkeep.REJECTED_LIST_FILES), "file_id", "reason"
    )
    assert rejected_files == [(4, "data line 2: is_active is not true or false")]


def test_cli_runs_daily_backfill_and_purge_commands(spark, inbox, warehouse, capsys):
    def run_cli(*args):
        main(
            [
                *args,
                "--warehouse",
                warehouse.folder,
                "--clock",
                "2024-03-02T07:00+01:00",
            ],
            spark,
        )
        return capsys.readouterr().out

    write_extract(
        inbox,
        SECOND,
        [record(1, 10, "Stone", "2023-01-01"), record(2, 11, "Moss", SECOND)],
    )
    assert json.loads(run_cli("daily", "--date", str(SECOND), "--input", str(inbox)))[
        "gate_passed"
    ]

    write_inputs(
        inbox,
        employee_feed=[(*record(3, 12, "Late", FIRST), "hub", datetime(2024, 3, 2))],
    )
    run_cli(
        "backfill", "--input", str(inbox), "--first", str(FIRST), "--last", str(FIRST)
    )
    assert (
        collect_sorted_rows(warehouse.read(store.FACT), "loaded_at")
        == [(datetime(2024, 3, 2, 6),)] * 3
    )

    assert store.FACT in run_cli("purge", "--history-days", "30")
    assert collect_sorted_rows(warehouse.read(store.FACT), "last_name") == [
        ("Late",),
        ("Moss",),
    ]


def test_cli_runs_job_lists_and_stream_commands(
    spark, awkward_data, warehouse, tmp_path
):
    output_dir = str(tmp_path / "latest")
    main(
        [
            "job",
            "records.latest_per_key",
            "--input",
            awkward_data,
            "--output",
            output_dir,
        ],
        spark,
    )
    main(["lists", "--input", awkward_data, "--warehouse", warehouse.folder], spark)
    main(
        [
            "stream",
            "freshness-monitor",
            "--input",
            output_dir,
            "--warehouse",
            warehouse.folder,
        ],
        spark,
    )
    assert warehouse.row_count("job_titles") == 1
    assert warehouse.row_count("streams/freshness-monitor/sender_freshness") == 4
    with pytest.raises(SystemExit):
        main(["job", "records.nothing", "--input", awkward_data], spark)
