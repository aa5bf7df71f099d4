"""Load functions for each warehouse table.

Loads are idempotent: each is recorded under the run's load ID, so reprocessing the same input is a no-op.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, lit

from rosterlake.audit.stamps import with_load_metadata
from rosterlake.context import Run
from rosterlake.functions.dates import start_of_day, parse_iso_date
from rosterlake.functions.text import full_name, lookup_label
from rosterlake.operators.incremental import delete_insert_into, merge_into
from rosterlake.operators.shaping import conform_to_schema, parse_error_counts
from rosterlake.operators.skew import join_on_keys
from rosterlake.operators.snapshots import apply_snapshot
from rosterlake.session import materialize_with_count, run_concurrently
from rosterlake.sources.inputs import EMPLOYEE_FIELDS, SCHEMAS
from rosterlake.warehouse import employees
from rosterlake.warehouse.seeds import overwrite_seed_table
from rosterlake.warehouse.store import (
    CURRENT,
    DEPARTMENTS,
    FACT,
    JOB_TITLES,
    RAW,
    SCD,
    SCD_QUARANTINE,
    SNAPSHOT,
    Warehouse,
)

logger = logging.getLogger(__name__)

RAW_SCHEMA = f"source_seq bigint, {EMPLOYEE_FIELDS}"

# Maps each job level to its description.
LEVEL_DESCRIPTIONS = {
    1: "Entry Level",
    2: "Mid Level",
    3: "Senior",
    4: "Lead/Staff",
    5: "Director",
    6: "VP",
    7: "C-Level",
}


def load_raw(warehouse: Warehouse, run: Run, extract: DataFrame) -> None:
    """Overwrite the raw table with the daily extract, without parsing, trimming or filtering."""
    warehouse.table(RAW).replace(
        conform_to_schema(extract, RAW_SCHEMA), load_id=run.load_id
    )


def stage(run: Run, raw: DataFrame) -> DataFrame:
    """Materialize the staging batch for reuse by downstream loads.

    Unparseable dates become null; they are counted in the same pass and logged.
    """
    observation = Observation()
    batch, row_count = materialize_with_count(
        employees.build_staging_batch(
            raw.observe(observation, *parse_error_counts(employees.DATE_PARSERS))
        )
    )
    if row_count:
        level = logging.WARNING if any(observation.get.values()) else logging.INFO
        logger.log(
            level,
            "Unreadable dates in the extract of %s: %s",
            run.execution_date,
            observation.get,
        )
    return batch


def load_current(warehouse: Warehouse, run: Run, batch: DataFrame) -> None:
    """Upsert a staging batch into the current table. Employees absent from the batch are retained."""
    merge_into(
        warehouse.table(CURRENT),
        batch,
        employees.KEY_COLUMNS,
        full_refresh=run.full_refresh,
        load_id=run.load_id,
    )


def load_snapshot(warehouse: Warehouse, run: Run, batch: DataFrame) -> None:
    """Load a staging batch into the snapshot table using delete+insert on the employee key."""
    delete_insert_into(
        warehouse.table(SNAPSHOT),
        batch,
        employees.KEY_COLUMNS,
        unique_keys=True,
        full_refresh=run.full_refresh,
        load_id=run.load_id,
    )


def load_scd(warehouse: Warehouse, run: Run, raw: DataFrame) -> None:
    """Apply a full extract to the SCD Type 2 table, treating missing employees as hard deletes.

    Records without an ID or a parseable record date are quarantined. A full refresh preserves history.
    """
    source = employees.latest(raw.where(employees.has_valid_id_and_date())).select(
        *employees.COLUMNS,
        full_name().alias("full_name"),
        run.clock.alias("snapshot_loaded_at"),
        start_of_day(parse_iso_date("record_date")).alias("updated_at"),
    )
    invalid_records = with_load_metadata(employees.unusable(raw), run)
    scd_table = warehouse.table(SCD)
    load_id = run.load_id
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(SCD_QUARANTINE).append(
            invalid_records, load_id=load_id
        ),
        lambda: apply_snapshot(
            scd_table,
            source,
            employees.KEY_COLUMNS,
            run.clock,
            hard_deletes=True,
            load_id=load_id,
        ),
    )


def load_fact(warehouse: Warehouse, run: Run, *, skip_existing: bool = False) -> None:
    """Append current rows for the execution date. An initial load or full refresh writes all current rows.

    With ``skip_existing``, employees who already have a fact row for that date are skipped.
    """
    fact = warehouse.table(FACT)
    if fact.has_load(run.load_id):
        return
    rows = warehouse.read(CURRENT).withColumn("loaded_at", run.clock)
    if run.full_refresh or not fact.exists():
        fact.replace(rows, load_id=run.load_id)
        return
    date_filter = col("record_date") == lit(run.execution_date)
    rows = rows.where(date_filter)
    if skip_existing:
        existing_keys = fact.scan().where(date_filter).select(*employees.KEY_COLUMNS)
        rows = join_on_keys(
            rows, existing_keys, employees.KEY_COLUMNS, "left_anti", nulls_match=True
        )
    fact.append(rows, load_id=run.load_id)


def build_department_dimension(departments: DataFrame, run: Run) -> DataFrame:
    """Return all departments, including inactive ones, with load metadata."""
    return with_load_metadata(
        conform_to_schema(departments, SCHEMAS["departments"]), run
    )


def build_job_title_dimension(job_titles: DataFrame, run: Run) -> DataFrame:
    """Return all job titles with level descriptions and load metadata."""
    enriched_titles = conform_to_schema(job_titles, SCHEMAS["job_titles"]).withColumn(
        "level_description", lookup_label("job_level", LEVEL_DESCRIPTIONS)
    )
    return with_load_metadata(enriched_titles, run)


def load_departments(warehouse: Warehouse, run: Run, departments: DataFrame) -> None:
    """Overwrite the department seed table and rebuild the dimension from it."""
    rows = build_department_dimension(
        overwrite_seed_table(warehouse, run, "departments", departments), run
    )
    warehouse.table(DEPARTMENTS).replace(rows, load_id=run.load_id)


def load_job_titles(warehouse: Warehouse, run: Run, job_titles: DataFrame) -> None:
    """Overwrite the job title seed table and rebuild the dimension from it."""
    rows = build_job_title_dimension(
        overwrite_seed_table(warehouse, run, "job_titles", job_titles), run
    )
    warehouse.table(JOB_TITLES).replace(rows, load_id=run.load_id)
