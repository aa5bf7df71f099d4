"""Column definitions, loading and length validation for manually maintained seed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from rosterlake.context import Run
from rosterlake.operators.shaping import conform_to_schema, union_all
from rosterlake.sources.inputs import SCHEMAS
from rosterlake.sources.list_files import ListColumn
from rosterlake.warehouse.store import OVERLONG_VALUES, SEEDS, Warehouse

# Column definitions for the two seed tables.
SEED_COLUMNS = {
    "departments": (
        ListColumn("department_id", "int"),
        ListColumn("department_name", max_length=100),
        ListColumn("department_code", max_length=10),
        ListColumn("cost_center", max_length=20),
        ListColumn("is_active", "boolean"),
    ),
    "job_titles": (
        ListColumn("job_title_id", "int"),
        ListColumn("job_title", max_length=100),
        ListColumn("job_level", "int"),
        ListColumn("job_family", max_length=50),
        ListColumn("is_management", "boolean"),
    ),
}


def get_max_lengths(seed_name: str) -> dict[str, int]:
    """Return the declared maximum length, in code points, of each string column in a seed."""
    return {
        column.name: column.max_length
        for column in SEED_COLUMNS[seed_name]
        if column.max_length
    }


def overwrite_seed_table(
    warehouse: Warehouse, run: Run, seed_name: str, df: DataFrame
) -> DataFrame:
    """Overwrite a seed table without dropping rows or truncating values, then read it back."""
    table = warehouse.table(SEEDS[seed_name])
    table.replace(conform_to_schema(df, SCHEMAS[seed_name]), load_id=run.load_id)
    return table.read()


def record_overlong_values(warehouse: Warehouse) -> int:
    """Overwrite the table of seed values that exceed their maximum length and return its row count."""

    def find_length_violations(seed_name: str) -> DataFrame:
        column_structs = [
            struct(
                lit(seed_name).alias("list_name"),
                lit(name).alias("column_name"),
                lit(max_length).alias("declared_length"),
                col(name).alias("value"),
            )
            for name, max_length in get_max_lengths(seed_name).items()
        ]
        unpivoted = warehouse.read(SEEDS[seed_name]).select(
            inline(array(*column_structs))
        )
        return unpivoted.where("length(value) > declared_length")

    existing_seeds = [
        seed_name
        for seed_name, table in SEEDS.items()
        if warehouse.table(table).exists()
    ]
    warehouse.table(OVERLONG_VALUES).replace(
        union_all(map(find_length_violations, existing_seeds))
    )
    return warehouse.row_count(OVERLONG_VALUES)
