"""Run data quality rules across tables and persist the failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, expr, inline, when

from rosterlake.functions.columns import any_of, sql_name, to_sql_literal
from rosterlake.operators.shaping import union_all
from rosterlake.quality.rules import Rule
from rosterlake.session import run_concurrently
from rosterlake.sources.literals import inline_rows
from rosterlake.sources.tables import Partitioning, PersistentTable

_RULE_KEY_COLUMNS = ("table_name", "column_name", "rule_name")
_RULE_PARTITIONING = Partitioning("rule", "concat_ws('.', rule_name, column_name)")


def _describe(rule: Rule, columns: Sequence[str]) -> Column:
    value_sql = sql_name(rule.column) if rule.column in columns else "null"
    return expr(
        f"struct({to_sql_literal(rule.name)} as rule_name, {to_sql_literal(rule.column)} as column_name, "
        f"string({value_sql}) as field_value)"
    )


def _row_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    failure_structs = [when(rule.fails, _describe(rule, df.columns)) for rule in rules]
    return df.where(any_of(rule.fails for rule in rules)).select(
        inline(array_compact(array(*failure_structs))),
        expr("1L as n_records"),
        expr("struct(*) as record"),
    )


def _query_failures(df: DataFrame, rule: Rule) -> DataFrame:
    failures_df = rule.failures(df)
    record_fields = ", ".join(
        sql_name(name) for name in df.columns if name in failures_df.columns
    )
    return failures_df.withColumn(
        "_rule", _describe(rule, failures_df.columns)
    ).selectExpr(
        "_rule.*",
        "n_records" if "n_records" in failures_df.columns else "1L as n_records",
        *([f"struct({record_fields}) as record"] if record_fields else []),
    )


def find_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the failures of all rules in a common schema. Row-level rules share a single scan.

    ``field_value`` is the failing value as a string, ``n_records`` is the number of rows the failure
    represents, and ``record`` is a struct of the source columns that the rule returned.
    """
    row_rules = [rule for rule in rules if rule.is_row_level]
    row_failure_dfs = [_row_failures(df, row_rules)] if row_rules else []
    return union_all(
        row_failure_dfs
        + [_query_failures(df, rule) for rule in rules if not rule.is_row_level]
    )


class FailureStore:
    """Storage for the latest run's failures: one table per validated table, partitioned by rule."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir

    def table(self, table_name: str) -> PersistentTable:
        """Return the table that stores all failures for ``table_name``."""
        return PersistentTable(
            self.spark, f"{self.folder}/{table_name}", _RULE_PARTITIONING
        )

    def of_rule(
        self, table_name: str, rule_name: str, column: str | None = None
    ) -> DataFrame:
        """Return one rule's failures, or an empty DataFrame if it passed."""
        return self.table(table_name).read(
            [f"{rule_name}.{column}" if column else rule_name]
        )


def run_suite(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, Sequence[Rule]],
    store: FailureStore,
) -> DataFrame:
    """Validate each table against its ``rules``, overwrite its stored failures, and return a report.

    The report has one row per rule with its ``severity``, number of ``failures`` and ``status``
    (``pass``, or the severity if the rule failed). Failures never raise; the caller decides how to
    handle them.
    """
    rule_rows = [
        (name, r.column, r.name, r.severity, 0) for name in tables for r in rules[name]
    ]
    if len({row[:3] for row in rule_rows}) < len(rule_rows):
        raise ValueError("A table has two rules of the same name on the same column")

    def validate_table(name: str) -> DataFrame:
        failure_table = store.table(name)
        failure_table.replace(find_failures(tables[name], rules[name]))
        return failure_table.read().selectExpr(
            f"{to_sql_literal(name)} as table_name",
            "column_name",
            "rule_name",
            "1 as failures",
        )

    failure_dfs = run_concurrently(
        store.spark, *[partial(validate_table, name) for name in tables]
    )
    schema = "table_name string, column_name string, rule_name string, severity string, failures int"
    return (
        union_all([inline_rows(store.spark, rule_rows, schema), *failure_dfs])
        .groupBy(*_RULE_KEY_COLUMNS)
        .agg(F.max("severity").alias("severity"), F.sum("failures").alias("failures"))
        .withColumn(
            "status", when(col("failures") > 0, col("severity")).otherwise("pass")
        )
    )
