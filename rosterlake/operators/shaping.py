"""Schema conformance: type casting, string parsing and unions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StructType

from rosterlake.functions.text import concat_matching_names
from rosterlake.sources.literals import as_schema

Parsers = Mapping[str, Callable[[str], Column]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast the schema's columns in order, failing on any value that cannot be cast.

    Fractional values cast to an integer type are rounded, not truncated.
    """
    columns = []
    for field in as_schema(schema):
        value = col(field.name)
        is_fractional = isinstance(df.schema[field.name].dataType, FractionalType)
        if is_fractional and isinstance(field.dataType, IntegralType):
            value = F.round(value)
        columns.append(
            _raise_if_unparsed(field.name, value.try_cast(field.dataType)).alias(
                field.name
            )
        )
    return df.select(*columns)


def parse_columns(
    df: DataFrame, parsers: Parsers, *, strict: bool = False
) -> DataFrame:
    """Replace string columns with their parsed values.

    Unparseable values become null. With ``strict``, they fail the job with an error naming the column.
    """
    parsed = {name: parse(name) for name, parse in parsers.items()}
    if strict:
        parsed = {
            name: _raise_if_unparsed(name, value) for name, value in parsed.items()
        }
    return df.withColumns(parsed)


def unparseable_columns(parsers: Parsers) -> Column:
    """Return the comma-separated names of the columns that fail to parse, or null if none do."""
    return concat_matching_names(_parse_error_conditions(parsers))


def parse_error_counts(parsers: Parsers) -> list[Column]:
    """Return aggregate expressions that count each column's parse errors, aliased to its name."""
    return [
        count_if(is_error).alias(name)
        for name, is_error in _parse_error_conditions(parsers).items()
    ]


def count_parse_errors(df: DataFrame, parsers: Parsers) -> DataFrame:
    """Return a single row with the number of parse errors in each column."""
    return df.agg(*parse_error_counts(parsers))


def _parse_error_conditions(parsers: Parsers) -> dict[str, Column]:
    return {
        name: col(name).isNotNull() & parse(name).isNull()
        for name, parse in parsers.items()
    }


def _raise_if_unparsed(name: str, converted: Column) -> Column:
    message = concat(lit(f"Unreadable value in {name}: "), col(name).cast("string"))
    return coalesce(converted, when(col(name).isNotNull(), raise_error(message)))
