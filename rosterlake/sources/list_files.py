"""Validate and parse uploaded CSV files, stored one file per row in the ``csv_text`` column.

Spark's CSV reader tolerates some malformed input, such as an unclosed quote, and cannot reject
individual files. Uploads must follow a strict format instead: lines end in LF or CRLF, empty lines are
skipped, double quotes may only enclose a whole field on a single line, and whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

_COMMA_AND_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


@dataclass(frozen=True)
class ListColumn:
    """A column definition: ``int``, ``boolean``, or ``string`` with an optional maximum length."""

    name: str
    kind: str = "string"
    max_length: int | None = None

    def problem(self, text: Column) -> Column:
        """Return the validation error for a field, or null if it is valid. Empty fields are valid."""
        if self.kind == "int":
            is_invalid = ~text.rlike(r"\A-?[0-9]+\z") | (
                text.isNotNull() & text.try_cast("int").isNull()
            )
            return when(is_invalid, f"{self.name} is not a 32-bit integer")
        if self.kind == "boolean":
            return when(
                ~text.rlike(r"(?i)\A(true|false)\z"),
                f"{self.name} is not true or false",
            )
        is_too_long = length(text) > lit(self.max_length)
        return when(
            is_too_long, f"{self.name} is longer than {self.max_length} characters"
        )


def _split_lines() -> Column:
    return array_remove(split("csv_text", r"\r?\n"), "")


def _data_lines() -> Column:
    return F.filter(_split_lines(), lambda _, index: index > 0)


def _fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def rejection_reason(columns: Sequence[ListColumn]) -> Column:
    """Return the first validation error for the file in ``csv_text``, or null if it is valid."""

    def validate_line(parsed_line: Column, index: Column) -> Column:
        line = parsed_line["line"]
        fields = parsed_line["fields"]
        error = coalesce(
            when(array_join(fields, ",") != line, "misplaced or unclosed quote"),
            when(size(fields) != len(columns), f"not {len(columns)} fields"),
            *[
                column.problem(_unquote_field(get(fields, i)))
                for i, column in enumerate(columns)
            ],
        )
        return concat(lit("data line "), (index + 1).cast("string"), lit(": "), error)

    header = get(_split_lines(), 0)
    parsed_lines = transform(
        _data_lines(),
        lambda line: struct(line.alias("line"), _fields(line).alias("fields")),
    )
    return (
        when(header.isNull(), "no header")
        .when(header != ",".join(column.name for column in columns), "wrong header")
        .otherwise(get(array_compact(transform(parsed_lines, validate_line)), 0))
    )


def parse_files(
    files_df: DataFrame, columns: Sequence[ListColumn], keep_columns: Sequence[str]
) -> DataFrame:
    """Parse validated files into one typed row per data line, with each file's ``keep_columns`` first."""
    return (
        files_df.select(*keep_columns, explode(_data_lines()).alias("_line"))
        .select(*keep_columns, _fields(col("_line")).alias("_fields"))
        .select(
            *keep_columns,
            *[
                _unquote_field(get("_fields", i)).cast(column.kind).alias(column.name)
                for i, column in enumerate(columns)
            ],
        )
    )
