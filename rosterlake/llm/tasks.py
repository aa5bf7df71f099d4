"""Helpers for running vectorized code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.session import get_shared_dir
from rosterlake.sources.files import HadoopDirectory
from rosterlake.sources.literals import as_schema

Columns = Sequence[pa.Array | np.ndarray | list]

SLICE_BYTES = 1 << 20

_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def sanitize_text(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges of total size at most ``limit``. An oversized item gets its own range."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    "right",
                )
            ),
            start + 1,
        )
        yield start, stop
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes in the last column. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, limit):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns, shipping this package to the executors."""
    spark = df.sparkSession
    _distribute_package(spark)
    schema = as_schema(schema).toNullable()
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches with the boundary offsets of their complete groups.

    The input must be sorted by ``keys``, which must be non-null integer columns.
    """
    buffered = None
    for batch in chain(batches, [None]):
        if batch is not None:
            buffered = (
                batch if buffered is None else pa.concat_batches([buffered, batch])
            )
        if buffered is not None and buffered.num_rows:
            key_values = np.stack([buffered[key].to_numpy() for key in keys])
            offsets = np.flatnonzero(
                np.r_[
                    True,
                    (key_values[:, 1:] != key_values[:, :-1]).any(axis=0),
                    batch is None,
                ]
            )
            yield buffered, offsets
            buffered = buffered.slice(offsets[-1])


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group, sorted by ``order``. The caller must bound the group sizes."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in iter_complete_groups(batches, keys):
            for start, stop in pairwise(offsets):
                yield func(batch.slice(start, stop - start))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus the columns that ``func`` derives from each row's text."""
    input_df = df.select(*keep, sanitize_text(text))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, limit):
            yield [*batch.columns[:-1], *func(batch.columns[-1])]

    return map_batches(
        input_df,
        process_partition,
        StructType([*input_df.schema.fields[:-1], *as_schema(added_schema).fields]),
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, keeping all columns. Does not shuffle."""
    aliases = [f"c{i}" for i in range(len(docs.columns))]
    text_col = aliases[docs.columns.index("text")]
    input_df = docs.toDF(*aliases).select(
        *[alias for alias in aliases if alias != text_col],
        make_valid_utf8(col(text_col).cast("string")).alias(text_col),
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield batch.filter(predicate(batch.columns[-1].fill_null(""))).columns

    return (
        map_batches(input_df, process_partition, input_df.schema)
        .select(*aliases)
        .toDF(*docs.columns)
    )


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, unless it was loaded from an archive."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
    archive_name = f"{shared_dir.new_name('code')}.zip"
    shared_dir.publish(archive_name, buffer.getvalue())
    sc.addPyFile(shared_dir.uri(archive_name))
    _contexts_with_package.add(sc)
