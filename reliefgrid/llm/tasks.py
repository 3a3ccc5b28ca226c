"""Helpers for running vectorised Python UDFs over a text column in bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgrid.operators.lookup import unique_column_name

CHUNK_BYTES = 2 << 20
_BYTES_PER_ROW = 256
_ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(7 << 20))

T = TypeVar("T")


def text_of(column: Column | str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``chunk_bytes`` of ``text``, never splitting a text."""
    for batch in batches:
        for start, end in _chunk_bounds([batch["text"]], chunk_bytes):
            yield batch.slice(start, end - start)


def make_text_udf(
    func: Callable[..., pa.Array | dict],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Wrap ``func``, which maps Arrow arrays to one result per row, as an Arrow UDF.

    The first argument is a text column, with null treated as empty. ``func`` receives about
    ``chunk_bytes`` of whole texts per call, and returns a struct as a dict of its fields.

    Spark's default Arrow batches of up to 64 MB would be held in several copies, in both the JVM
    and the Python worker. This therefore lowers the session's batch size, unless it is already set.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES[0], None) is None:
        conf.set(*_ARROW_BATCH_BYTES)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            text_columns = [
                column for column in columns if pa.types.is_string(column.type)
            ]
            for start, end in _chunk_bounds(text_columns, chunk_bytes):
                result = func(*[column[start:end] for column in columns])
                is_struct = isinstance(result, dict)
                yield pa.record_batch(result).to_struct_array() if is_struct else result
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so Catalyst doesn't re-evaluate the UDF in each filter on its result.
    udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    return lambda text, *other_cols: udf(text_of(text), *other_cols)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(docs, "_result")
    with_struct = docs.withColumn(temp_col, struct_col)
    fields = {
        name: F.col(temp_col)[name]
        for name in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that caches its result per worker, across tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "result" not in cache:
            cache["result"] = pickle.loads(cache["recipe"])()
        return cache["result"]

    return get_or_create


def _chunk_bounds(
    text_columns: list[pa.Array], chunk_bytes: int
) -> Iterable[tuple[int, int]]:
    row_bytes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() for column in text_columns
    )
    cumulative_bytes = np.cumsum(row_bytes + _BYTES_PER_ROW, dtype=np.int64)
    starts = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes, prepend=-1))
    return pairwise([*starts.tolist(), len(cumulative_bytes)])
