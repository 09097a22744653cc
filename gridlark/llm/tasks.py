"""Helpers for running NumPy code on executors in batches of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridlark.functions.columns import unique_column_name
from gridlark.llm.ragged import lengths_to_offsets
from gridlark.operators.joins import join_lookup

Batch = TypeVar("Batch")
Resource = TypeVar("Resource")

SLICE_BYTES = 2**20
BATCH_BYTES = 6 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PARQUET_READ_CONFIG = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

_ROW_OVERHEAD_BYTES = 64

# These lookup tables have many narrow rows, so the broadcast hash table is several times the size of the data.
join_small_lookup = partial(join_lookup, broadcast_bytes=16 * 2**20)


def configure_small_reads(spark: SparkSession) -> None:
    """Tune Parquet reads for long texts, without overriding existing session settings.

    Vectored reads fetch whole column chunks on pooled threads, each of which then retains an off-heap
    buffer of that size. Spark's default batch size of 4,096 rows also assumes short values.
    """
    for key, value in PARQUET_READ_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _configure_arrow_batches(spark: SparkSession) -> None:
    """Tune Parquet reads and limit Arrow batches to ``BATCH_BYTES``, without overriding session settings.

    Several copies of each batch are held off-heap, and Spark's default limit is ten times as large.
    """
    configure_small_reads(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _iter_releasing_memory(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield each batch, then release unused memory to the operating system.

    Otherwise the Arrow and NumPy allocators would each retain their peak memory for the worker's lifetime.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` over batches of bounded size."""
    _configure_arrow_batches(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_iter_releasing_memory(batches)), schema)


def slice_bounds(
    values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterable[tuple[int, int]]:
    """Return ``(start, end)`` indices of slices of about ``slice_bytes`` each, never splitting a value."""
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
        sizes *= values.nbytes // max(1, sizes.sum())
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(sizes + _ROW_OVERHEAD_BYTES)
    slice_ids = offsets[:-1] * round(offsets[-1] / slice_bytes) // max(1, offsets[-1])
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )


def sliced_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
    streamed: bool = True,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps an Arrow array to one of the same length.

    Spark's batches are sliced by byte size, so memory usage depends on text length only through the
    longest single text. If ``streamed`` is true, each slice's result is yielded immediately.
    Otherwise results are buffered per batch, which lets several UDF columns share one Python worker.
    """
    _configure_arrow_batches(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_releasing_memory(batches):
            for start, end in slice_bounds(batch, slice_bytes):
                yield func(batch[start:end]).cast(arrow_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.chunked_array(
            list(process_slices(iter([batch]))), arrow_type
        ).combine_chunks()

    # The UDF is deterministic, but without this flag Catalyst would re-evaluate it for a filter on its result.
    return F.arrow_udf(
        process_slices if streamed else process_batch, spark_type
    ).asNondeterministic()


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct only once."""
    tmp_col = unique_column_name("record", df)
    df = df.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def broadcast_resource(
    spark: SparkSession, factory: Callable[[], Resource]
) -> Callable[[], Resource]:
    """Broadcast ``factory`` and return a getter that lazily builds the resource once per worker.

    Python workers retain broadcast values between tasks, so the resource and its caches are reused.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_resource() -> Resource:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = pickle.loads(state["recipe"])()
        return state["built"]

    return get_resource


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Iterable[Column | str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Group by an integer key and apply ``func`` to each group, producing tuples that match ``schema``.

    Unlike ``applyInArrow``, this streams each group as batches sorted by ``order_by``, and sends many
    small groups to Python in a single batch.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            ):
                yield keys[start], batch[start:end]

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            for result in func(map(itemgetter(1), group)):
                buffer.append(result)
                if len(buffer) == batch_rows:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                    buffer = []
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by), process_groups, schema
    )
