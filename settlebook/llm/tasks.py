"""Helpers for running vectorized code in Spark tasks on Arrow chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Value = TypeVar("Value")

# Vectorized code needs tens of bytes of memory per byte of text. Small chunks fit in the CPU cache;
# large chunks suit code that benefits from values repeated across a chunk's rows.
SMALL_CHUNK, LARGE_CHUNK = 2**19, 2**23
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to fit a large chunk, unless a size is already configured.

    A task holds several off-heap copies of a batch. At Spark's default size these use more memory
    than the processing itself. The size can only be configured for the whole session.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, LARGE_CHUNK // 2)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = SMALL_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of the batches in order, each at most `size` bytes or a single row."""
    for batch in batches:
        midpoint = batch.num_rows // 2
        if midpoint and batch.nbytes > size:
            yield from iter_chunks([batch[:midpoint], batch[midpoint:]], size)
        elif batch.num_rows:
            yield batch


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size: int = SMALL_CHUNK,
) -> DataFrame:
    """Apply `func` to each chunk. It must return one array-like per `schema` column, in order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size):
            yield pa.record_batch(list(func(chunk)), schema=arrow_schema)
        # Release unused memory so that an idle worker does not retain Arrow's peak allocation.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Return a getter that lazily builds an expensive value once per Python worker."""
    # A worker reuses its copy of a broadcast variable across the tasks of a job.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Value:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
