"""Tests for the size of the Arrow batches sent to Python workers."""

from settlebook.llm.tasks import BATCH_BYTES_CONF, LARGE_CHUNK, map_chunks
from tests.support.compare import collect_rows


def collect_received_batches(spark) -> list[tuple[int, int]]:
    texts_df = spark.range(5000, numPartitions=1).selectExpr(
        "repeat('x', 4000) AS text"
    )
    batch_sizes_df = map_chunks(
        texts_df,
        lambda batch: [[batch.num_rows], [batch.nbytes]],
        "rows long, bytes long",
        2**40,
    )
    return collect_rows(batch_sizes_df)


def test_batches_do_not_exceed_chunk_size(spark):
    row_counts, byte_sizes = zip(*collect_received_batches(spark.newSession()))
    assert sum(row_counts) == 5000 and max(byte_sizes) <= LARGE_CHUNK


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "64m")
    assert [num_rows for num_rows, _ in collect_received_batches(session)] == [5000]
