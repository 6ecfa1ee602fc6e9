"""Exact deduplication against a persistent index of previously seen texts.

The index is a Parquet table bucketed and sorted by digest. Each new batch is aggregated to one row
per digest and sort-merge joined to the index without shuffling the index. New digests are then
appended. Identifying duplicates never shuffles the text.
"""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from settlebook.llm.documents import (
    drop_null_ids,
    filter_documents_by_id,
    deduplicate_by_id,
    read_documents,
    select_texts,
)
from settlebook.llm.tasks import LARGE_CHUNK, map_chunks
from settlebook.operators.skew import skew_join
from settlebook.runtime.files import list_folder_names, make_folder, qualify_path
from settlebook.runtime.scratch import (
    materialize,
    materialize_steps,
    create_scratch_folder,
)
from settlebook.runtime.sizing import shuffle_partitions

_LAYOUT_PREFIX = "buckets_"


class DigestIndex:
    """Index from each ingested text's SHA-256 `digest` to the `keep_id` of its canonical document.

    Texts are compared after lowercasing A-Z, with null treated as empty. The number of `buckets`
    is fixed when the index is created and defaults to the number of shuffle partitions.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        layout_dirs = [
            name
            for name in list_folder_names(spark, path)
            if name.startswith(_LAYOUT_PREFIX)
        ]
        stored_buckets = (
            int(layout_dirs[0].removeprefix(_LAYOUT_PREFIX)) if layout_dirs else None
        )
        if stored_buckets and buckets and stored_buckets != buckets:
            raise ValueError(
                f"the index in {path} has {stored_buckets} buckets, not {buckets}"
            )
        self._spark = spark
        self._buckets = stored_buckets or buckets or shuffle_partitions(spark)
        self._location = qualify_path(spark, f"{path}/{_LAYOUT_PREFIX}{self._buckets}")
        make_folder(spark, self._location)

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "DigestIndex":
        """Open the index at `path` if given, or create a temporary one in the scratch folder."""
        return cls(spark, path or create_scratch_folder(spark, "digests"))

    def entries(self) -> DataFrame:
        """Return the index rows as a table that supports bucketed joins on `digest`."""
        with self._as_table() as table:
            return self._spark.table(table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return self._merge(df, "left_anti")

    def admit(self, docs: DataFrame) -> DataFrame:
        """Add a batch's new digests to the index and map each row to its canonical document.

        Returns `doc_id`, `keep_id`, `group_size`, `kept` and `digest`. An already indexed text
        retains its `keep_id`; among new duplicates, the largest `doc_id` is kept. `group_size`
        counts the batch's rows with that text, including duplicate rows. Rows with a null id are
        dropped. The operation is idempotent: resubmitting a batch adds nothing and returns the
        same result, so an interrupted run can safely be retried.
        """

        def index_batch() -> DataFrame:
            digests = materialize(_compute_digests(docs))
            groups = digests.groupBy("digest").agg(
                F.max("doc_id").alias("largest_id"), count("*").alias("group_size")
            )
            groups = materialize(groups)
            new_entries = self.unseen(
                groups.select("digest", col("largest_id").alias("keep_id"))
            )
            with self._as_table() as table:
                new_entries.write.insertInto(table)
            indexed_groups = materialize(
                self._merge(groups.drop("largest_id"), "inner")
            )
            is_canonical = (col("doc_id") == col("keep_id")).alias("kept")
            joined = skew_join(digests, indexed_groups, "digest")
            return joined.select(
                "doc_id", "keep_id", "group_size", is_canonical, "digest"
            )

        return materialize_steps(self._spark, index_batch)

    def _merge(self, df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join `df` to the index on `digest`.

        Repartitioning to match the buckets means each task reads one bucket and appends one file.
        """
        repartitioned = df.repartition(self._buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the files as an external table, since bucketing requires a catalog."""
        table = f"digest_index_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table} (digest binary, keep_id long) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS"
            " LOCATION {location}",
            location=self._location,
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Index the documents and return one row per canonical document, with all its columns.

    Rows are first deduplicated by id, keeping the greatest text, so the index never records a
    text that was dropped from the output.
    """
    return filter_documents_by_id(
        docs, index.admit(deduplicate_by_id(docs)).filter("kept")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    # Use Arrow: Spark's `lower` also changes non-ASCII letters, and `translate` looks up every character.
    def hash_chunk(chunk: pa.RecordBatch) -> list:
        lowercased = pc.ascii_lower(chunk["text"])
        return [
            chunk["doc_id"],
            [hashlib.sha256(text.as_buffer()).digest() for text in lowercased],
        ]

    return map_chunks(
        select_texts(drop_null_ids(docs)),
        hash_chunk,
        "doc_id long, digest binary",
        LARGE_CHUNK,
    )


def exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, and update the index."""
    dedup_results = DigestIndex.at(spark, index_dir).admit(
        read_documents(spark, data_dir)
    )
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )
