"""Helpers for the documents table, and the word definition shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    regexp_extract_all,
    struct,
)

from settlebook.functions import ColumnOrName
from settlebook.operators.skew import skew_join
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import table_path

WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `<data_dir>/documents.parquet`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def sanitized_text() -> Column:
    """Return `text` with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `doc_id`, the `sanitized_text` and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text(), *extra_columns
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, for operators that reference other documents by id."""
    return docs.filter(col("doc_id").isNotNull())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return the full row with the greatest text in sort order for each non-null `doc_id`.

    Ties are broken on the other columns, so the result is deterministic across runs and retries.
    Duplicates are detected from the id column alone, and only their rows are compared.
    """
    docs = drop_null_ids(docs)
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    unique_rows = skew_join(rows, duplicate_ids, "doc_id", "left_anti")
    duplicate_rows = skew_join(rows, duplicate_ids, "doc_id", "left_semi")
    max_row = max_by("row", struct("text", col("row").cast("string"))).alias("row")
    return unique_rows.select("row.*").union(
        duplicate_rows.groupBy("doc_id").agg(max_row).select("row.*")
    )


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def filter_documents_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each distinct `doc_id` in `ids_df`."""
    return fetch_documents(docs, ids_df, "left_semi")


def fetch_documents(
    docs: DataFrame, ids_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up the document for each row of `ids_df`, preserving column order and arbitrary names.

    The id set grows with the corpus, so it is never broadcast. Within a partition the ids are small
    relative to the texts, so a shuffle hash join is used to avoid sorting the texts.
    """
    joined = deduplicate_by_id(docs).join(
        ids_df.select("doc_id").hint("shuffle_hash"), "doc_id", how
    )
    return joined.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))
