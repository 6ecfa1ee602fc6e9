"""Tests for exact deduplication within a batch and against earlier batches."""

import hashlib

import pyarrow.parquet as pq
import pytest

from settlebook.llm.digest_index import DigestIndex, drop_exact_duplicates, exact_copies
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    folded,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_spec, collect_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spreading_spark, tmp_path):
    return DigestIndex(spreading_spark, str(tmp_path / "it's an index"), buckets=3)


def test_keeps_largest_id_among_duplicates(spreading_spark, index):
    long_text = generate_text(0, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + "!",
        long_text.upper(),
        *["a flood of copies"] * 40,
    ]
    actual = sorted(collect_rows(index.admit(make_documents(spreading_spark, texts))))
    for doc_id, text in enumerate(map(folded, texts)):
        group_ids = [
            other_id
            for other_id, candidate in enumerate(texts)
            if folded(candidate) == text
        ]
        digest = hashlib.sha256(text.encode()).digest()
        assert actual[doc_id] == (
            doc_id,
            max(group_ids),
            len(group_ids),
            doc_id == max(group_ids),
            digest,
        )


def test_reopened_index_deduplicates_against_earlier_batches(spark, index, tmp_path):
    index.admit(table(spark, [(1, "old"), (2, "other")]))
    assert spark.sql("SHOW TABLES LIKE 'digest_index_*'").isEmpty()
    reopened = DigestIndex(spark, str(tmp_path / "it's an index"))
    batch_df = table(spark, [(7, "OLD"), (8, "new"), (9, "new")])
    for _ in range(2):
        actual = sorted(collect_rows(reopened.admit(batch_df), *RESULT_COLUMNS))
        assert actual == [(7, 1, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
        assert sorted(collect_rows(reopened.entries(), "keep_id")) == [(1,), (2,), (9,)]
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, str(tmp_path / "it's an index"), buckets=4)


def test_index_is_stored_in_sorted_buckets_and_not_shuffled(
    spreading_spark, index, tmp_path
):
    result = index.admit(make_documents(spreading_spark, [str(i) for i in range(100)]))
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert len(digests_per_file) == 3 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    plan = index.unseen(result)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_removes_duplicate_rows_and_preserves_columns(spreading_spark, index):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, None), (None, "b")]
    docs = with_conflicting_columns(table(spreading_spark, rows))
    deduplicated = drop_exact_duplicates(docs, index)
    assert deduplicated.columns == docs.columns
    assert sorted(collect_rows(deduplicated, "doc_id", "text", "kept")) == [
        (2, "a", "kept"),
        (3, None, "kept"),
    ]


def test_empty_batch_leaves_index_unchanged(spreading_spark, index):
    assert (
        collect_rows(index.admit(table(spreading_spark, [])))
        == collect_rows(index.entries())
        == []
    )


def test_exact_copies_matches_spec(default_spark, sample_dir):
    assert_matches_spec(
        exact_copies(default_spark, sample_dir), "exact_copies", sample_dir
    )
