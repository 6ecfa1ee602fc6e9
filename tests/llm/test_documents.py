"""Tests that all operators keyed on document ID resolve duplicate IDs to the same row."""

import pytest
from pyspark.sql.functions import create_map, lit

from settlebook.llm.digest_index import DigestIndex, drop_exact_duplicates
from settlebook.llm.documents import filter_documents_by_id, deduplicate_by_id
from settlebook.llm.jaccard import cluster_near_duplicates
from settlebook.llm.mixing import mix_sources, get_mixed_documents, named_weights
from settlebook.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows

LESSER = "a " + generate_text(1, 79)
GREATER = "z " + generate_text(2, 59)
VERSIONS = [(1, LESSER), (1, GREATER), (2, LESSER), (3, GREATER), (None, LESSER)]


@pytest.mark.parametrize("session", ["spark", "spreading_spark"])
def test_deduplicate_by_id_keeps_max_text_regardless_of_other_columns(request, session):
    rows = [(1, None, "z"), (1, "b", "x"), (1, "b", "y"), *[(1, "a")] * 200]
    rows += [(2, None), (2, None), (3, "c"), (None, "")]
    docs = with_conflicting_columns(table(request.getfixturevalue(session), rows))
    docs = docs.withColumns(
        {name: create_map(lit(1), "text") for name in ("row", "_salt")}
    )
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.dtypes == docs.dtypes
    actual = sorted(collect_rows(deduplicated, "doc_id", "text", "lang"))
    assert actual == [(1, "b", "y"), (2, None, None), (3, "c", None)]


def test_filtering_unique_ids_avoids_aggregate_sort_and_broadcast(spark):
    filtered = filter_documents_by_id(
        make_documents(spark, ["a", "b", "c"]), spark.range(2).toDF("doc_id")
    )
    assert sorted(collect_rows(filtered, "text")) == [("a",), ("b",)]
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Aggregate", "Sort", "Broadcast"))


def test_clustering_ignores_superseded_text(spark):
    actual = sorted(collect_rows(cluster_near_duplicates(table(spark, VERSIONS))))
    assert actual == [(1, 56, 1), (2, 76, 2), (3, 56, 1)]


def test_passage_removal_ignores_superseded_text(spark):
    cleaned = remove_repeated_passages(table(spark, VERSIONS))
    actual = sorted(collect_rows(cleaned, "doc_id", "text"))
    assert actual == [(1, GREATER), (1, GREATER), (2, LESSER), (3, "")]


def test_exact_deduplication_ignores_superseded_text(spark):
    docs = table(spark, [(2, LESSER), (2, GREATER), (1, LESSER)])
    deduplicated = drop_exact_duplicates(docs, DigestIndex.at(spark, None))
    assert sorted(collect_rows(deduplicated, "doc_id", "text")) == [
        (1, LESSER),
        (2, GREATER),
    ]


def test_mixed_documents_match_scheduled_sizes(spark):
    docs = table(spark, VERSIONS)
    mix = mix_sources(docs, named_weights({}, others=1.0))
    assert sorted(collect_rows(mix.schedule, "doc_id", "size")) == [
        (1, 60),
        (2, 80),
        (3, 60),
    ]
    actual = sorted(collect_rows(get_mixed_documents(docs, mix), "doc_id", "text"))
    assert actual == [(1, GREATER), (2, LESSER), (3, GREATER)]
