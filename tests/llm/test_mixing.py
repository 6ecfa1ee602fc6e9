"""Tests for source mixing against a sequential weighted fair queuing reference."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from settlebook.llm.mixing import (
    mix_sources,
    get_mixed_documents,
    named_weights,
    cyclic_weights,
    source_mix,
    build_standard_mix,
)
from tests.llm.corpora import table, with_conflicting_columns
from tests.support.compare import collect_rows
from tests.support.sessions import FAST_CONF, create_session


def make_corpus(sizes_by_source: dict[str | None, list[int]]) -> list[tuple]:
    rows = [
        ("w\t" * size, None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def get_source_targets(mix) -> dict:
    return dict(collect_rows(mix.documents, "source", "target"))


def test_redistributes_unused_budget_of_exhausted_source(spark):
    # In code point order, the weights are B 5, a 2, é 1 and null 5; the budget is 600 words.
    rows = make_corpus({"a": [40], "B": [10], "é": [150], None: [200]})
    expected = {"B": 20, "a": 80, "é": 100, None: 400}
    assert get_source_targets(build_standard_mix(table(spark, rows))) == pytest.approx(
        expected
    )


def test_schedule_matches_fair_queuing_regardless_of_partitioning(spark):
    rng = random.Random(0)
    counts = {"hot": 300, "mid": 80, "few": 4, None: 60}
    rows = make_corpus(
        {name: rng.choices([0, 1, 5, 5, 40], k=n) for name, n in counts.items()}
    )
    mix = build_standard_mix(with_conflicting_columns(table(spark, rows)))

    queue_df = mix.documents.where("size > 0").withColumn("epoch", explode(lit([0, 1])))
    queue_df = queue_df.withColumn("draw", xxhash64("doc_id", "epoch", lit(0)))
    words_by_source, finish_times = Counter(), []
    columns = ("epoch", "draw", "doc_id", "source", "size", "target")
    for epoch, _, doc_id, source, size, target in sorted(
        collect_rows(queue_df, *columns)
    ):
        words_by_source[source] += size
        finish_times.append((words_by_source[source] / target, doc_id, epoch, size))
    expected, position = [], 0
    for _, doc_id, epoch, size in sorted(finish_times):
        if position + size <= 0.75 * words_by_source.total():
            expected.append((position, doc_id, epoch))
        position += size

    assert sorted(collect_rows(mix.schedule, "position", "doc_id", "epoch")) == expected
    session = create_session(spark, FAST_CONF | {"spark.sql.shuffle.partitions": "7"})
    repartitioned_mix = build_standard_mix(table(session, rows[::-1], partitions=5))
    assert (
        sorted(collect_rows(repartitioned_mix.schedule, "position", "doc_id", "epoch"))
        == expected
    )


def test_breaks_ties_by_lowest_id_and_excludes_unweighted_sources(spark):
    docs = table(
        spark, make_corpus({"a": [10], "b": [10], "unnamed": [10], None: [10]})
    )
    mix = mix_sources(docs, named_weights({"a": 1, "b": 1}), budget=0.25)
    assert get_source_targets(mix) == {"a": 5, "b": 5, "unnamed": 0, None: 0}
    assert collect_rows(mix.schedule, "doc_id") == [(0,)]


def test_oversized_budget_selects_every_document_in_every_epoch(spark):
    rows = make_corpus({"a": [3, 0], "b": [300_000]}) + [
        (7, None, None, "c"),
        (None, "w", None, "a"),
    ]
    docs = with_conflicting_columns(table(spark, rows + rows[:1]))
    mixed_df = get_mixed_documents(
        docs, mix_sources(docs, cyclic_weights([1]), budget=9, epochs=2)
    )
    assert mixed_df.columns == docs.columns
    assert (
        sorted(collect_rows(mixed_df, "doc_id", "size"))
        == [(0, "size")] * 2 + [(2, "size")] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = build_standard_mix(table(spark, rows))
    assert (
        collect_rows(mix.documents, "target") == [(0.0,)] * len(rows)
        and collect_rows(mix.schedule) == []
    )


def test_each_sample_source_is_within_one_document_of_target(default_spark, sample_dir):
    result = source_mix(default_spark, sample_dir).toPandas()
    sources = result.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"]).all()
    assert (result.taken / result["size"]).isin([0, 1, 2]).all()
