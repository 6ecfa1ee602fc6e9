"""Tests for the corpus pipeline, stage by stage and end to end."""

from collections import Counter

import corpus_pipeline
from settlebook.llm.documents import read_documents
from settlebook.runtime.scratch import materialize
from tests.llm.corpora import SYLLABLES, generate_text, table, with_conflicting_columns
from tests.support.compare import collect_rows

CLEAN_DOCS = [
    (
        doc_id,
        generate_text(doc_id, 60, language),
        language,
        ["a", "b", None][doc_id // 20],
    )
    for doc_id, language in enumerate(list(SYLLABLES) * 20)
]
DIRTY_DOCS = [
    (100, None, "north", "a"),
    (101, "404 ...", None, "a"),
    (102, CLEAN_DOCS[0][1].upper(), None, "a"),
    (103, CLEAN_DOCS[3][1] + " afterword", "north", "b"),
    (104, generate_text(104, 1000), "north", "a"),
    CLEAN_DOCS[5],
]


def test_each_stage_removes_only_expected_documents(spark, data_dir, encode):
    docs = with_conflicting_columns(table(spark, CLEAN_DOCS + DIRTY_DOCS))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    results = [read_documents(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(materialize(stage(spark, results[-1], data_dir)))

    initial, identified, exact_deduped, near_deduped, mixed = (
        Counter(doc_id for (doc_id,) in collect_rows(result, "doc_id"))
        for result in results[:-1]
    )
    assert sorted(initial - identified) == [100, 101]
    assert sorted(identified - exact_deduped) == [0, 5] and exact_deduped[5] == 1
    assert sorted(exact_deduped - near_deduped) == [103]
    assert mixed.keys() < near_deduped.keys() and set(mixed.values()) == {1, 2}

    token_counts = Counter()
    for doc_id, length in collect_rows(results[-1], "doc_id", "length"):
        token_counts[doc_id] += length
    texts = {row[0]: row[1] for row in CLEAN_DOCS + DIRTY_DOCS}
    assert token_counts == {
        i: copies * (len(encode(texts[i])) + 1) for i, copies in mixed.items()
    }
    assert sorted(collect_rows(corpus_pipeline.run(spark, data_dir))) == sorted(
        collect_rows(results[-1])
    )


def test_empty_corpus_returns_no_sequences(spark, data_dir):
    table(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == []
