"""Tests comparing sketch subtraction with the exact set difference of paragraphs."""

import random

import pytest
from pyspark.sql.functions import xxhash64

from settlebook.llm.fingerprints import compare_versions, reconcile
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.compare import collect_rows


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def paragraphs(text: str | None) -> set[str]:
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def compare_text_pairs(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    versions = spark.createDataFrame(rows, "doc_id long, before string, after string")
    return compare_versions(with_conflicting_columns(versions), "before", "after")


def test_sketch_decoding_recovers_differences_of_any_size(spark):
    rng = random.Random(0)
    sizes = [*range(2, 120, 2), 900]
    pairs = [
        tuple(lines(rng.sample(range(size), size // 2)) for _ in "ab") for size in sizes
    ]
    pairs += [
        (lines(range(20_000)), lines(range(1, 20_002))),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    ]
    paragraph_rows = [
        (line,)
        for line in set().union(*(paragraphs(t) for pair in pairs for t in pair))
    ]
    hashes = dict(
        collect_rows(
            spark.createDataFrame(paragraph_rows, "line string").select(
                "*", xxhash64("*")
            )
        )
    )

    actual = sorted(
        collect_rows(
            compare_text_pairs(spark, pairs), "doc_id", "removed", "added", "likeness"
        )
    )
    for (_, removed, added, similarity), pair in zip(actual, pairs, strict=True):
        old, new = map(paragraphs, pair)
        assert removed == sorted(map(hashes.get, old - new))
        assert added == sorted(map(hashes.get, new - old))
        assert similarity == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )


def test_fingerprints_are_bounded_and_ignore_order_duplicates_and_surrounding_whitespace(
    spark,
):
    pairs = [
        ("a\nb", " b\r\n\na\na"),
        (None, ""),
        ("a\nb", "a\nB"),
        (lines(range(5000)), "a\nb"),
    ]
    actual = sorted(
        collect_rows(
            compare_text_pairs(spark, pairs),
            "doc_id",
            "old_fingerprint",
            "new_fingerprint",
        )
    )
    assert [old == new for _, old, new in actual] == [True, True, False, False]
    assert actual[0][1] == actual[3][2] and len(actual[3][1]) < 2000


def test_long_text_without_line_breaks_is_compared_by_sentence(spark):
    def make_single_line_text(start: int, count: int, terminator: str) -> str:
        return "".join(
            f"sentence {number}{terminator}" for number in range(start, start + count)
        )

    cases = [(99, ". "), (99, "?  "), (99, "。"), (3, ". "), (99, ", ")]
    pairs = [
        (make_single_line_text(0, *case), make_single_line_text(1, *case))
        for case in cases
    ]
    actual = sorted(
        collect_rows(compare_text_pairs(spark, pairs), "doc_id", "likeness")
    )
    assert [similarity for _, similarity in actual] == [0.98, 0.98, 0.98, 0, 0]


def test_stored_fingerprints_recover_small_diff_and_flag_large_diff_as_incomplete(
    spark,
):
    pairs = [(lines(range(3000)), lines(range(shift, 3001))) for shift in (2, 500)]
    stored = spark.createDataFrame(compare_text_pairs(spark, pairs).toArrow())
    reconciled = stored.withColumn(
        "alone", reconcile("old_fingerprint", "new_fingerprint")
    )
    small, large = sorted(
        collect_rows(reconciled, "doc_id", "removed", "added", "alone")
    )
    assert (sorted(small[3]["removed"]), small[3]["added"]) == small[1:3]
    assert small[3]["is_whole"] and not large[3]["is_whole"]


def test_handles_duplicate_rows_and_empty_input_without_python_udfs_or_shuffle(spark):
    versions = spark.createDataFrame(
        [(None, "a", "a\nb")] * 2, "doc_id long, a string, b string"
    )
    result = compare_versions(versions, "a", "b")
    assert collect_rows(result, "doc_id", "likeness") == [(None, 0.5)] * 2
    assert collect_rows(compare_text_pairs(spark, [])) == []
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
