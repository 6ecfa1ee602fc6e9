"""Exact Jaccard similarity join on word shingle sets, and near-duplicate clustering.

With shingles sorted by ascending frequency, two sets that meet the threshold must share one of
their first few shingles, so only those prefixes are joined. Length and positional filters are
applied in the join, a suffix filter is applied to the two sets, and each pair that passes all three
is verified once. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

A document's set contains its distinct n-grams of `width` words, with A-Z lower-cased. A shorter
text is a single shingle, and a text that is null or has no words has an empty set and no matches.
The threshold is inclusive. Rows are deduplicated by id, keeping the greatest text, and rows with a
null id are dropped.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
)

from settlebook.llm.documents import (
    filter_documents_by_id,
    deduplicate_by_id,
    read_documents,
    select_texts,
)
from settlebook.llm.shingles import assign_set_ids, rank_shared_shingles
from settlebook.llm.tasks import LARGE_CHUNK, map_chunks
from settlebook.operators.components import connected_components
from settlebook.operators.skew import skew_join
from settlebook.runtime.scratch import materialize, materialize_steps

_PAIR_COLUMNS = ["left_id", "right_id"]
_SUFFIX_PARTS = 32


class SimilarPairs(NamedTuple):
    """`links` between sets (`left_id`, `right_id`, `jaccard`), and each `doc_id`'s `set_id`."""

    links: DataFrame
    members: DataFrame


class _PrefixIndex(NamedTuple):
    """`sets` holds the distinct sets that could match, and `prefixes` their leading shingles.

    Each row of `prefixes` has the set's `size`, a shingle's `rank`, and `rest`, the number of
    shingles remaining in the set, including that one.
    """

    members: DataFrame
    sets: DataFrame
    prefixes: DataFrame
    threshold: Fraction


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> SimilarPairs:
    """Find all similar pairs of distinct sets, identifying each set by its smallest `doc_id`.

    A group of n near-duplicates yields about n * n / 2 pairs; to deduplicate, use
    `cluster_near_duplicates`.
    """
    index = _build_index(docs, width, threshold)
    singletons = index.prefixes.withColumn("component", col("set_id"))
    return SimilarPairs(
        _verify(_find_cross_component_pairs(singletons, index.threshold), index),
        index.members,
    )


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id`, its cluster's smallest id.

    The clusters are the connected components of the full similarity graph, but pairs that are
    already connected are skipped. Each set is first compared with one hub per prefix shingle, which
    connects a large group of near-duplicates in linear time; then all cross-component candidate
    pairs are checked.
    """

    def build_clusters() -> DataFrame:
        index = _build_index(docs, width, threshold)
        hub_pairs = materialize(_find_hub_pairs(index.prefixes, index.threshold))
        components = connected_components(
            _verify(hub_pairs, index).select(*_PAIR_COLUMNS)
        )

        prefixes = materialize(_with_components(index.prefixes, components))
        candidates = _find_cross_component_pairs(prefixes, index.threshold).join(
            hub_pairs, _PAIR_COLUMNS, "left_anti"
        )
        new_edges = materialize(_verify(candidates, index).select(*_PAIR_COLUMNS))
        if not new_edges.isEmpty():
            components = connected_components(new_edges.union(components))
        clusters = _with_components(index.members, components)
        return clusters.select(
            "doc_id", "n_shingles", col("component").alias("component_id")
        )

    return materialize_steps(docs.sparkSession, build_clusters)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    clusters = cluster_near_duplicates(docs, width, threshold)
    return filter_documents_by_id(docs, clusters.filter("doc_id = component_id"))


def _build_index(docs: DataFrame, width: int, threshold: float) -> _PrefixIndex:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts(deduplicate_by_id(docs))
    members = materialize(assign_set_ids(texts, width))
    # Number of a set's shared shingles that another set can lack and still meet the threshold.
    slack = size("ranks") - _ceil_fraction(min_similarity, col("size"))
    sets = materialize(rank_shared_shingles(texts, members, width).filter(slack >= 0))
    prefix = posexplode(F.slice("ranks", 1, (slack + 1).cast("int"))).alias(
        "position", "rank"
    )
    prefixes = sets.select("set_id", "size", size("ranks").alias("shared"), prefix)
    remaining = (col("shared") - col("position")).alias("rest")
    prefixes = materialize(prefixes.select("set_id", "size", "rank", remaining))
    return _PrefixIndex(members, sets, prefixes, min_similarity)


def _find_hub_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with the hub of each of its prefix shingles.

    A shingle's hub is the set in which it has the earliest position, which is likely the original.
    """
    position = (col("size") - col("rest")).alias("position")
    hub = F.min(struct(position, "set_id", "size", "rest")).alias("other")
    hubs = (
        prefixes.groupBy("rank").agg(hub, F.count("*").alias("sets")).filter("sets > 1")
    )
    joined = skew_join(prefixes, materialize(hubs), "rank")
    return _filter_candidates(joined.filter("set_id <> other.set_id"), threshold)


def _find_cross_component_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all candidate pairs of sets in different components.

    For each shingle, one side of the self-join excludes its largest component, so pairs within
    that component are never generated.
    """
    component_stats = prefixes.groupBy("rank", "component").agg(
        F.count("*").alias("sets"), F.min("size").alias("smallest")
    )
    shingle_stats = component_stats.groupBy("rank").agg(
        F.max(struct("sets", "component"))["component"].alias("largest"),
        F.min("smallest").alias("smallest"),
        F.count("*").alias("components"),
    )
    can_match = col("rest") >= _min_overlap(threshold, col("size") + col("smallest"))
    candidates = materialize(
        skew_join(prefixes, materialize(shingle_stats.filter("components > 1")), "rank")
        .filter(can_match)
        .select(
            *prefixes.columns, (col("component") != col("largest")).alias("is_outside")
        )
    )
    other = struct("set_id", "size", "rest", "component").alias("other")
    joined = skew_join(
        candidates, candidates.filter("is_outside").select("rank", other), "rank"
    )
    return _filter_candidates(
        joined.filter("NOT is_outside OR component < other.component"), threshold
    )


def _filter_candidates(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs that pass the length and positional filters on a shared shingle."""
    sizes = ("size", "other.size")
    ids = ("set_id", "other.set_id")
    length_filter = least(*sizes) >= _ceil_fraction(threshold, greatest(*sizes))
    min_overlap = _min_overlap(threshold, col("size") + col("other.size"))
    positional_filter = least("rest", "other.rest") >= min_overlap
    pairs = candidates.filter(length_filter & positional_filter)
    return pairs.select(least(*ids), greatest(*ids)).toDF(*_PAIR_COLUMNS).distinct()


def _verify(pairs: DataFrame, index: _PrefixIndex) -> DataFrame:
    """Return the pairs that meet the threshold, with their `jaccard` similarity."""

    def compute_overlaps(chunk: pa.RecordBatch) -> list:
        rows = zip(
            chunk["left_ranks"], chunk["right_ranks"], chunk["needed"].to_pylist()
        )
        overlaps = [
            _count_overlap(a.values.to_numpy(), b.values.to_numpy(), n)
            for a, b, n in rows
        ]
        return [*chunk.select([*_PAIR_COLUMNS, "sizes", "needed"]).columns, overlaps]

    joined = materialize(pairs)
    for side in ("right", "left"):
        sets = index.sets.toDF(f"{side}_id", f"{side}_size", f"{side}_ranks")
        joined = skew_join(joined, sets, f"{side}_id")
    sizes = col("left_size") + col("right_size")
    joined = joined.withColumns(
        {"sizes": sizes, "needed": _min_overlap(index.threshold, sizes)}
    )
    schema = "left_id long, right_id long, sizes long, needed long, overlap long"
    matches = map_chunks(joined, compute_overlaps, schema, LARGE_CHUNK).filter(
        "overlap >= needed"
    )
    return matches.selectExpr(*_PAIR_COLUMNS, "overlap / (sizes - overlap) AS jaccard")


def _count_overlap(left: np.ndarray, right: np.ndarray, needed: int) -> int:
    """Count the ranks in both sorted arrays, or return 0 if the suffix filter prunes the pair.

    Pivots split both arrays into aligned segments, whose overlap is at most the smaller one's size.
    """
    pivots = left[:: -(-len(left) // _SUFFIX_PARTS)]
    sizes = [
        np.diff(np.searchsorted(ranks, pivots), append=len(ranks))
        for ranks in (left, right)
    ]
    if np.minimum(*sizes).sum() < needed:
        return 0
    return len(np.intersect1d(left, right, assume_unique=True))


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(df, components.toDF("set_id", "component"), "set_id", "left")
    return joined.withColumn("component", coalesce("component", "set_id"))


def _min_overlap(threshold: Fraction, sum_of_sizes: Column) -> Column:
    return _ceil_fraction(threshold / (1 + threshold), sum_of_sizes)


def _ceil_fraction(fraction: Fraction, count: Column) -> Column:
    """Compute `ceil(fraction * count)` using integer arithmetic."""
    dividend = count * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", dividend, lit(fraction.denominator))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(read_documents(spark, data_dir))
