"""Mix sources to target weights with weighted fair queueing, using only built-in functions.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time
is its source's cumulative word count, including that document, divided by the source's target.
Documents are selected in order of finish time until the budget is exhausted, so every prefix of the
mix has the intended proportions. See Demers et al., "Analysis and Simulation of a Fair Queueing
Algorithm" (1989).
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from settlebook.llm.documents import (
    fetch_documents,
    deduplicate_by_id,
    read_documents,
    select_texts,
    split_words,
)
from settlebook.operators.running import add_row_number
from settlebook.operators.skew import skew_join
from settlebook.operators.slices import Ordering
from settlebook.runtime.scratch import materialize, materialize_steps
from settlebook.runtime.sizing import shuffle_partitions

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_RANGES_PER_PARTITION = 4


class Mix(NamedTuple):
    """`documents` has each `doc_id`, `source`, `size`, `source_size` and the source's `target`.

    `schedule` has one row per occurrence of a document in the mix: its `doc_id`, `size`, `epoch`,
    `finish_time` and `position`, its word offset in the mix.
    """

    documents: DataFrame
    schedule: DataFrame


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Weight sources by name, defaulting to `others` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        pairs = [(lit(name), lit(float(weight))) for name, weight in weights.items()]
        lookup = create_map(*(item for pair in pairs for item in pair)).cast(
            "map<string,double>"
        )
        return sources.withColumn(
            "weight", coalesce(lookup[col("source")], lit(others))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_number(
            sources, "number", Ordering([isnull("source"), "source"])
        )
        index = ((col("number") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        )

    return add_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `budget` times the corpus word count, using each document up to `epochs` times.

    The budget is allocated by weight, and any source's shortfall is redistributed to the others.
    Null is treated as a separate source, and sources without a positive weight contribute nothing.
    A text that is null or has no words has size 0 and is never selected; long texts are never
    truncated. Ties in finish time go to the smaller `doc_id`. Rows are deduplicated by id, keeping
    the greatest text, and rows with a null id are dropped. The plan is deterministic for given rows
    and seed.
    """
    if budget < 0 or epochs < 1:
        raise ValueError("the budget must not be negative, and there must be an epoch")
    doc_sizes = materialize(_compute_document_sizes(docs))
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(weighting(sources).select("source", "source_size", "weight"))
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source").alias("queue")
    targets = sources.select(
        join_key,
        "source_size",
        _target_word_count(sources, word_budget, epochs).alias("target"),
    )
    documents = materialize(
        skew_join(doc_sizes.select("*", join_key), targets, "queue")
    )
    schedule = materialize_steps(
        docs.sparkSession, lambda: _build_schedule(documents, word_budget, epochs, seed)
    )
    return Mix(documents.drop("queue"), schedule)


def get_mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each document once per occurrence in the mix, preserving all columns."""
    return fetch_documents(docs, mix.schedule)


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    size = F.size(split_words("text")).cast("long").alias("size")
    return select_texts(deduplicate_by_id(docs), "source").select(
        "doc_id", "source", size
    )


def _target_word_count(sources: DataFrame, word_budget: float, epochs: int) -> Column:
    """Allocate the word budget by weighted water-filling, capping each source at its capacity."""
    capacity = epochs * col("source_size")
    weight = greatest("weight", lit(0.0))
    level, prev_n_capped = 0.0, -1
    while True:
        capped = capacity <= level * weight
        n_capped, capped_words, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(
                count_if(capped),
                F.sum(when(capped, capacity)),
                F.sum(when(~capped, weight)),
            )
            .first()
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            return least(capacity.cast("double"), level * weight)
        level = (word_budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _build_schedule(
    documents: DataFrame, word_budget: float, epochs: int, seed: int
) -> DataFrame:
    queued = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(lit(list(range(epochs)))))
        .withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
    )
    quantile = (col("epoch") + col("draw") / 2.0**64 + 0.5) / epochs
    queued = _with_cumulative_words(
        queued, ["queue"], ["epoch", "draw", "doc_id"], quantile
    )
    finish_time = (col("words_so_far") / col("target")).alias("finish_time")
    entries = materialize(queued.select("doc_id", "size", "epoch", finish_time))

    # Words are spread uniformly up to finish time 1, when all targets are met, and then tail off.
    quantile = 1 - 1 / (1 + col("finish_time"))
    scheduled = _with_cumulative_words(
        entries, [], ["finish_time", "doc_id", "epoch"], quantile
    )
    position = (col("words_so_far") - col("size")).alias("position")
    return scheduled.filter(col("words_so_far") <= word_budget).select(
        *entries.columns, position
    )


def _with_cumulative_words(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    quantile: Column,
) -> DataFrame:
    """Range-partition each group and add a running total of `size`, including the current row.

    `quantile` increases roughly uniformly from 0 to 1 in sort order, so range boundaries need no
    sampling. Only the per-range totals are summed in a single partition, regardless of group size.
    """
    n_ranges = _RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn("range", floor(quantile * n_ranges))
    keys = [*group_cols, "range"]
    running_total = F.sum("words").over(
        Window.partitionBy(*group_cols).orderBy("range")
    )
    offsets = (
        bucketed.groupBy(*keys)
        .agg(F.sum("size").alias("words"))
        .select(*keys, (running_total - col("words")).alias("before_range"))
    )
    subtotal = F.sum("size").over(Window.partitionBy(*keys).orderBy(*order_cols))
    return bucketed.join(offsets, keys).withColumn(
        "words_so_far", col("before_range") + subtotal
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5 times the corpus in at most two epochs, with cyclic weights 5, 2, 1."""
    return mix_sources(docs, cyclic_weights([5, 2, 1]), budget=1.5, epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's source target and the words it contributes to the standard mix."""
    mix = build_standard_mix(read_documents(spark, data_dir))
    selected_words = mix.schedule.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    report = mix.documents.join(selected_words, "doc_id", "left").fillna(0, ["taken"])
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")
