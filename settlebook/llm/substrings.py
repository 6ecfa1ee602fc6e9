"""Remove passages duplicated from earlier documents using relative Lempel-Ziv parsing.

A document's reference is all preceding documents, split into overlapping blocks and indexed by
anchor (see `factoring.cut_blocks`). Any long match lies in blocks with the same anchor, so a block
is only parsed against those, and the index needs only about one row per twenty words:

- A block that exactly matches one in an earlier document is one factor, detected by digest alone.
- The remaining blocks are grouped by anchor and factored greedily, word by word, in one task.
- Blocks with a hot anchor are instead split into individual windows, which are matched exactly.

See Kuruppu et al., "Relative Lempel-Ziv Compression of Genomes" (2010).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from settlebook.llm.documents import (
    deduplicate_by_id,
    read_documents,
    select_texts,
    split_words,
)
from settlebook.llm.factoring import (
    cut_blocks,
    cut_spans,
    parse_blocks,
    quote_blocks,
    split_blocks,
)
from settlebook.llm.tasks import map_chunks
from settlebook.operators.skew import skew_join
from settlebook.operators.unions import union_all
from settlebook.runtime.scratch import materialize, materialize_steps
from settlebook.runtime.sizing import shuffle_partitions

_FACTOR_SCHEMA = "doc_id long, start int, end int"
_BLOCK_SCHEMA = f"{_FACTOR_SCHEMA}, anchor long, digest long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start int, end int>>,"
    " text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, blocks_per_anchor: int = 128
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller `doc_id`.

    For each row, returns `doc_id`, `n_words`, `n_removed`, the removed `spans` as word positions,
    and the remaining `text` in its original layout. Matches are computed on the unmodified input,
    and repeats within a single document are kept. Null text is treated as empty, and a text shorter
    than a window is unchanged. Rows with the same id all get the result for their maximum text;
    rows with a null id are dropped. `blocks_per_anchor` limits how many blocks a task parses
    together and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    texts = select_texts(deduplicate_by_id(docs))
    index = materialize_steps(docs.sparkSession, partial(_index_blocks, texts, window))
    # All three joins with `texts` reuse the same shuffle exchange.
    cold_blocks = _extract_block_text(
        texts, index.filter(col("rivals") <= blocks_per_anchor)
    )
    hot_blocks = _extract_block_text(
        texts, index.filter(col("rivals") > blocks_per_anchor)
    )

    sorted_blocks = sort_array(collect_list(struct("doc_id", "start", "words")))
    anchor_groups = cold_blocks.groupBy("anchor").agg(sorted_blocks.alias("blocks"))
    windows = map_chunks(
        hot_blocks, partial(split_blocks, window=window), _BLOCK_SCHEMA
    )
    factors = union_all(
        matches.select("doc_id", struct("start", "end").alias("factor"))
        for matches in (
            index.filter("is_copy"),
            map_chunks(
                anchor_groups, partial(parse_blocks, window=window), _FACTOR_SCHEMA
            ),
            _flag_duplicates(windows).filter("is_copy"),
        )
    )
    doc_factors = factors.groupBy("doc_id").agg(
        sort_array(collect_set("factor")).alias("factors")
    )
    row_factors = (
        select_texts(docs).select("doc_id").join(doc_factors, "doc_id", "left")
    )
    return map_chunks(texts.join(row_factors, "doc_id"), cut_spans, _RESULT_SCHEMA)


def _index_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Return the blocks that may contain a factor.

    These are the duplicates, plus the originals whose anchor is shared across documents. For
    originals, `rivals` is the number of original blocks with that anchor.
    """
    blocks = map_chunks(texts, partial(cut_blocks, window=window), _BLOCK_SCHEMA)
    blocks = materialize(_flag_duplicates(blocks))
    originals = blocks.filter(~col("is_copy"))
    shared_anchors = (
        originals.groupBy("anchor")
        .agg(
            count("*").alias("rivals"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    candidates = skew_join(originals, materialize(shared_anchors), "anchor")
    return candidates.unionByName(blocks.filter("is_copy"), allowMissingColumns=True)


def _flag_duplicates(blocks: DataFrame) -> DataFrame:
    """Replace each block's digest with `is_copy`, true if an earlier document has the same block.

    The minimum `doc_id` is found in two stages, first within each salt and then across the per-salt
    minima. This avoids skew even for a block that occurs in a third of all documents. Repeats of a
    block within a document are collapsed into one row for the comparison.
    """
    salt = pmod(xxhash64("doc_id"), lit(shuffle_partitions(blocks.sparkSession)))
    min_doc_id = F.min("doc_id").over(Window.partitionBy("anchor", "digest", "heat"))
    has_earlier_doc = col("doc_id") > min_doc_id
    return (
        blocks.withColumn("heat", salt)
        .repartition("anchor", "digest", "heat")
        .groupBy("anchor", "digest", "heat", "doc_id")
        .agg(collect_list(struct("start", "end")).alias("places"))
        .withColumn("heat", when(has_earlier_doc, col("heat")))
        .withColumn("is_copy", col("heat").isNotNull() | has_earlier_doc)
        .select("doc_id", inline("places"), "anchor", "is_copy")
    )


def _extract_block_text(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    block_set = collect_set(struct("anchor", "start", "end")).alias("blocks")
    joined = texts.join(blocks.groupBy("doc_id").agg(block_set), "doc_id")
    return map_chunks(
        joined, quote_blocks, "anchor long, doc_id long, start int, words string"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates and hash the remaining words."""
    kept_sha256 = sha2(array_join(split_words("text"), " "), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)
