"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from settlebook.llm.digest_index import DigestIndex, drop_exact_duplicates
from settlebook.llm.documents import read_documents
from settlebook.llm.jaccard import drop_near_duplicates
from settlebook.llm.language import drop_unidentified, fit_language_model
from settlebook.llm.mixing import get_mixed_documents, build_standard_mix
from settlebook.llm.packing import pack_documents
from settlebook.llm.tokenizing import resolve_tokenizer_path
from settlebook.runtime.scratch import materialize_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model and drop documents with no letters or a clearly unknown language."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the highest id."""
    return drop_exact_duplicates(docs, DigestIndex.at(spark, None))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return get_mixed_documents(docs, build_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and pack the chunks into sequences."""
    return pack_documents(docs, resolve_tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("jaccard_join", keep_one_per_class),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_steps(spark, lambda: stage(spark, docs, sf_dir))
    return docs
