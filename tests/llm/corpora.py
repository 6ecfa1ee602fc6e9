"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "north": "th ing er and sh ou wh ea".split(),
    "south": "ción ñ ado ll que os ía rr".split(),
    "east": "ж ов ск ий на пр ть ые".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "É é İ ß ſ",
    "é é İ ß ſ",
    "no break spaces　 stay \u0085 \x1c in   words \n",
    "😀 astral 𝔘 and a \x00 zero",
    "12345 !!! ...",
    "  leading and trailing  \n\n",
    "x" * 5000,
    "again " * 400,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "best place lang_pred score digest keep_id kept set_id size ranks rank start end anchor blocks"
    " factors spans queue range epoch target weight position piece length copy shard offset old new"
).split() + ["with.dot"]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate a text of random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Sequence[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optional language and source."""
    records = [dict(zip(_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).repartition(
        partitions
    )


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)), partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words_in(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def folded(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()
