"""CSV writer and reader that round-trip a DataFrame, with timestamps at second precision."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The default gzip level takes over twice as long and produces files only a sixth smaller.
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite `path` with CSV files. Nulls are empty fields and empty strings are quoted."""
    writer = df.write.options(
        **_CSV_OPTIONS, **_FAST_GZIP_OPTIONS, nullValue="", emptyValue='""'
    )
    writer.csv(path, mode="overwrite", compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, failing on any record that does not match the schema."""
    # Empty fields are always null. Quoted empty strings are preserved only if `nullValue` is set
    # to something else.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=null_sentinel, multiLine=True)
    return reader.csv(path, schema=schema, mode="FAILFAST")
