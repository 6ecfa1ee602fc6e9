"""Strict parsing and validation of the CSV feeds against their declared schemas.

Spark's CSV parser repairs stray quotes and accepts `1e3` or `NaN` as an amount. That is too lenient
for a ledger, so files are read as raw lines, then validated and cast with built-in expressions.
Each record is a single line, empty fields (quoted or not) are null, and whitespace is not trimmed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructType

from settlebook.functions import compute_once
from settlebook.functions.dates import as_utc
from settlebook.sources.raw import file_stream_reader
from settlebook.sources.schemas import MONEY, TEXT

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r'[^",]*+'
_VALID_FIELDS_PATTERN = rf'\A(?:(?:"{_QUOTED_PATTERN}"|{_UNQUOTED_PATTERN}),)++\z'
_FIELD_CONTENT_PATTERN = rf'"?+((?<="){_QUOTED_PATTERN}|{_UNQUOTED_PATTERN})"?,'

# Required formats for amounts and timestamps.
_AMOUNT_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]{1,2})?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def get_expected_header(schema: StructType) -> str:
    """Return the header line expected in a feed's files."""
    return ",".join(schema.names)


@dataclass(frozen=True)
class CsvFiles:
    """A single CSV file or all files under a folder, each with a header line."""

    path: str

    def read_lines(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return `file_name`, `loaded_at` and `line` per line, skipping headers and empty lines.

        `loaded_at` is the file's modification time in UTC. Fields are mapped by position, and
        Spark logs a warning if a header does not match the schema.
        """
        return self._lines(lambda: spark.read, schema)

    def stream_lines(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream lines as files arrive, with the same output as `read_lines`."""
        return self._lines(lambda: file_stream_reader(spark), schema)

    def _lines(
        self,
        reader_factory: Callable[[], DataFrameReader | DataStreamReader],
        schema: StructType,
    ) -> DataFrame:
        line_schema = StructType().add(get_expected_header(schema), TEXT)

        def load_lines(file_format: str, **options: str | bool) -> DataFrame:
            reader = reader_factory().format(file_format).schema(line_schema)
            lines_df = reader.options(recursiveFileLookup=True, **options).load(
                self.path
            )
            modified_at = as_utc("_metadata.file_modification_time")
            with_metadata_df = lines_df.select("_metadata.file_path", modified_at, "*")
            return with_metadata_df.toDF("file_name", "loaded_at", "line")

        # Only the CSV reader can skip each file's header while still splitting large files. A
        # separator that cannot occur within a line makes it return whole lines.
        df = load_lines("csv", header=True, sep="\n\n", quote="", escape="")
        # It also drops whitespace-only lines. Add them back so they are rejected rather than lost.
        return df.unionByName(
            load_lines("text").filter(col("line").rlike(r"\A[\x00-\x20]++\z"))
        )


def parse_lines(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into a typed `record`, adding a rejection `reason` if it is invalid.

    The reason is 'shape' for malformed quoting or a wrong field count, and 'value' for a field that
    is invalid for its type. For 'value', `bad_field` is the first invalid field's 1-based position.
    """
    is_malformed = ~array_size("_fields").eqNullSafe(len(schema))
    values = []
    bad_field = when(is_malformed, lit(None).cast("int"))
    for index, field in enumerate(schema):
        text = get("_fields", index)
        values.append(
            when(text != "", _cast_field(text, field.dataType)).alias(field.name)
        )
        if field.dataType != TEXT:
            bad_field = bad_field.when(
                (text != "") & ~_is_valid_field(text, field.dataType), index + 1
            )

    return df.withColumn("_fields", compute_once(_fields(col("line")))).select(
        *df.columns,
        struct(*values).alias("record"),
        when(is_malformed, "shape")
        .when(bad_field.isNotNull(), "value")
        .alias("reason"),
        bad_field.alias("bad_field"),
    )


def get_accepted_records(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the typed records of valid lines, along with any `extra_columns`."""
    return parsed_df.filter(col("reason").isNull()).select("record.*", *extra_columns)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection reasons."""
    return parsed_df.filter(col("reason").isNotNull()).drop("record")


def _fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null for malformed quoting."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(_VALID_FIELDS_PATTERN),
        regexp_extract_all(terminated_line, lit(_FIELD_CONTENT_PATTERN), 1),
    )


def _cast_field(text: Column, dtype: DataType) -> Column:
    return replace(text, lit('""'), lit('"')) if dtype == TEXT else text.try_cast(dtype)


def _is_valid_field(text: Column, dtype: DataType) -> Column:
    if dtype == MONEY:
        return text.rlike(_AMOUNT_PATTERN)
    return text.rlike(_TIMESTAMP_PATTERN) & text.try_cast(dtype).isNotNull()
