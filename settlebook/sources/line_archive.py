"""CSV exports that are delivered as a table with one row per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def get_data_lines(df: DataFrame, feed: str) -> DataFrame:
    """Return a feed's archived lines, excluding headers and empty lines."""
    return df.filter(
        (col("feed") == feed) & (col("line_no") != 1) & (col("line") != "")
    )
