"""Split a backlog into batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, batch_key: Column, batch_count: int
) -> list[DataFrame]:
    """Split rows into at most `batch_count` equal-width ranges of the integer `batch_key`.

    Rows with a null key go in the first batch.
    """
    if batch_count < 1:
        raise ValueError("batch_count must be at least 1")
    min_key, max_key = df.agg(F.min(batch_key), F.max(batch_key)).first()
    if min_key is None:
        return [df]
    width = (max_key - min_key) // batch_count + 1
    starts = range(min_key, max_key + 1, width)
    first, *rest = (
        batch_key.between(start, min(start + width - 1, max_key)) for start in starts
    )
    return [df.filter(condition) for condition in (first | batch_key.isNull(), *rest)]
