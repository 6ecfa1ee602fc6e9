"""Charges and journal entries, partitioned by charge id and cached for all marts in a rebuild."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from settlebook.domain import SUCCEEDED
from settlebook.operators.skew import find_hot_keys
from settlebook.runtime.session import changed_setting
from settlebook.runtime.sizing import is_small, estimate_task_count
from settlebook.sources.raw import RawTables

_UNUSED_COLUMNS = (
    "platform_customer_id",
    "tenant_customer_id",
    "journalentry_id",
    "loaded_at",
)
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@contextmanager
def shared_by_marts(raw: RawTables) -> Iterator[RawTables]:
    """Yield tables that produce the same marts as `raw` but shuffle charges and journal only once.

    Three marts join these two tables on charge id. Data that no mart reads is pruned: charges that
    did not succeed and entries without a charge id are dropped, and unused columns are set to null.
    A table that is small or has a hot key is left unchanged, so each join can broadcast or salt it.
    """

    def repartition_and_cache(df: DataFrame, condition: str) -> DataFrame:
        if is_small(df) or find_hot_keys(df.filter(condition), "charge_id"):
            return df
        pruned_df = df.filter(condition).drop(*_UNUSED_COLUMNS)
        num_partitions = estimate_task_count(*raw)
        # Joining to a DataFrame with a different partition count would trigger another shuffle.
        stack.enter_context(
            changed_setting(
                pruned_df.sparkSession, _SHUFFLE_PARTITIONS_CONF, num_partitions
            )
        )
        # Partitions that do not fit in memory are reread from the shuffle files, not stored twice.
        cached_df = pruned_df.repartition(num_partitions, "charge_id").persist(
            StorageLevel.MEMORY_ONLY
        )
        stack.callback(cached_df.unpersist)
        # The planner can only rely on a cache's partitioning once it has been materialized.
        cached_df.count()
        unused_fields = (field for field in df.schema if field.name in _UNUSED_COLUMNS)
        null_cols = {
            field.name: lit(None).cast(field.dataType) for field in unused_fields
        }
        return cached_df.withColumns(null_cols).select(*df.columns)

    with ExitStack() as stack:
        yield raw._replace(
            charges=repartition_and_cache(
                raw.charges, f"charge_status = '{SUCCEEDED}'"
            ),
            journal=repartition_and_cache(raw.journal, "charge_id IS NOT NULL"),
        )
