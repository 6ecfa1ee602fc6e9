"""Spark session configs for tests, and a helper to inject a failure mid-job."""

import itertools
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from settlebook.runtime.sizing import HOT_KEY_ROWS_CONF, SMALL_INPUT_BYTES_CONF
from settlebook.sources import patched_table
from settlebook.sources.raw import FILES_PER_BATCH_CONF

# Codegen and AQE cost more than the query itself on tiny tables. The session time zone observes
# DST to expose time-zone-dependent results, and implicit cross joins raise an error.
FAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.crossJoin.enabled": "false",
}
# Force skew handling: disable auto-broadcast and lower the hot key threshold to three rows.
SKEW_HANDLING_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SMALL_INPUT_BYTES_CONF: "0",
    HOT_KEY_ROWS_CONF: "3",
}
ONE_FILE_PER_BATCH_CONF = {FILES_PER_BATCH_CONF: "1"}


def create_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session with the given config on the same SparkContext."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@contextmanager
def stopped_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the n-th table commit and assert the job raises it."""
    commit_counter = itertools.count(1)
    original_commit = patched_table.mark_finished

    def commit_or_fail(spark: SparkSession, directory: str) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_commit(spark, directory)
        if should_fail:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(patched_table, "mark_finished", commit_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
