"""User-defined data tests for any input table or model, configured in a TOML file.

Each TOML table defines one test, named after its header:

    [estimate_present]
    kind = "not_null"            # or "unique", "accepted_values", "relationship"
    table = "charge_pnl"
    columns = ["expected_transfer_amount"]
    where = "NOT is_settled"     # optional Spark SQL
    severity = "warn"            # optional; "fail" by default

`accepted_values` also requires a list of `values`; `relationship` requires `to_table` and
`to_columns`. Multiple columns are tested as a composite key, and only `not_null` fails on nulls.
"""

import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from settlebook.functions.money import zero_if_null
from settlebook.models.marts import TABLE_NAMES, open_table
from settlebook.operators.unions import union_all
from settlebook.quality.declared import ACCEPTED_VALUES, NOT_NULL, UNIQUE

RELATIONSHIP = "relationship"
PROJECT_SUITE = Path(__file__).resolve().parents[2] / "settings" / "data_tests.toml"

_TEST_KINDS = (UNIQUE, NOT_NULL, ACCEPTED_VALUES, RELATIONSHIP)
_SEVERITIES = ("fail", "warn")


@dataclass(frozen=True)
class DataTest:
    """A data test definition, validated on construction."""

    name: str
    kind: str
    table: str
    columns: Sequence[str]
    where: str = "true"
    severity: str = "fail"
    values: Sequence = ()
    to_table: str | None = None
    to_columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        self.require_known("kind", self.kind, _TEST_KINDS)
        self.require_known("severity", self.severity, _SEVERITIES)
        self.require_known("table", self.table, TABLE_NAMES)
        list_settings = (self.columns, self.values, self.to_columns)
        if not self.columns or any(
            isinstance(setting, str) for setting in list_settings
        ):
            raise ValueError(
                f"test {self.name!r} needs its columns and values as lists"
            )
        if self.kind == ACCEPTED_VALUES and (len(self.columns) > 1 or not self.values):
            raise ValueError(
                f"test {self.name!r} needs one column and the values that it accepts"
            )
        if self.kind == RELATIONSHIP:
            self.require_known("table", self.to_table, TABLE_NAMES)
            if len(self.to_columns) != len(self.columns):
                raise ValueError(
                    f"test {self.name!r} needs as many to_columns as columns"
                )

    def require_known(
        self, setting: str, value: str | None, allowed: Sequence[str]
    ) -> None:
        """Raise a `ValueError` listing the allowed values if `value` is not one of them."""
        if value not in allowed:
            message = f"test {self.name!r} names the unknown {setting} {value!r}"
            raise ValueError(f"{message}; known are {', '.join(allowed)}")


def read_suite(path: str | Path) -> list[DataTest]:
    """Read and validate the test definitions in a TOML file."""
    tests = []
    for name, settings in tomllib.loads(Path(path).read_text(encoding="utf-8")).items():
        try:
            tests.append(DataTest(name, **settings))
        except TypeError as error:
            raise ValueError(
                f"test {name!r} has missing or unknown settings: {error}"
            ) from None
    if not tests:
        raise ValueError(f"{path} declares no test")
    return tests


def run_test(test: DataTest, load_table: Callable[[str], DataFrame]) -> DataFrame:
    """Run a test and return one row with `test_name`, `tested_rows`, `failures` and `status`."""

    def select_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        for column in columns:
            test.require_known("column", column, df.columns)
        return df.select(*columns).toDF(*keys)

    def sum_or_zero(row_count: Column) -> Column:
        return zero_if_null(F.sum(row_count))

    keys = [f"key_{i}" for i in range(len(test.columns))]
    has_null = reduce(or_, map(isnull, keys))
    count = col("count")
    keys_df = select_keys(load_table(test.table).filter(test.where), test.columns)
    # Pre-aggregate by key before any shuffle or join, so a hot key produces one row per task.
    key_counts = keys_df.groupBy(*keys).count()
    if test.kind == NOT_NULL:
        key_counts = keys_df.withColumn("count", lit(1))
        failures = count_if(has_null)
    elif test.kind == UNIQUE:
        failures = count_if(~has_null & (count > 1))
    elif test.kind == ACCEPTED_VALUES:
        failures = count_if(~col(keys[0]).isin(*test.values))
    else:
        target_keys = select_keys(load_table(test.to_table), test.to_columns).distinct()
        key_counts = key_counts.join(
            target_keys.withColumn("is_known", lit(True)), keys, "left"
        )
        failures = sum_or_zero(when(~has_null & isnull("is_known"), count))
    return key_counts.agg(
        lit(test.name).alias("test_name"),
        sum_or_zero(count).alias("tested_rows"),
        failures.alias("failures"),
        when(failures == 0, "pass").otherwise(test.severity).alias("status"),
    )


def configured_test_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    suite: str | None = None,
) -> DataFrame:
    """Run the data tests in a TOML file, by default the project's `settings/data_tests.toml`.

    `failures` counts rows for `not_null` and `relationship`, and distinct values for `unique` and
    `accepted_values`. A failing test reports its severity as its status and does not stop other
    tests. Marts are read from `out_dir` if given, and computed otherwise. An unknown table, column
    or test kind raises `ValueError`.
    """
    tests = read_suite(suite or PROJECT_SUITE)
    load_table = cache(
        partial(open_table, spark=spark, data_dir=data_dir, out_dir=out_dir)
    )
    return union_all(run_test(test, load_table) for test in tests)
