"""Run the declared tests. Failures are reported as result rows and do not abort the run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from settlebook.models.marts import MODELS, build_detail_marts
from settlebook.operators.unions import union_all
from settlebook.quality.declared import (
    MODEL_TESTS,
    NOT_NULL,
    RAW_TESTS,
    UNIQUE,
    ColumnTest,
)
from settlebook.sources.raw import RawTables, read_raw
from settlebook.sources.warehouse import Warehouse


def run_tests(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return one result row per test, using a single scan and a single shuffle.

    `failures` counts null rows for `not_null`, and distinct failing values for the other tests.
    """
    candidate_failures = [
        when(
            test.suspects(),
            struct(
                lit(i).alias("test_no"), col(test.column).cast("string").alias("value")
            ),
        )
        for i, test in enumerate(tests)
    ]
    value_counts = (
        df.select(explode(array(*candidate_failures)).alias("evidence"))
        .dropna()
        .groupBy("evidence.test_no", "evidence.value")
        .count()
    )
    results = array(*[_build_result_struct(i, test) for i, test in enumerate(tests)])
    return (
        value_counts.agg(results.alias("results"))
        .select(inline("results"))
        .withColumn("status", when(col("failures") == 0, "pass").otherwise("fail"))
    )


def _build_result_struct(test_index: int, test: ColumnTest) -> Column:
    matches_test = col("test_no") == test_index
    if test.kind == NOT_NULL:
        failures = coalesce(F.sum(when(matches_test, col("count"))), lit(0))
    elif test.kind == UNIQUE:
        failures = count_if(matches_test & (col("count") > 1))
    else:
        failures = count_if(matches_test)
    return struct(
        lit(test.column).alias("column_name"),
        lit(test.kind).alias("test"),
        failures.alias("failures"),
    )


def _run_suite(
    label_column: str,
    tables: Mapping[str, DataFrame],
    suite: Mapping[str, Sequence[ColumnTest]],
) -> DataFrame:
    return union_all(
        run_tests(tables[name], tests).select(lit(name).alias(label_column), "*")
        for name, tests in suite.items()
    )


def check_raw_tables(raw: RawTables) -> DataFrame:
    """Run the declared tests on the three raw tables."""
    return _run_suite("table_name", raw.by_name(), RAW_TESTS)


def check_models(raw: RawTables, ledger: DataFrame, pnl: DataFrame) -> DataFrame:
    """Run the declared tests on the five views over `raw` and the two given marts."""
    marts = {"ledger_events": ledger, "charge_pnl": pnl}
    models = {
        name: MODELS[name](raw) for name in MODEL_TESTS.keys() - marts.keys()
    } | marts
    return _run_suite("model", models, MODEL_TESTS)


def raw_table_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness, not-null and accepted-values tests on the raw tables.

    `failures` counts null rows for `not_null`, and distinct failing values for the other tests. A
    failing test is reported as a result row and does not stop other tests.
    """
    return check_raw_tables(read_raw(spark, data_dir))


def model_tests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test the views and marts. Marts are read from `out_dir` if given, and built otherwise."""
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    if not out_dir:
        build_detail_marts(raw, warehouse)
    ledger = warehouse.read_mart("ledger_events")
    pnl = warehouse.read_mart("charge_pnl")
    return check_models(raw, ledger, pnl)


def declared_test_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the declared test results for the raw tables, views and marts into one report."""
    model_results = model_tests(spark, data_dir, out_dir).withColumnRenamed(
        "model", "table_name"
    )
    return raw_table_tests(spark, data_dir).unionByName(model_results)
