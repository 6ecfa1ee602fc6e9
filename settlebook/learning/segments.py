"""Tenant segmentation by volume, charge size and margin."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log, stddev_pop

from settlebook.functions.money import cents, dollars
from settlebook.learning.features import clamp
from settlebook.reports.allocation import tenant_monthly_revenue
from settlebook.runtime.scratch import materialize

_FEATURES = ("log_charges", "log_average_charge", "margin")
# A feature with a smaller standard deviation is constant apart from floating-point noise.
_MIN_STDDEV = 1e-12


def build_tenant_features(tenant_months: DataFrame) -> DataFrame:
    """Compute clustering features for each tenant with positive total gross."""
    net = cents("net_revenue_settled") + cents("net_revenue_in_flight")
    return (
        tenant_months.dropna(subset="dbtenant_id")
        .groupBy("dbtenant_id")
        .agg(
            F.sum("charge_count").alias("charges"),
            F.sum(cents("gross_charges")).alias("gross"),
            F.sum(net).alias("net"),
        )
        .filter(col("gross") > 0)
        .select(
            "dbtenant_id",
            log("charges").alias("log_charges"),
            log(dollars("gross") / col("charges")).alias("log_average_charge"),
            clamp(col("net") / col("gross"), -1.0, 1.0).alias("margin"),
        )
    )


def segment_tenants(tenant_months: DataFrame, segment_count: int) -> DataFrame:
    """Cluster tenants with k-means on features scaled to unit variance."""
    tenants = materialize(build_tenant_features(tenant_months))
    stddevs = tenants.agg(*map(stddev_pop, _FEATURES)).first()
    scaled_features = [
        col(feature) / stddev
        for feature, stddev in zip(_FEATURES, stddevs)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled_features:
        return tenants.withColumn("segment", lit(0))
    features_df = tenants.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(
        k=segment_count, predictionCol="segment", maxIter=60, tol=0.01, seed=1
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def tenant_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segment_count: int = 5,
) -> DataFrame:
    """Group tenants into segments by volume, charge size and margin, for pricing decisions.

    Tenants with positive gross are clustered with k-means on those three features, each divided by
    its standard deviation.
    """
    return segment_tenants(
        tenant_monthly_revenue(spark, data_dir, out_dir), segment_count
    )
