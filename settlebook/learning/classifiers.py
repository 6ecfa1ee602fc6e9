"""Logistic regression models for dispute risk and addon type, using charge-time features."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    exp,
    hour,
    lit,
    log,
    sin,
    when,
    xxhash64,
)

from settlebook.domain import ADDON_TYPES, COLLECTED_STATUSES
from settlebook.functions.dates import timestamp_literal
from settlebook.functions.events import is_subtype
from settlebook.functions.money import cents, zero_if_null
from settlebook.learning.features import get_dated_charges, log_gross, quoted_share
from settlebook.models.enrichment import roll_up_journal
from settlebook.models.facts import flag_matching_charges
from settlebook.operators.skew import skew_join, find_hot_keys
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import RawTables, read_raw, read_table

# Target encoding smooths each category towards the base rate. The prior is sized to contain
# this many pseudo-observations of the minority class.
_PRIOR_EXAMPLES = 1.0


def predict_label(
    df: DataFrame, numbers: Sequence[Column], categories: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Fit on the rows with a 0/1 `label` and add the positive-class `probability` to every row.

    Categorical features, such as the billing account, are target-encoded as leave-one-out log-odds.
    This uses a join instead of a coefficient per value, so model size is independent of
    cardinality. Null numeric features are imputed as 0, and null is treated as its own category.
    """
    category_hashes = {name: xxhash64(*columns) for name, columns in categories.items()}
    examples = materialize(df.withColumns(category_hashes))
    label_count, positives = examples.agg(
        count("label"), zero_if_null(F.sum("label"))
    ).first()
    base_rate = (positives + 0.5) / (label_count + 1)
    if positives in (0, label_count):
        return examples.select(*df.columns, lit(base_rate).alias("probability"))

    encoded = examples
    for name in categories:
        encoded = _target_encode(encoded, examples, name, base_rate)
    features = [*map(zero_if_null, numbers), *map(col, categories)]
    encoded = materialize(
        encoded.select(*df.columns, array(*features).alias("features"))
    )

    training = encoded.dropna(subset="label").withColumn(
        "features", array_to_vector("features")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training)
    weights = model.coefficients.toArray().tolist()
    logit = sum(
        (col("features")[i] * w for i, w in enumerate(weights)), lit(model.intercept)
    )
    return encoded.select(*df.columns, (1 / (1 + exp(-logit))).alias("probability"))


def _target_encode(
    df: DataFrame, examples: DataFrame, category: str, base_rate: float
) -> DataFrame:
    """Replace a categorical column with its smoothed leave-one-out log-odds."""
    label_counts = (
        examples.dropna(subset="label")
        .groupBy(category)
        .agg(F.sum("label").alias("ones"), F.sum(1 - col("label")).alias("zeros"))
    )
    prior = _PRIOR_EXAMPLES / min(base_rate, 1 - base_rate)
    positives = zero_if_null("ones") - zero_if_null("label") + prior * base_rate
    negatives = (
        zero_if_null("zeros") - zero_if_null(1 - col("label")) + prior * (1 - base_rate)
    )
    joined = skew_join(
        df, label_counts, category, "left", hot=find_hot_keys(examples, category)
    )
    return joined.withColumn(category, log(positives / negatives)).drop("ones", "zeros")


def score_dispute_risk(raw: RawTables, cutoff: date) -> DataFrame:
    """Train on charges before `cutoff` and predict the dispute fee probability of the rest."""
    disputes = raw.activity.filter(is_subtype("dispute_fee"))
    is_training = col("charged_at") < timestamp_literal(cutoff)
    charges = (
        flag_matching_charges(
            get_dated_charges(raw.charges, COLLECTED_STATUSES), disputes, "was_disputed"
        )
        .join(roll_up_journal(raw.journal), "charge_id", "left")
        .withColumn("label", when(is_training, col("was_disputed").cast("int")))
    )
    hour_angle = hour("charged_at") * (2 * math.pi / 24)
    scored = predict_label(
        charges,
        numbers=[
            log_gross(),
            *[
                trig_fn(hour_angle * harmonic)
                for harmonic in (1, 2)
                for trig_fn in (sin, cos)
            ],
            (col("addon_types") == "screening").cast("double"),
        ],
        categories={"seller": [coalesce("dbtenant_ids", "platform_customer_id")]},
    )
    return scored.filter(~is_training).select(
        "charge_id", "charged_at", "was_disputed", col("probability").alias("risk")
    )


def predict_addons(charges: DataFrame, journal: DataFrame, cutoff: date) -> DataFrame:
    """Predict the addon type of charges without journal entries.

    Charges with a known addon from `cutoff` on are also scored, as a holdout set.
    """
    addons = roll_up_journal(journal).select(
        "charge_id",
        "journal_entry_count",
        when(col("addon_types").isin(*ADDON_TYPES), col("addon_types")).alias(
            "known_addon"
        ),
    )
    is_screening = (col("known_addon") == "screening").cast("int")
    examples = (
        get_dated_charges(charges)
        .join(addons, "charge_id", "left")
        .filter("journal_entry_count IS NULL OR known_addon IS NOT NULL")
        .withColumn(
            "label", when(col("charged_at") < timestamp_literal(cutoff), is_screening)
        )
    )
    # Screening has list prices, and each account's payout share differs by addon.
    scored = predict_label(
        examples,
        numbers=[log_gross(), quoted_share()],
        categories={
            "price": [cents("charge_amount")],
            "terms": [col("platform_customer_id"), quoted_share()],
        },
    )
    probability = col("probability")
    return scored.filter(col("label").isNull()).select(
        "charge_id",
        "known_addon",
        probability.alias("screening_probability"),
        when(probability > 0.5, "screening")
        .otherwise("payments")
        .alias("predicted_addon"),
    )


def dispute_risk_scores(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Score recent charges for dispute fee risk with a model trained on earlier charges.

    Charges from `cutoff` on are scored by amount, time of day, addon and seller dispute history.
    Their `was_disputed` is included for evaluation only and does not affect the scores.
    """
    return score_dispute_risk(read_raw(spark, data_dir), cutoff)


def addon_type_prediction(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    """Classify charges without a journal entry as payments or screening, using only charge data.

    The model is trained on charges before `cutoff`. Later charges with a `known_addon` are also
    scored so that its accuracy can be evaluated.
    """
    charges = read_table(spark, data_dir, "raw_charges")
    return predict_addons(
        charges, read_table(spark, data_dir, "raw_journal_entries"), cutoff
    )
