"""The alert mart: one row per data quality issue for Finance to review before reporting revenue."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    inline,
    isnull,
    lit,
    replace,
    struct,
)

from settlebook.domain import TRANSFER
from settlebook.models.enrichment import (
    classify_activity,
    enrich_charges,
    filter_succeeded_charges,
)
from settlebook.models.facts import get_distinct_charge_ids
from settlebook.models.pnl import build_pnl
from settlebook.models.staging import CONVERSION_FAILED, clean_activity
from settlebook.operators.skew import (
    skew_join,
    find_hot_keys,
    skew_lookup_join,
    deterministic_salt,
)
from settlebook.operators.unions import union_all
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import RawTables, read_raw, read_table
from settlebook.sources.schemas import MART_SCHEMAS
from settlebook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class AlertRule:
    """A data quality rule. `condition` is SQL; `{addon_types}` in `explanation` is substituted."""

    alert_type: str
    severity: str
    condition: str
    explanation: str

    @cached_property
    def alert(self) -> Column:
        """A struct of the alert columns and an `applies` flag for the rule's condition."""
        description = lit(self.explanation)
        if "{addon_types}" in self.explanation:
            description = replace(description, lit("{addon_types}"), col("addon_types"))
        return struct(
            lit(self.alert_type).alias("alert_type"),
            lit(self.severity).alias("severity"),
            description.alias("description"),
            expr(self.condition).alias("applies"),
        )


ORPHAN = AlertRule(
    "orphan_activity",
    "warning",
    "is_orphan_activity",
    "No succeeded charge has this charge id, so the money is booked as unattributed.",
)
CURRENCY = AlertRule(
    "currency_conversion_failed",
    "warning",
    "is_currency_conversion_failed",
    "The foreign-currency amount was not recorded, so the dollar amount cannot be verified.",
)
MISSING_JOURNAL = AlertRule(
    "missing_journal_entry",
    "warning",
    "is_unmatched_charge",
    "The journal does not mention this charge, so it is reported without tenant or addon.",
)
MULTI_ADDON = AlertRule(
    "multi_addon_charge",
    "info",
    "has_multiple_addon_types",
    "One payment covers {addon_types}, and the source does not say how much belongs to each.",
)
PENDING = AlertRule(
    "pending_settlement",
    "info",
    "NOT is_settled",
    "The tenant has not been paid out, so the net revenue of this charge is still too high.",
)
EVENT_RULES = (ORPHAN, CURRENCY)
PNL_RULES = (MULTI_ADDON, PENDING)

_JOURNAL_LISTS = ("dbtenant_ids", "addon_types")
_IS_ORPHAN = "charge_id IS NULL OR is_unclaimed AS is_orphan_activity"


def build_event_alerts(
    events: DataFrame, rules: Sequence[AlertRule] = EVENT_RULES
) -> DataFrame:
    """Build alerts for classified events or ledger rows."""
    return _apply_rules(events, rules)


def build_pnl_alerts(
    pnl: DataFrame, rules: Sequence[AlertRule] = PNL_RULES
) -> DataFrame:
    """Build alerts for the charge mart, which only contains charges with events."""
    return _apply_rules(_to_alert_subject(pnl, "gross_charge_amount"), rules)


def build_journal_alerts(charges: DataFrame, journal: DataFrame) -> DataFrame:
    """Alerts on succeeded charge rows without a journal entry, with or without events."""
    # These charges have no tenants or addons. Null literals let Spark prune the list aggregations.
    enriched = _with_null_attribution(enrich_charges(charges, journal))
    return _apply_rules(_to_alert_subject(enriched, "charge_amount"), [MISSING_JOURNAL])


def build_orphan_alerts(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """Build alerts for events with no succeeded charge, finding the ids before shuffling events."""
    succeeded_ids = get_distinct_charge_ids(filter_succeeded_charges(charges))
    orphan_ids = materialize(
        get_distinct_charge_ids(activity).join(succeeded_ids, "charge_id", "left_anti")
    )
    events = skew_lookup_join(
        activity, orphan_ids.withColumn("is_unclaimed", lit(True)), "charge_id"
    )
    return build_event_alerts(
        _with_null_attribution(events.selectExpr("*", _IS_ORPHAN)), [ORPHAN]
    )


def collect_alerts(raw: RawTables, events: DataFrame, pnl: DataFrame) -> DataFrame:
    """Build the alert mart, reusing the events and charge mart already built from `raw`."""
    return union_all(
        [
            build_event_alerts(events),
            build_pnl_alerts(pnl),
            build_journal_alerts(raw.charges, raw.journal),
        ]
    )


def build_alerts(raw: RawTables) -> DataFrame:
    """Build the alert mart directly from the raw tables.

    A single pass by charge id selects the charges and ids that have an issue. Events only need to
    be joined to this small subset.
    """
    candidates = materialize(_find_alert_candidates(raw))
    hot_keys = find_hot_keys(candidates, "charge_id")
    events = skew_lookup_join(
        clean_activity(raw.activity), candidates, "charge_id", hot_keys
    )
    attribute_columns = [*_JOURNAL_LISTS, "has_multiple_addon_types", "is_settled"]
    pnl_candidates = (
        candidates.filter("is_settled IS NOT NULL AND NOT is_unclaimed")
        .groupBy("charge_id", "charged_at", *attribute_columns)
        .agg(F.max("charge_amount").alias("gross_charge_amount"))
    )
    return union_all(
        [
            build_event_alerts(events.selectExpr("*", _IS_ORPHAN)),
            build_pnl_alerts(pnl_candidates),
            _apply_rules(
                _to_alert_subject(candidates, "charge_amount"), [MISSING_JOURNAL]
            ),
        ]
    )


def _find_alert_candidates(raw: RawTables) -> DataFrame:
    """Return the enriched charge rows needed for alerts, plus an `is_unclaimed` row per orphan id.

    `is_settled` is null for a charge without events.
    """
    succeeded = filter_succeeded_charges(raw.charges)
    event_flags = raw.activity.filter("charge_id IS NOT NULL").selectExpr(
        "charge_id",
        f"event_subtype <=> '{TRANSFER}' AS is_settled",
        f"{CONVERSION_FAILED} AS has_failed_conversion",
    )
    # Union the charge ids from both tables so that the left join acts as a full outer join.
    all_ids = union_all([event_flags, succeeded.select("charge_id")], fill_missing=True)
    charge_flags = all_ids.groupBy("charge_id").agg(
        *[F.max(name).alias(name) for name in event_flags.columns[1:]]
    )
    hot_keys = find_hot_keys(succeeded, "charge_id")
    charges = enrich_charges(raw.charges, raw.journal, hot_keys)
    conditions = [rule.condition for rule in (MISSING_JOURNAL, *PNL_RULES)]
    return (
        skew_join(
            charge_flags, charges, "charge_id", "left", hot=(), hot_right=hot_keys
        )
        .withColumn("is_unclaimed", isnull("charge_status"))
        .filter(" OR ".join(["is_unclaimed", "has_failed_conversion", *conditions]))
        .drop("platform_customer_id", "tenant_customer_id", "expected_transfer_amount")
    )


def sort_for_triage(alerts: DataFrame) -> DataFrame:
    """Sort warnings first, then by alert type and event time, with nulls last."""
    sort_keys = [col("severity") != "warning", "alert_type", asc_nulls_last("event_at")]
    # Salt to avoid skew: tied rows go to one partition, and undated or duplicate alerts all tie.
    return alerts.orderBy(
        *sort_keys, deterministic_salt(alerts.sparkSession, "balance_transaction_id")
    )


def store_alerts(alerts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the stored alert mart."""
    return warehouse.publish_mart("quality_alerts", alerts)


def _apply_rules(df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Apply all rules in one pass, emitting one alert per row and matching rule."""
    return (
        df.filter(" OR ".join(f"({rule.condition})" for rule in rules))
        .select("*", inline(array(*[rule.alert for rule in rules])))
        .filter("applies")
        .selectExpr(*MART_SCHEMAS["quality_alerts"].names)
    )


def _with_null_attribution(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_JOURNAL_LISTS, lit(None).cast("string")))


def _to_alert_subject(charges: DataFrame, amount_column: str) -> DataFrame:
    """Add the event columns required by the alert schema to charge rows."""
    null_string = lit(None).cast("string")
    return charges.withColumns(
        {
            "balance_transaction_id": null_string,
            "event_at": col("charged_at"),
            "event_subtype": null_string,
            "amount": col(amount_column),
        }
    )


def quality_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the alert mart and return it with the warnings first.

    Orphan events, failed currency conversions and missing journal entries are warnings; multi-addon
    and unsettled charges are informational. A row raises every alert that applies.
    """
    alerts = build_alerts(read_raw(spark, data_dir))
    return sort_for_triage(store_alerts(alerts, Warehouse.at(spark, out_dir)))


def alert_orphan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for events without a succeeded charge."""
    charges = read_table(spark, data_dir, "raw_charges")
    return build_orphan_alerts(charges, read_table(spark, data_dir, "raw_activity"))


def alert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for foreign-currency events that are missing their original amount."""
    raw = read_raw(spark, data_dir)
    unconverted = raw._replace(activity=raw.activity.filter(CONVERSION_FAILED))
    return build_event_alerts(classify_activity(unconverted), [CURRENCY])


def alert_missing_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for succeeded charges without a journal entry."""
    raw = read_raw(spark, data_dir)
    return build_journal_alerts(raw.charges, raw.journal)


def alert_multi_addon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for charges that cover multiple addon types."""
    return build_pnl_alerts(build_pnl(read_raw(spark, data_dir)), [MULTI_ADDON])


def alert_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for charges whose transfer to the tenant is still pending."""
    return build_pnl_alerts(build_pnl(read_raw(spark, data_dir)), [PENDING])
