"""Domain constants for the payment ledger: statuses, event types and addon types."""

# Accepted values declared for the source systems.
CHARGE_STATUSES = ("succeeded", "failed", "pending", "refunded", "disputed")
EVENT_TYPES = ("charge", "fee", "transfer", "refund", "dispute", "reversal")
FLOW_DIRECTIONS = ("inflow", "outflow")
ADDON_TYPES = ("payments", "screening")

# Only succeeded charges earn revenue, but refunded and disputed ones were collected too.
SUCCEEDED = "succeeded"
COLLECTED_STATUSES = ("succeeded", "refunded", "disputed")

# Event subtypes: the capture is the only inflow, and the transfer to the tenant settles a charge.
CAPTURE = "charge"
TRANSFER = "connect_transfer"
COST_SUBTYPES = ("processing_fee", "interchange", "dispute_fee", "refund", "reversal")
OUTFLOW_SUBTYPES = (TRANSFER, *COST_SUBTYPES)

# Maps each event subtype to its revenue reporting category.
REVENUE_CATEGORIES = {
    "charge": "gross_charge",
    "processing_fee": "processing_fee",
    "interchange": "interchange_fee",
    "connect_transfer": "connect_transfer",
    "dispute_fee": "dispute_fee",
    "refund": "refund",
    "reversal": "reversal",
}
OTHER_CATEGORY = "other"

# Addon type assigned to activity with no succeeded charge.
UNATTRIBUTED = "unattributed"

# Processor event timestamps are in EST year-round (no DST); all other raw timestamps are UTC.
EVENT_HOURS_BEHIND_UTC = 5
