"""Generate a small synthetic ledger with frequent data quality issues.

Values are drawn from short lists to produce ID collisions, timestamp ties and exact threshold
values. The data is skewed: one charge has a third of the events. Corrupt CSV fields are intentional.
"""

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from settlebook.domain import CHARGE_STATUSES, EVENT_TYPES, REVENUE_CATEGORIES
from settlebook.sources.schemas import FEED_SCHEMAS
from tests.support.rows import at, make_change_event, export

_CHARGE_IDS = [*(f"ch_{n}" for n in range(45)), "CH_1", "ch_2 ", "", "ch_É", "ch_é"]
_UNKNOWN_IDS = ["ch_unknown", " Ch_3", "CH_É"]
_STATUSES = [
    *["succeeded"] * 9,
    "failed",
    "failed",
    *CHARGE_STATUSES,
    "Succeeded",
    "succeeded ",
]
_SUBTYPES = [
    *REVENUE_CATEGORIES,
    "charge",
    "processing_fee",
    "Charge",
    "",
    'odd, "long" ' * 99,
]
_TENANTS = ["north", "north", "south", "East", "a,b", "", "～", "\U0001f3e0", " west "]
_ADDONS = [*["payments", "screening"] * 4, "Payments", "", "payments,screening"]
_AMOUNTS = [
    0.0,
    -0.0,
    0.01,
    0.07,
    1.15,
    4.35,
    19.99,
    50.0,
    50.0,
    200.0,
    -12.34,
    98765432.1,
]
_DAYS = [
    "2024-02-29",
    "2024-12-31",
    "2025-01-01",
    "2025-05-31",
    "2025-06-01",
    "2025-06-30",
]
_DAYS += ["2025-07-01", "2025-09-30", "2025-11-01", "2025-12-25", "2026-01-01"]
_SECONDS = [0, 0, 0, 0.25, 120, 121, -1, 19 * 3600, -5 * 3600, 168 * 3600]
_LOAD_DELAY_HOURS = [0, 6, 6, 29, 30, 120, 173, 725, 2000]
_CORRUPT_FIELDS = [
    '"',
    'a"b',
    '"a"b',
    '""',
    " ",
    "1e3",
    "1.234",
    "$4",
    "2025-02-30 00:00:00",
    ",",
]


class _MessyDataGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._one_of = self._random.choice

    def _maybe(self, values: Sequence):
        return None if self._random.random() < 0.1 else self._one_of(values)

    def _id(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}_{self._random.randrange(cardinality)}"

    def _time(self) -> datetime:
        return at(self._one_of(_DAYS)) + timedelta(seconds=self._one_of(_SECONDS))

    def _loaded(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(hours=self._one_of(_LOAD_DELAY_HOURS))

    def _linked_charge(self) -> str | None:
        is_hot_key = self._random.random() < 1 / 3
        return "ch_0" if is_hot_key else self._maybe(_CHARGE_IDS[:-8] + _UNKNOWN_IDS)

    def charge(self) -> dict:
        created_at = self._time()
        return {
            "charge_id": self._one_of(_CHARGE_IDS),
            "platform_customer_id": self._maybe([self._id("id", 14)]),
            "tenant_customer_id": self._maybe(
                [self._id("id", 200), self._id("id", 200), ""]
            ),
            "charge_amount": self._maybe(_AMOUNTS),
            "charge_status": self._maybe(_STATUSES),
            "created_at": self._maybe([created_at]),
            "journalentry_id": self._maybe([self._id("je", 110)]),
            "expected_transfer_amount": self._maybe(_AMOUNTS),
            "loaded_at": self._loaded(created_at),
        }

    def event(self) -> dict:
        event_at = self._time()
        return {
            "balance_transaction_id": self._id("txn", 900),
            "charge_id": self._linked_charge(),
            "event_at": self._maybe([event_at]),
            "event_type": self._maybe([*EVENT_TYPES, "Fee", ""]),
            "event_subtype": self._maybe(_SUBTYPES),
            "amount": self._maybe(_AMOUNTS),
            "flow_direction": self._maybe(["inflow", "outflow", "outflow", "OUT"]),
            "currency": self._maybe(["USD", "USD", "USD", "CAD", "usd", ""]),
            "amount_original_currency": self._maybe([*_AMOUNTS, None, None]),
            "loaded_at": self._loaded(event_at),
        }

    def entry(self) -> dict:
        return {
            "journalentry_id": self._id("je", 110),
            "charge_id": self._linked_charge(),
            "dbtenant_id": self._maybe(_TENANTS),
            "addon_type": self._maybe(_ADDONS),
        }

    def table(self, make_row: Callable[[], dict], count: int) -> list[dict]:
        """Generate `count` rows, then duplicate a third as exact copies, reloads or modified rows."""
        rows = [make_row() for _ in range(count)]
        for row in self._random.choices(rows, k=count // 3):
            changed_columns = self._one_of(
                [[], ["loaded_at"], [next(iter(row))], [self._one_of([*row])]]
            )
            rows.append(row | {name: make_row()[name] for name in changed_columns})
        return self._random.sample(rows, len(rows))

    def changes(self, make_row: Callable[[], dict], count: int) -> list[dict]:
        """Generate CDC events for a small set of keys, including some redelivered events."""
        base_rows = [make_row() for _ in range(count // 3)]
        change_events = []
        for change_id in range(count):
            key, value = next(iter(self._one_of(base_rows).items()))
            change_type = self._one_of(["insert", "update", "delete"])
            change_events.append(
                make_change_event(
                    change_id,
                    self._one_of(_DAYS[:3]),
                    make_row() | {key: value},
                    change_type,
                )
            )
        return change_events + self._random.choices(change_events, k=count // 4)

    def lines(self, feed: str, rows: Sequence[dict]) -> list[dict]:
        """Serialize rows as a CSV export, randomly quoting or corrupting some fields."""

        def format_field(value: object) -> str:
            text = "" if value is None else str(value)
            if self._random.random() < 0.03:
                return self._one_of(_CORRUPT_FIELDS)
            if "," in text or self._random.random() < 0.05:
                return '"' + text.replace('"', '""') + '"'
            return text

        records = [
            ",".join(format_field(row[name]) for name in FEED_SCHEMAS[feed].names)
            for row in rows
        ]
        return export(feed, *records, "", " ", "," * (len(FEED_SCHEMAS[feed]) - 1))


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all six input tables. Values other than `line_id` are deterministic per seed."""
    generator = _MessyDataGenerator(seed)
    raw_tables = {
        "charges": generator.table(generator.charge, 90),
        "activity": generator.table(generator.event, 360),
        "journal": [
            generator.entry() | {"journalentry_id": f"je_{n}"} for n in range(100)
        ],
    }
    return raw_tables | {
        "charge_changes": generator.changes(generator.charge, 36),
        "journal_changes": generator.changes(generator.entry, 36),
        "export_lines": [
            line
            for feed, rows in raw_tables.items()
            for line in generator.lines(feed, rows)
        ],
    }
