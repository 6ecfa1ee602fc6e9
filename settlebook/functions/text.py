"""String helpers for labels, ID normalization and sort keys."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, translate, trim, when

from settlebook.functions import ColumnOrName


def first_label(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the first label whose condition is true, otherwise `default`."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def label_list(conditions: Mapping[str, Column]) -> Column:
    """Return all matching labels, sorted and comma-separated, or an empty string if none match."""
    return concat_ws(
        ",", *[when(conditions[label], label) for label in sorted(conditions)]
    )


def normalized_id(identifier: ColumnOrName) -> Column:
    """Trim surrounding spaces from an ID and lowercase its ASCII letters only."""
    return translate(trim(identifier), string.ascii_uppercase, string.ascii_lowercase)


def descending_key(text: ColumnOrName) -> Column:
    """Build a sort key whose ascending order is the descending byte order of `text`.

    Each hex digit is complemented. The trailing 'G' sorts a prefix after strings that extend it.
    """
    hex_digits = "0123456789ABCDEF"
    return concat(translate(F.hex(text), hex_digits, hex_digits[::-1]), lit("G"))
