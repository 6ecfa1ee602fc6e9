"""Column expressions shared by the jobs; all of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def compute_once(expr: Column) -> Column:
    """Wrap a costly expression in a generator so Catalyst cannot inline it into later filters."""
    return explode(array(expr))
