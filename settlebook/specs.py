"""Executable specifications: each job's expected result as plain DuckDB SQL over the raw tables.

Each `<name>.sql` file sits next to its job's code and favours clarity over scalability, so tests
can use it as a reference implementation. A `${other}` placeholder inlines another file as a
subquery, whose table names resolve in the scope where the placeholder appears.
"""

import re
from pathlib import Path

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def load_spec_sql(name: str) -> str:
    """Return the named specification as one self-contained query."""
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no specification is named {name!r}")
    sql = path.read_text(encoding="utf-8")
    return _PLACEHOLDER.sub(lambda match: f"(\n{load_spec_sql(match[1])})", sql)
