"""DuckDB reference queries that define the expected output of each job.

Each ``.sql`` file sits next to its job and expresses the result as directly as possible, without regard
for scale. The tests compare every job with its reference query. ``$name`` includes the contents of
``name.sql``, and ``$name(column)`` does the same with ``$1`` replaced by that column.
"""

import re
from functools import cache
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$([a-z_]+)(?:\((\w+)\))?")


def expand_includes(statement: str) -> str:
    """Replace each ``$name`` in ``statement`` with the included SQL, wrapped in parentheses."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{plain_sql(match[1]).replace('$1', match[2] or '')})",
        statement,
    )


@cache
def plain_sql(name: str) -> str:
    """Return the query in ``name.sql`` with includes expanded. It reads views named after the input tables."""
    return expand_includes(STATEMENTS[name].read_text(encoding="utf-8"))
