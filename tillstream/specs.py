"""Reference SQL that the tests run on DuckDB to compute each query's expected result.

A query's SQL is in ``sql/<function name>.sql`` next to its module. It is kept as simple as
possible and shares no code with the Spark implementation, so the two can be cross-checked.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_FOLDER = Path(__file__).parent / "operators" / "sql"
# Shared CTEs available in addition to the datasets. Each may depend on those listed before it.
_SHARED_SQL_NAMES = (
    "landed",
    "message_members",
    "parsed_messages",
    "valid_messages",
    "first_sends",
    "valid_backfill",
    "request_members",
    "checked_requests",
    "request_errors",
)


def spec_sql(query: Callable) -> str | None:
    """Return self-contained reference SQL for a query, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    statement, ctes = sql_path.read_text(), []
    for name in reversed(_SHARED_SQL_NAMES):
        if any(re.search(rf"\b{name}\b", sql) for sql in [statement, *ctes]):
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{_read_shared_sql(name)})")
    if ctes:
        statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
    return statement.replace("{event_time}", _read_shared_sql("event_time")).replace(
        "{table_columns}", _read_shared_sql("table_columns")
    )


def _read_shared_sql(name: str) -> str:
    return (_SHARED_SQL_FOLDER / f"{name}.sql").read_text()
