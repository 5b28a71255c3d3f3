"""Reference SQL statements that define the expected query results.

Each query with an exact result has a ``.sql`` file of the same name next to its module. The SQL
targets DuckDB and favours clarity over speed. The tests validate the query against it.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

# First line of a statement that needs neither the shared CTEs nor their source tables.
_STANDALONE_MARKER = "-- standalone"


def get_sql_statement(query: Callable) -> str | None:
    """Return the self-contained reference SQL for a query function, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / f"{query.__name__}.sql"
    if not sql_file or not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    return (
        statement
        if statement.startswith(_STANDALONE_MARKER)
        else with_shared_ctes(statement)
    )


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs (``ranking``, ``waves`` and so on) to a statement."""
    definitions = (resources.files("coplay") / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{statement}\n)"
