"""DuckDB statements that state what some queries return, used to check them.

``loaded_tables.sql`` computes the loaded tables and marts from the raw
extracts in plain SQL (correlated subqueries, literal joins); each
``NAME.sql`` continues it with the query's own result.  Run them against
views named like the raw extracts.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "loaded_tables.sql"


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != PREFIX
    )


def statement(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    folder = resources.files(__package__)
    prefix = folder.joinpath(PREFIX).read_text(encoding="utf-8")
    body = folder.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return prefix + "\n" + body
