"""Plain SQL statements of what some analyses return, for checking them.

Each ``<name>.sql`` file in this folder is a self-contained statement over
the raw tables (order_lines, order_headers, shops, products, sales_reps,
holidays) in DuckDB's dialect.  The tests run it next to the Spark operator
and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text for ``name``."""
    return resources.files("shelfmark.operators").joinpath(f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    """Every SQL statement in this folder, by query name."""
    folder = resources.files("shelfmark.operators")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
