"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``webloom/plans/sql/<query>.sql`` reads the tables as views named after
them and returns the query's columns; tests run both sides and compare rows.
"""

from __future__ import annotations

from importlib import resources


def load_oracles() -> dict[str, str]:
    """Query name to SQL text, for every bundled ``.sql`` file."""
    folder = resources.files("webloom.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}


ORACLES: dict[str, str] = load_oracles()
