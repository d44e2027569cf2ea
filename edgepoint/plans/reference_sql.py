"""DuckDB statements that state what some queries return, used to test them.

Each ``<query>.sql`` file beside this module reads the input tables as views
named after them (``follow_lines``, ``follow_events``, ``accounts``, ...) and
returns the rows the query of the same name must return.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text stating the result of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
