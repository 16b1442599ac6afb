"""Reference SQL, one file per query, stating in DuckDB's dialect what the query returns.

Each file is named after the query it describes and reads the tables as views
under their own names. The test suite runs them over small tables and compares
the rows with the Spark jobs; they are documentation of the semantics, not an
execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
