"""Reference SQL queries for validating job results against DuckDB.

Each package stores its queries in its ``sql`` folder, one file per job. A ``${name}`` placeholder expands to the query
in ``name.sql``, so queries can share subqueries.
"""

from __future__ import annotations

import re
from pathlib import Path


def get_duckdb_query(name: str) -> str:
    """Load the named DuckDB query and expand its placeholders. The query expects a view named after each table."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{get_duckdb_query(match[1])})",
        path.read_text(encoding="utf-8"),
    )
