"""Loader for the reference SQL queries stored alongside the jobs.

Each query defines a job's result in DuckDB's dialect, written for clarity rather than scale.
The queries document the jobs, and the tests compare job output against them. A ``${name}`` placeholder
expands to the query in ``name.sql``.
"""

import re
from pathlib import Path


def load_sql(name: str) -> str:
    """Return the contents of ``name.sql`` with its placeholders expanded recursively."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: load_sql(match[1]),
        path.read_text(encoding="utf-8"),
    )
