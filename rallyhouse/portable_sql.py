"""Portable SQL equivalents of the queries, used to verify their results with DuckDB.

Each package keeps its statements in its `sql` folder. Inside a statement, `$name` expands to
the statement `name.sql` as a subquery, so shared definitions are written once.
"""

import re
from functools import cache
from pathlib import Path


def list_statement_names() -> set[str]:
    """Return all statement names. A statement named after a query reproduces its full result."""
    return set(_find_sql_files())


def load_sql(name: str) -> str:
    """Load the statement called `name`, recursively expanding its subquery placeholders."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", template)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("**/sql/*.sql")}
