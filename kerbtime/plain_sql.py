"""Reference SQL implementations of the jobs (DuckDB dialect), used as an independent cross-check.

Each statement is stored in the ``sql`` directory next to its job and references source tables by
name. A ``{{name}}`` placeholder expands to another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement called ``name`` exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the SQL for statement ``name`` with all placeholders expanded."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
