"""Reference SQL queries that the tests use to validate the output of the Spark jobs.

Each package keeps its statements in a ``sql`` directory, one per file. They are written for DuckDB,
over views named after the input tables, and favour readability over speed. A ``{{name}}``
placeholder expands to the statement of that name, as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is named {name!r}")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_statement(match[1])})",
        path.read_text(),
    )
