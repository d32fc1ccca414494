"""Reference implementations of each query in plain DuckDB SQL.

The statements are in the ``sql`` directory next to each query. They favour obvious correctness over performance,
and the tests validate the Spark jobs against them. ``{{name}}`` inlines another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def specification(name: str) -> str:
    """Load the SQL statement ``name`` and expand its includes. The SQL expects views named after the tables."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{specification(match[1])})",
        path.read_text(),
    )
