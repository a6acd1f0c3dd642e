"""Reference implementations of the queries in DuckDB SQL, used to verify their results independently.

The SQL favours obvious correctness over performance. Each file is named after what it
computes, and a ``{{name}}`` placeholder expands to the query of that name as a subquery.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_sql_queries() -> dict[str, str]:
    """Return all SQL queries keyed by name, with placeholders expanded recursively."""
    templates = {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.glob("*/*.sql")
    }

    def render_query(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_query(match[1])})",
            templates[name],
        )

    return {name: render_query(name) for name in sorted(templates)}
