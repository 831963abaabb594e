"""Reference DuckDB SQL queries that reproduce the jobs' results with default settings.

The queries favour clear correctness over speed, and the tests compare each job with its query.
A ``{{name}}`` placeholder expands to the contents of ``name.sql`` in this package or ``parts``.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def list_sql_jobs() -> list[str]:
    """List the jobs with an exact reference query, which excludes approximate and ML jobs."""
    names = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_query(name: str) -> str:
    """Load a query and expand its placeholders. It reads views named after the archived tables."""
    file = _SQL_FOLDER / f"{name}.sql"
    sql = (file if file.is_file() else _SQL_FOLDER / "parts" / file.name).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_query(match[1])})", sql)
