"""Reference SQL statements (DuckDB dialect) that define the expected query results."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("wireloom.plans") / "sql"


def list_sql_definitions() -> set[str]:
    """Return the names accepted by ``load_sql_definition``."""
    return {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}


def load_sql_definition(name: str) -> str:
    """Read ``sql/<name>.sql``, recursively replacing each ``{other_name}`` with that file's SQL."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: load_sql_definition(match[1]), template
    )
