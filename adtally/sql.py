"""Reference SQL for the jobs, used as documentation and as an independent check of the Spark code.

A job's query is the ``.sql`` file of the same name in its package. Queries are written for DuckDB, favor
clarity over scalability, and read from views named after the tables in a data directory.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# Shared views, each defined in a file in ``sources``. A view may depend on those listed before it.
_SHARED_VIEWS = ("message_fields", "messages", "log_rows", "single_handsets")
_SOURCES = Path(__file__).parent / "sources"
_READ_TIME = re.compile(r"read_time\((\w+)\)")


def get_sql_definition(job: Callable) -> str | None:
    """Return self-contained SQL for a job's default output, or None if the output is approximate."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return expand_shared_views(sql_path.read_text()) if sql_path.exists() else None


def expand_shared_views(statement: str) -> str:
    """Inline referenced shared views as CTEs and expand ``read_time(column)`` macros."""
    ctes: list[str] = []
    for name in reversed(_SHARED_VIEWS):
        if re.search(rf"(FROM|JOIN) {name}\b", "\n".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS (\n{(_SOURCES / f'{name}.sql').read_text()})")
    if ctes:
        statement = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
    read_time_template = (_SOURCES / "read_time.sql").read_text()
    return _READ_TIME.sub(
        lambda match: f"(\n{read_time_template.replace('$text', match[1])})", statement
    )
