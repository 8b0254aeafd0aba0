"""Reference SQL kept beside the jobs it states.

Each ``sql/NAME.sql`` file next to a job's code states in plain SQL (DuckDB
dialect, over the stored tables as views) what job NAME returns. The tests
run it on small tables and compare it with the Spark job's output.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SQL_DIRS = [_PACKAGE / "operators" / "sql", _PACKAGE / "sources" / "sql"]


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    for folder in _SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for folder in _SQL_DIRS if folder.exists() for p in folder.glob("*.sql"))
