"""Reference implementations of the queries in plain, unoptimised DuckDB SQL.

Each file in ``sql/`` is a single SELECT over the raw tables. It may also reference other
definitions by name, which it declares after ``-- uses:`` on its first line. The tests compare
the Spark output against these results.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_DEPENDENCY_PREFIX = "-- uses:"


def exists(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def select(name: str) -> str:
    """Read a definition's SELECT statement."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


def steps(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order, then its own name."""
    header = select(name).splitlines()[0]
    deps = (
        header.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
        if header.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return list(dict.fromkeys([*(step for dep in deps for step in steps(dep)), name]))


def build_sql_statement(name: str) -> str:
    """Build a self-contained statement for a definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{select(step)}\n)" for step in steps(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
