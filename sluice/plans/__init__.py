"""The jobs, each a function of (spark, data_dir) returning a DataFrame.

Beside them, `sql/NAME.sql` holds an independent DuckDB statement of what a
job returns, over views named after the input tables; the tests compare
the two."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement for a job, or None when it has none."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
