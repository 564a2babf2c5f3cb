"""Queries over the warehouse: reports, audits, analyses and load jobs.

Each query takes a :class:`~clinicflow.warehouse.Warehouse` (or a session and
a folder) and returns a lazy DataFrame.  Many have a DuckDB statement of the
same result in ``sql/<name>.sql``, used to cross-check the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str | None:
    """The DuckDB statement computing query ``name`` over views named after the tables."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def check_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
