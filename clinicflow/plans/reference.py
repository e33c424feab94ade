"""Reference SQL for the jobs, written for DuckDB over views named after the clinic tables.

Each file under ``sql/`` states what one job returns in plain SQL, with the
job's standard parameters; the test suite runs it and compares results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
