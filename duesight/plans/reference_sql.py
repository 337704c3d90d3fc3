"""Reference SQL of the table jobs, written for DuckDB over the same tables.

Each ``sql/<name>.sql`` file states what job ``<name>`` returns, with the
input tables as views under their own names.  The test suite runs both and
compares the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("duesight.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("duesight.plans").joinpath("sql", f"{name}.sql").read_text()
