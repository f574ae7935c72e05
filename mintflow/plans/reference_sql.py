"""Reference SQL of the queries, for checking results with a second engine.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect) what the
query of that name returns, over views named after the source tables.  Run
parameters follow the entry points in ``mintflow.queries``: the run clock is
08:00 on the last day with foreign-chain blocks.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("mintflow.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    folder = resources.files("mintflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
