"""Reference SQL for queries whose result can be stated in plain SQL.

Each ``<name>.sql`` file computes what the job of the same name returns, over
views named after the input tables.  The test suite runs it in DuckDB and
compares the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text of one reference query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
