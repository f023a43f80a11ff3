"""SQL statements that state what a job returns, kept beside the jobs.

Each ``<job>.sql`` file in this folder is a DuckDB query over the export
tables registered as views under their own names (``pos_orders``,
``pos_order_lines``, ``product_master``). The test suite compares every job
with its statement.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
