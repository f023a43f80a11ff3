"""DuckDB statements stating what each streaming job's final table holds (see ``possum.plans.reference_sql``)."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
