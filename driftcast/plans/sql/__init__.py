"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``<query>.sql`` reads the stored tables as views under their own names and returns the
same columns as the query of that name; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
