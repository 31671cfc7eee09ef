"""Expected-result SQL (DuckDB dialect) stating what a query returns, one file per
query, over the tables registered as views under their own names. Tests
compare each query with its SQL."""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
