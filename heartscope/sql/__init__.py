"""Reference SQL (DuckDB dialect) stating what the queries return.

Each ``<query>.sql`` file is one SELECT over the stored tables, registered as
views under their table names. Files may use the shared CTEs of
``_prelude.sql`` (current records, cleaned cohort, distinct predictions and
attributions, latest runs). The tests compare each query's Spark result with
its SQL.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The full SQL text of one query: shared CTEs plus the query's SELECT."""
    body = _read(f"{name}.sql").strip().rstrip(";")
    return f"{_read('_prelude.sql').strip()}\nSELECT * FROM (\n{body}\n) AS result"


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def oracle_queries() -> dict[str, str]:
    return {n: statement(n) for n in names()}
