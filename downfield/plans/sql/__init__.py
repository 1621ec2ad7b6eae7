"""Reference SQL (DuckDB dialect) stating what each exact job returns.

Each ``<job>.sql`` here reads the feed tables as views named after them and
returns the rows its job must return. The test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
