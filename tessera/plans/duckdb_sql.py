"""DuckDB SQL that states what a query returns, over the tables registered as views by name.

These are independent restatements used to check the Spark plans; each lives in a ``.sql`` file
beside the plan modules, named after the query it checks.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def query(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
