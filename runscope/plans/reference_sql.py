"""Reference SQL: the result of a query stated as DuckDB SQL over the landed
tables, registered as views under their names. Used to test the Spark jobs."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Streams whose replay of the landed tables ends equal to a batch query.
SAME_RESULT_AS = {}


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{SAME_RESULT_AS.get(name, name)}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted([p.stem for p in SQL_DIR.glob("*.sql")] + list(SAME_RESULT_AS))


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
