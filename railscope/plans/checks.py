"""Independent DuckDB statements stating what each job returns.

Each ``duckdb/<job>.sql`` file computes one job's result with DuckDB over the
same stored tables, registered as views under their table names.  They are
test oracles, written separately from the Spark code.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("duckdb")


def check_sql_names() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def check_sql(name: str) -> str:
    """The DuckDB statement of one job."""
    return (_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_check_sql() -> dict[str, str]:
    """Every DuckDB statement, by job name."""
    return {name: check_sql(name) for name in check_sql_names()}
