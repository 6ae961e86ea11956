"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside the jobs as .sql files.

Each file is named for the job it states and reads the loader's tables as views
under their own names. The library never runs them; tests do.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
