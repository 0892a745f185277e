"""Reference SQL for the jobs, written the plain relational way for DuckDB.

Each ``sql/<job>.sql`` states what one job returns over the landing tables
(registered as views under their own names). They share ``sql/base.sql``,
which defines the load: users, activities, parsed points and their labels
with a plain range join and unpartitioned windows, so it independently
checks the scalable Spark formulations. A body starting with a comma adds
common table expressions of its own before its final SELECT.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _base() -> str:
    lines = [ln for ln in (SQL_DIR / "base.sql").read_text().splitlines()
             if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def reference_query(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    return f"WITH {_base()}\n{body}"


def reference_queries() -> dict[str, str]:
    """Every job that has reference SQL, by job name."""
    return {p.stem: reference_query(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if p.stem != "base"}
