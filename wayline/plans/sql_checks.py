"""Independent SQL statements of what several queries return.

Each ``sql/<query>.sql`` file states a query's result in plain SQL over the
source tables registered as views under their own names. The tests run them
with DuckDB and compare with the Spark result. A line ``-- include: NAME``
inserts the shared common table expressions of ``sql/NAME.sql``; such
fragments have names starting with an underscore.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    lines = []
    for line in (SQL_DIR / f"{name}.sql").read_text().splitlines():
        if line.strip().startswith("-- include:"):
            lines.append(load_sql(line.split(":", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    """Names of complete statements (shared fragments are left out)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
