"""Reference SQL (DuckDB dialect) stating what each query returns, over the raw
tables registered as views under their own names. The tests run these against
the same Parquet tables and compare with the Spark plans."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of one query, by query name."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
