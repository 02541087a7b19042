"""Reference SQL kept beside the jobs it describes, for testing them.

Each ``<query>.sql`` file in this folder states in plain SQL (DuckDB
dialect, source tables registered as views under their names) what the job
of the same name returns.  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
