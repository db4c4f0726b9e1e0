"""Reference SQL of the exactly specified jobs.

Each ``<job>.sql`` file beside the job modules states in plain SQL what that job
returns, over the raw tables registered as views under their own names. The
test suite runs them on DuckDB and compares with the Spark jobs. ``{{name}}``
inside a file inlines ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load(m.group(1)), text).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
