"""Reference SQL shipped beside the jobs: plain statements over the raw tables.

Each ``.sql`` file states, in standard SQL over views named like the raw
tables, what one job returns.  The test suite runs them on an embedded engine
and compares with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def load(relative: str) -> str:
    """Text of ``encore/<relative>``, such as ``plans/users_dimension.sql``."""
    return (_ROOT / relative).read_text()
