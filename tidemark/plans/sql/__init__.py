"""Plain SQL statements of what some jobs return, for checking the jobs against another engine.

Each ``<job>.sql`` file states the job's result over the landed tables,
registered as views under their table names.  The statements use DuckDB's
dialect so that they run without Spark.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
