"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one result over the corpus tables registered as views
under their table names; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql`` from this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
