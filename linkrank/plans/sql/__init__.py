"""Reference SQL in DuckDB's dialect stating what queries return over the
input tables (registered as views by name); the tests check the Spark
queries against it."""

from __future__ import annotations

from .reference import QUERIES


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    return dict(QUERIES)
