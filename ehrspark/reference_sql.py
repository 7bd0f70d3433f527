"""Reference SQL (DuckDB dialect) stating what queries return.

A query may have a ``<query name>.sql`` file beside the module that builds
it, written over the source tables registered as views under their names.
The SQL is written independently of the Spark plans (correlated subqueries,
string aggregation), so agreement between the two means something.  The
tests compare each query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_PACKAGE.rglob("*.sql"))}
