"""Query plans: compositions of operators into the reports and analyses.

Some queries ship a DuckDB statement of the same result (``<name>.sql`` next
to the module that builds the query) that the tests compare against.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("marquee.plans", "marquee.streaming")


def duckdb_sql(name: str) -> str | None:
    """The DuckDB statement of query ``name`` over views ratings, users, movies, landing_lines."""
    for package in _SQL_PACKAGES:
        f = resources.files(package).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    return None


def queries_with_sql() -> list[str]:
    names = []
    for package in _SQL_PACKAGES:
        for f in resources.files(package).iterdir():
            if f.name.endswith(".sql"):
                names.append(f.name[: -len(".sql")])
    return sorted(names)
