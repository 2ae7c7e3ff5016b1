"""Reference SQL kept beside each job: plain DuckDB/ANSI statements over the raw tables.

Each file states what a job returns in a form different from its Spark plan, so the two
can be compared on small extracts.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("quarry.plans", "quarry.plans.academic", "quarry.plans.films", "quarry.plans.indicators", "quarry.streaming")


def load_sql(name: str) -> str | None:
    """Text of ``<name>.sql`` from the job packages, or None when a job has none."""
    for package in SQL_PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    return None


def all_sql() -> dict[str, str]:
    """Every reference statement, keyed by job name."""
    found = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found
