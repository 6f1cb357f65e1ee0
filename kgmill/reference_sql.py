"""Plain SQL statements of what some jobs return, kept beside their code.

Each ``.sql`` file states a job's result over the input tables registered as
views under their own names. They serve as independent checks of the Spark
jobs (run with DuckDB in the tests) and as executable documentation.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("kgmill.operators", "kgmill.sources", "kgmill.streaming", "kgmill.plans")


def reference_sql(name: str) -> str | None:
    """The SQL text of ``{name}.sql`` from the package that holds it, if any."""
    for pkg in PACKAGES:
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    """Every job name with a SQL statement, mapped to its text."""
    out = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
