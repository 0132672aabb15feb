"""Reference SQL for the jobs, written for DuckDB over the same stored tables.

Each ``sql/<name>.sql`` holds the last step of one job; it is appended to
``sql/parsed_log.sql``, which decodes the log the same way the Spark job does.
The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("linger.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    root = resources.files("linger.plans").joinpath("sql")
    return sorted(
        p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql") and p.name != "parsed_log.sql"
    )


def reference_sql(name: str) -> str:
    """The complete DuckDB query computing job ``name``."""
    return _read("parsed_log") + "\n" + _read(name)
