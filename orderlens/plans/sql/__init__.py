"""DuckDB statements of the named queries, used to test the Spark plans.

``marketplace.sql`` holds the shared common table expressions (the load rule,
cleaned dimensions, rollups and the order master); each ``<query>.sql`` holds
the statement of one query over them.  ``reference_sql(name)`` returns the
complete statement, to run with the raw tables registered as views under
their own names.
"""

from __future__ import annotations

from importlib import resources


def _read(file_name: str) -> str:
    return resources.files(__package__).joinpath(file_name).read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "marketplace.sql"
    )


def reference_sql(name: str) -> str:
    body = _read(f"{name}.sql").strip().rstrip(";")
    return f"WITH {_read('marketplace.sql').strip()}\nSELECT * FROM (\n{body}\n) AS result"
