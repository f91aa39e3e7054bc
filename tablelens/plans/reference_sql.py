"""Reference SQL for jobs whose result plain SQL can state, kept in ``plans/sql``.

Each text reads the project tables by name (e.g. ``bank_contacts``) and returns the
same rows and columns as its job, so a second engine can check the job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``plans/sql/<name>.sql``."""
    return resources.files("tablelens.plans").joinpath("sql", f"{name}.sql").read_text()
