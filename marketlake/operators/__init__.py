"""DataFrame-to-DataFrame operators of the shop's analytics.

Several results also have a plain SQL statement of what they compute, over
views named after the tables (``user_docs``, ``product_docs``,
``purchase_docs``, ``api_bodies``); :func:`reference_sql` returns it. The
statements are written as brute-force definitions (for example the bag joins
are materialised), so they serve as an independent check of the plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL definition of result ``name`` (``sql/<name>.sql``)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
