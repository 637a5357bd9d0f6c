"""End-to-end jobs over a folder of source tables, and the reports built on them.

Each report function takes ``(spark, root)``: ``root`` is a folder holding one ``<table>.parquet`` per
source table. Jobs that load the warehouse write it to a fresh folder under the session's checkpoint
folder and read it back, so every report runs over the whole tables.

Beside the reports, ``sql/<name>.sql`` holds a DuckDB statement over the same source tables (one view per
table) that states what report ``name`` returns; the tests compare the two.
"""

from importlib import resources


def _sql_dir():
    return resources.files(__package__).joinpath("sql")


def reference_sql_names() -> list[str]:
    """Names of the reports that have a DuckDB statement."""
    return sorted(p.name[:-4] for p in _sql_dir().iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what report ``name`` returns."""
    return _sql_dir().joinpath(f"{name}.sql").read_text()
