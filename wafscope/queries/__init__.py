"""Named queries over an export folder, each a function of ``(spark, folder)``.

SQL files beside these modules state, in DuckDB's dialect, what several of the
queries return; the tests run them over the same tables and compare.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    """Names of the queries that have SQL beside them."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
