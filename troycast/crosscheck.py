"""DuckDB reference queries for validating job results on a second engine.

Queries live in the ``sql`` directories next to the jobs, one file per result, and read the input
tables as views of the same names. A query declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_FOLDERS = ("plans/sql", "streaming/sql")


def has_statement(name: str) -> bool:
    """Return whether the named job or intermediate result has a reference query."""
    return _find_sql_file(name) is not None


def statement(name: str, existing_views: Collection[str] = ()) -> str:
    """Build the query for the named job or intermediate result, with dependencies as CTEs.

    Dependencies listed in ``existing_views`` are read as views instead.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql_file = _find_sql_file(cte_name)
        if sql_file is None:
            raise KeyError(f"no SQL statement named {cte_name}")
        query = sql_file.read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in existing_views:
                    add_cte(dependency)
        ctes.setdefault(cte_name, query)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (
        files("troycast") / sql_dir / f"{name}.sql" for sql_dir in _SQL_FOLDERS
    )
    return next((path for path in candidates if path.is_file()), None)
