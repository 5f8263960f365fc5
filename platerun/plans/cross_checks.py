"""Reference implementations of the deterministic plans in plain DuckDB SQL.

The queries in ``sql/`` ignore scalability and define the expected results that tests compare the
plans against. They read the input tables as views and may use the shared views in ``sql/views/``.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql(plan_name: str) -> bool:
    return (_SQL_DIR / f"{plan_name}.sql").is_file()


def load_sql(plan_name: str) -> str:
    return prepend_views((_SQL_DIR / f"{plan_name}.sql").read_text(encoding="utf-8"))


def prepend_views(query: str) -> str:
    """Return ``query`` as one statement, with the shared views it depends on prepended as CTEs."""
    views = {
        view_file.name.removesuffix(".sql"): view_file.read_text(encoding="utf-8")
        for view_file in (_SQL_DIR / "views").iterdir()
    }
    dependencies: dict[str, list[str]] = {}
    pending = _find_referenced_views(query, views)
    while pending:
        name = pending.pop()
        dependencies[name] = _find_referenced_views(views[name], views)
        pending.extend(view for view in dependencies[name] if view not in dependencies)
    if not dependencies:
        return query
    sorted_views = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(f"{name} AS (\n{views[name]})" for name in sorted_views)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _find_referenced_views(sql: str, views: dict[str, str]) -> list[str]:
    return sorted(views.keys() & set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)))
