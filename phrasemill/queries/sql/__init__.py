"""Reference implementations of the queries in DuckDB SQL.

The statements are minimal definitions of each result and are not designed to scale. The tests
check the Spark jobs against them. Each input table must be registered as a view of the same name.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_STRENGTH_ORDER_SQL = "round(llr, 6), w1, w2"
_EXPRESSIONS = {
    "strength": _STRENGTH_ORDER_SQL,
    "decade_rank": f"row_number() OVER (PARTITION BY corpus, decade ORDER BY {_STRENGTH_ORDER_SQL})::INT",
    "consistent": "(c12 BETWEEN 0 AND least(c1, c2) AND c2 - c12 <= n - c1 AND c1 < n AND c2 < n)",
    "excess": "(c12::HUGEINT * n - c1::HUGEINT * c2)",
}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def get_query_sql(query_name: str) -> str:
    """Return the fully rendered SQL for the named query."""
    return render_sql(_read_resource(f"{query_name}.sql"))


def render_sql(select_sql: str) -> str:
    """Prepend the shared CTEs to ``select_sql`` and substitute its ``$`` placeholders."""
    template = Template(
        f"{_read_resource('shared', 'relations.sql')}SELECT * FROM (\n{select_sql})"
    )
    return template.substitute(
        _EXPRESSIONS, llr=_read_resource("shared", "log_likelihood_ratio.sql")
    )


def _read_resource(*path_parts: str) -> str:
    return files(__name__).joinpath(*path_parts).read_text(encoding="utf-8")
