"""DuckDB reference queries that define each job's expected output.

Each query is named after its job and stored in the ``sql`` directory of the job's package. Queries read the raw
tables as views, and a ``$name`` placeholder inlines the query with that name as a subquery.
"""

from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the named query and recursively inline its subqueries."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            subquery: f"(\n{load_sql(subquery)})"
            for subquery in template.get_identifiers()
        }
    )


def get_expected_sql(job: Callable) -> str | None:
    """Return a job's reference query, or ``None`` if its output is model-based or approximate."""
    return load_sql(job.__name__) if job.__name__ in _find_sql_files() else None
