"""DuckDB SQL reference implementations of selected queries, used by the tests."""

from collections.abc import Callable
from importlib.resources import files


def load_query_sql(query: Callable) -> str:
    """Read the SQL file named after ``query`` from this package."""
    return (
        files(__package__).joinpath(f"{query.__name__}.sql").read_text(encoding="utf-8")
    )
