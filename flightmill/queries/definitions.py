"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each SQL file is stored next to its query and references tables by name. A ``{{name}}`` placeholder
expands to the statement or expression in ``name.sql``.
"""

import re
from importlib.resources import files

SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for subpackage in files(__package__).iterdir()
    if subpackage.is_dir()
    for file in subpackage.iterdir()
    if file.name.endswith(".sql")
}


def has_definition(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL definition."""
    return name in SQL_FILES


def render_definition(name: str) -> str:
    """Return the SQL for ``name`` with its placeholders expanded recursively."""
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_definition(match[1])})", template
    )
