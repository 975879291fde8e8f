"""Reference DuckDB SQL statements that define each job's expected output. Tests compare the jobs against them.

Each statement is stored in the `sql` folder next to the code it describes. A `$name` placeholder expands to the
statement of that name as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Return the SQL for statement `name`, with all placeholders expanded recursively."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{load_statement(dependency)})"
            for dependency in template.get_identifiers()
        }
    )


def has_statement(name: str) -> bool:
    return name in _find_sql_files()
