"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition lives in the `sql` directory next to the code it describes and specifies the
expected result without regard to scalability. The tests validate the Spark jobs against them.
`${name}` includes another definition.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query `name` has a reference SQL definition."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load the SQL for `name` with includes expanded. It reads views named after input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: load_sql_definition(ref) for ref in template.get_identifiers()}
    )
