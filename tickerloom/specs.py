"""Reference SQL that defines the expected query results.

Each query whose result can be specified exactly has a ``sql/<name>.sql`` file in its package,
written in the DuckDB dialect against the tables of a data folder. The files favor readability over
performance, and the tests validate the Spark jobs against them.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def get_spec_file(query: Callable) -> Traversable:
    """Return the SQL file path for a function in a ``queries`` module. The file may not exist."""
    return files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"


def load_query_sql(query: Callable) -> str:
    """Load the query's reference SQL as a single executable statement."""
    return prepend_shared_ctes(get_spec_file(query).read_text("utf-8"))


def prepend_shared_ctes(select_sql: str) -> str:
    """Prepend the CTEs shared by all SQL files, such as ``bars``, to a statement."""
    cte_file = files("tickerloom.operators") / "sql" / "shared_relations.sql"
    return f"{cte_file.read_text('utf-8')}SELECT * FROM (\n{select_sql})"
