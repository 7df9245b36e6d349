"""Reference SQL for each job's expected output, loaded from the ``sql`` folders next to the jobs.

The statements are written for DuckDB, over views named after the input tables. They favour clarity over
performance, and the tests compare job output against them. In a statement, ``$name`` references another.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _texts() -> dict[str, str]:
    sql_dirs = [
        files(f"milkshed.{package}") / "sql" for package in ("jobs", "streaming")
    ]
    sql_files = [
        file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def names() -> set[str]:
    return set(_texts())


def load_statement(name: str) -> str:
    """Return the named statement with all references expanded."""
    return expand_statements(_texts()[name])


def expand_statements(sql: str) -> str:
    """Replace each ``$name`` in ``sql`` with the named statement as a parenthesized subquery."""
    return re.sub(r"\$(\w+)", lambda match: f"(\n{load_statement(match[1])})", sql)
