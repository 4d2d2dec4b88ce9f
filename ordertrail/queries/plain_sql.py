"""DuckDB SQL reference implementations for verifying the queries. Not designed to scale.

Each file contains one statement over the input tables. It may also read the results of other
files by declaring them as dependencies in a ``-- uses:`` line.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def statement(name: str, search_dirs: Sequence[Path] = (SQL_FOLDER,)) -> str:
    """Build a single SQL statement from ``NAME.sql``, with all its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_query(query_name: str) -> None:
        if query_name in sql_by_name:
            return
        paths = [directory / f"{query_name}.sql" for directory in search_dirs]
        sql = next(filter(Path.exists, paths), paths[0]).read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                load_query(dependency)
        sql_by_name[query_name] = sql

    load_query(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
