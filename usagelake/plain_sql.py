"""Load the reference SQL queries used to verify job results.

A job's query is in ``sql/<function name>.sql`` next to its module. It runs on DuckDB against the input
tables and is not tuned for scale; tests compare its result with the job's. A ``-- uses: a, b`` line includes
other queries as CTEs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Sequence
from pathlib import Path

_LIBRARY_FOLDERS = tuple(sorted(Path(__file__).parent.glob("*/sql")))


def get_job_sql(job: Callable) -> str | None:
    """Return the job's full reference query, or ``None`` if it has no SQL equivalent."""
    sql_dir = Path(inspect.getfile(job)).parent / "sql"
    if not (sql_dir / f"{job.__name__}.sql").exists():
        return None
    return get_sql_by_name(job.__name__, (sql_dir, *_LIBRARY_FOLDERS))


def get_sql_by_name(name: str, search_dirs: Sequence[Path] = _LIBRARY_FOLDERS) -> str:
    """Return the named query with all of its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        paths = [sql_dir / f"{cte_name}.sql" for sql_dir in search_dirs]
        sql = next(filter(Path.exists, paths), paths[0]).read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
