"""Independent reference implementations of the jobs, as DuckDB SQL over the raw tables.

The queries favour clarity over performance: a point is tested against every edge of a zone, and a
median sorts its whole group. The tests compare each job with its reference query. In the queries,
``(x * 10)::BIGINT / 10`` rounds half to even, because that is how DuckDB's cast rounds.

``<job>.sql`` may begin with ``-- uses: a, b`` to declare dependencies on other queries, or on the
intermediate results in ``parts/``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(job: str) -> bool:
    """Return whether ``job`` has a reference SQL query."""
    return (_SQL_DIR / f"{job}.sql").is_file()


def statement(job: str) -> str:
    """Build a self-contained query for ``job``, with its dependencies included as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_query(name: str) -> None:
        if name not in sql_by_name:
            directory = _SQL_DIR if has_statement(name) else _SQL_DIR / "parts"
            sql = (directory / f"{name}.sql").read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    load_query(dependency)
            sql_by_name[name] = sql

    load_query(job)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {job}"
