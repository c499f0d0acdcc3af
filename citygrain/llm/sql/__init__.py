"""DuckDB reference queries, named after jobs, that define expected output independently of Spark."""

from importlib.resources import files


def statement(job: str) -> str:
    return (files(__name__) / f"{job}.sql").read_text(encoding="utf-8")
