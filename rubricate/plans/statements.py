"""Reference implementations of the jobs in DuckDB SQL, used to test the Spark code.

The queries favour readability over performance. They read the input tables as views of the same
names, and may use the definitions in ``sql/shared_definitions.sql``.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(job_name: str) -> bool:
    """Return whether the job has a reference query; model fits, samples and sketches have none."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load a self-contained SELECT for the named job, or for the exact part of a result."""
    return with_shared_definitions(_read_sql(name))


def with_shared_definitions(query: str) -> str:
    """Prepend the shared definitions to a query to make it self-contained."""
    return f"{_read_sql('shared_definitions')}\nSELECT * FROM (\n{query})"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
