"""Reference SQL for the jobs, run by DuckDB against the same tables.

A job's query is stored in ``sql/<job>.sql`` in its package. The queries favour readability over
performance and share no code with the jobs, so tests use them to verify job output. They build on
the shared CTEs in ``plans/sql``, and can include one of those files with a placeholder such as
``$log_terms`` to reapply its CTEs to different input rows.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

_SHARED_SQL_FILES = ("log_terms", "change_terms", "record_terms")


def has_reference_sql(job: Callable) -> bool:
    """Return whether ``job`` has a reference query; estimates and fitted models do not."""
    return _get_job_sql_file(job).is_file()


def get_reference_sql(job: Callable) -> str:
    """Return the query that reproduces the output of ``job`` with its default arguments."""
    return with_shared_ctes(_get_job_sql_file(job).read_text("utf-8"))


def with_shared_ctes(query: str) -> str:
    """Expand the placeholders in ``query`` and wrap it in the shared CTE definitions."""
    ctes = {
        name: _get_sql_file("armlog.plans", name).read_text("utf-8")
        for name in _SHARED_SQL_FILES
    }
    query = Template(query).safe_substitute(ctes)
    for cte_sql in ctes.values():
        query = f"{cte_sql}SELECT * FROM (\n{query})\n"
    return query


def _get_job_sql_file(job: Callable) -> Traversable:
    return _get_sql_file(job.__module__.rpartition(".")[0], job.__name__)


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"
