"""Reference SQL for jobs with exact results, written in DuckDB's dialect against the raw tables.

The queries favor clarity over scalability, and the tests compare each job's output with its query. Each package
stores them in its ``sql`` folder, one file per job.
"""

from importlib.resources import files


def load_job_sql(package: str, job: str) -> str:
    """Load a job's reference SQL, e.g. ``load_job_sql("plans", "star_revenue")``."""
    return with_shared_ctes(_text(package, job))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``rental_orders`` and ``rentals``, to a query."""
    return f"{_text('plans', 'organized_tables')}SELECT * FROM (\n{query}\n)"


def _text(package: str, name: str) -> str:
    return (
        files(f"fleetlake.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
