"""Test every job expressible in SQL against its reference query in DuckDB."""

import pkgutil
from importlib import import_module

import pytest

from clickloom import plans
from tests.compare import assert_matches_sql


def find_jobs_with_reference_sql() -> dict[str, tuple]:
    """Return ``(job, query)`` by name for each job in a module ``x`` with a query of the same name in ``x_sql``."""
    jobs_by_name = {}
    for sql_module_name in (
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name.endswith("_sql")
    ):
        job_module = import_module(
            f"{plans.__name__}.{sql_module_name.removesuffix('_sql')}"
        )
        for name, query in vars(
            import_module(f"{plans.__name__}.{sql_module_name}")
        ).items():
            if isinstance(query, str) and callable(
                job := getattr(job_module, name.lower(), None)
            ):
                jobs_by_name[job.__name__] = job, query
    return jobs_by_name


JOBS_WITH_REFERENCE_SQL = find_jobs_with_reference_sql()


def check(job_name: str, spark, data_dir: str) -> int:
    job, query = JOBS_WITH_REFERENCE_SQL[job_name]
    return assert_matches_sql(job(spark, data_dir), query, data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_sample_tables(spark, sample_dir, name):
    assert check(name, spark, sample_dir) > 0
