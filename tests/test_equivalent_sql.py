"""Tests that every job with an exact result matches its equivalent SQL query."""

from __future__ import annotations

from importlib import resources

import pytest

from tallylight.plans import get_equivalent_sql
from tallylight.plans.catalog import JOBS
from tests.support.ahead import submit_selected_cases
from tests.support.compare import FORCE_SKEW_CONF, assert_matches_sql, settings

JOBS_WITH_SQL = sorted(
    path.name.removesuffix(".sql")
    for path in (resources.files("tallylight.plans") / "sql").iterdir()
)
JOBS_WITH_OTHER_INPUT = [
    "import_insert_dump",
    "import_site_dump",
    "migrate_source_dump",
    "diff_snapshots",
]
JOBS_WITHOUT_SQL = sorted(set(JOBS) - {*JOBS_WITH_SQL, *JOBS_WITH_OTHER_INPUT})


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(job: str) -> None:
        assert_matches_sql(
            JOBS[job](spark, data_dir), data_dir, get_equivalent_sql(job)
        )

    with settings(spark, FORCE_SKEW_CONF if request.param == "messy_dir" else {}):
        return submit_selected_cases(request, compare_with_sql)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(comparisons, job):
    comparisons[job].result()


@pytest.fixture(scope="module")
def results_of_nothing(request, spark, empty_dir):
    return submit_selected_cases(
        request, lambda job: JOBS[job](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_input(results_of_nothing, job):
    assert results_of_nothing[job].result() == []
