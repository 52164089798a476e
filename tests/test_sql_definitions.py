"""Check that every job with reference SQL returns exactly the same result as that SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from morbiscope.plans.catalog import JOBS
from tests.support import assert_same_rows, run_sql, session_settings

# Maps each data directory fixture to the session settings used to run jobs on it.
SCENARIOS = {
    "sample_data": {},
    "awkward_data": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    },
    "other_awkward_data": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
    },
    "empty_data": {},
}


def get_reference_sql(job_name):
    sql_module = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), job_name.upper(), None
    )


JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request):
    return request.param


@pytest.fixture(scope="module")
def data(request, scenario):
    return request.getfixturevalue(scenario)


@pytest.fixture(scope="module")
def results(request, spark, scenario, data):
    """Map each selected job to a future of (columns, rows). Jobs run concurrently, as small ones leave cores idle."""

    def run_job(job_name):
        result = JOBS[job_name](spark, data)
        return result.columns, result.collect()

    test_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with session_settings(spark, SCENARIOS[scenario]), ThreadPoolExecutor(4) as pool:
        yield {
            case["name"]: pool.submit(run_job, case["name"])
            for case in test_cases
            if case["scenario"] == scenario
        }


def test_only_approximate_sampling_and_ml_jobs_lack_reference_sql():
    jobs_without_sql = set(JOBS) - set(JOBS_WITH_REFERENCE_SQL)
    assert all(
        name.startswith(("approx_", "learned_")) or name.endswith("_sample")
        for name in jobs_without_sql
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(scenario, data, results, name):
    columns, rows = results[name].result()
    expected = run_sql(data, get_reference_sql(name))
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert rows or scenario == "empty_data"
    assert " ".join(JOBS[name].__doc__.split()).endswith(f": {', '.join(columns)}.")
