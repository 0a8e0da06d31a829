"""Check every job that has reference SQL against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from registrum.catalog import all_jobs, get_reference_sql
from tests.crosscheck import assert_matches_job_sql
from tests.scale import lower_size_thresholds

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, sample, awkward_dir, empty_dir):
    """Cross-check the selected jobs on one register and return a completed future for each.

    On inputs this small a job uses only about one core, so jobs run concurrently in separate
    sessions. The edge-case register uses lowered size thresholds and a non-UTC session time zone.
    """
    data_dirs = {
        "sample": sample("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    data_dir, settings = data_dirs[request.param], {}
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    selected_jobs = [
        case["job"] for case in cases if case["comparisons"] == request.param
    ]

    def cross_check_job(job):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        assert_matches_job_sql(job(session, data_dir), data_dir, job)

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:
        if request.param == "awkward":
            lower_size_thresholds(monkeypatch, settings.setdefault)
            settings["spark.sql.session.timeZone"] = "America/Sao_Paulo"
        return {job: pool.submit(cross_check_job, job) for job in selected_jobs}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
