"""Tests that each plan matches its reference SQL on sample, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderflow.plans import sql
from orderflow.plans.catalog import PLANS
from tests.support import assert_same_table, run_sql, write_archive

PLANS_WITHOUT_SQL = sorted(set(PLANS) - set(sql.names()))


@pytest.fixture(scope="module")
def archives(data_root, awkward_dir, tmp_path_factory):
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, strained_spark, archives):
    """Yield a future per selected case. Plans spend most time waiting, so four run concurrently."""

    def run_plan(name, archive):
        session = strained_spark if archive == "awkward" else spark
        return PLANS[name](session, archives[archive]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["archive"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("archive", ["sample", "awkward", "empty"])
def test_plan_matches_reference_sql(results, archives, name, archive):
    expected = run_sql(sql.statement(name), archives[archive])
    assert_same_table(results[name, archive].result(), expected)
    assert archive != "awkward" or expected.num_rows > 0


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
@pytest.mark.parametrize("archive", ["awkward", "empty"])
def test_plan_without_reference_sql_handles_edge_case_and_empty_input(
    results, name, archive
):
    row_count = results[name, archive].result().num_rows
    always_returns_rows = name in ("hourly_volume_forecast", "run_log_capture")
    assert (row_count > 0) == (archive == "awkward" or always_returns_rows)
