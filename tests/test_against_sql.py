"""Check that every job with a reference SQL query returns the same columns, types and rows."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledgerloom.jobs import all_jobs
from ledgerloom.portable_sql import list_sql_jobs, portable_sql
from tests.support import (
    HEADER,
    diff_tables,
    packed,
    make_record,
    run_sql,
    sample_dir,
    write_tables,
)

JOBS = all_jobs()


def _run_selected_jobs(
    spark, request, test_name: str, data_dir: str
) -> dict[str, Future]:
    """Run the jobs for a test's selected cases concurrently, since one job leaves cores idle."""
    cases = [item for item in request.session.items if item.originalname == test_name]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in (case.callspec.params["name"] for case in cases)
        }


@pytest.fixture(scope="module")
def awkward_results(spark, request, awkward_dir):
    return _run_selected_jobs(spark, request, "test_on_awkward_tables", awkward_dir)


@pytest.fixture(scope="module")
def sample_results(spark, request):
    return _run_selected_jobs(
        spark, request, "test_on_sample_tables", sample_dir("sf0.001")
    )


@pytest.mark.parametrize("name", list_sql_jobs())
def test_on_awkward_tables(awkward_results, awkward_dir, name):
    expected = run_sql(portable_sql(name), awkward_dir)
    assert expected.num_rows > 0
    assert diff_tables(awkward_results[name].result(), expected) == ""


@pytest.mark.parametrize("name", list_sql_jobs())
def test_on_sample_tables(sample_results, name):
    expected = run_sql(portable_sql(name), sample_dir("sf0.001"))
    assert diff_tables(sample_results[name].result(), expected) == ""


def test_strict_load_stores_valid_archive(spark, tmp_path):
    files = {
        "재무상태표/2024_a.txt": [HEADER, make_record(), make_record()],
        "재무상태표/b.txt": [HEADER],
    }
    data_dir = write_tables(tmp_path, archive_lines=packed(files))
    actual = JOBS["validate_before_load"](spark, data_dir).toArrow()
    assert sorted(actual["items_stored"].to_pylist()) == [0, 2]
    assert (
        diff_tables(actual, run_sql(portable_sql("validate_before_load"), data_dir))
        == ""
    )
