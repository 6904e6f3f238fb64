"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from gablemart.catalog import JOBS
from gablemart.statements import has_statement, build_statement
from tests.comparing import assert_tables_equal, run_sql
from tests.planning import large_input_paths, get_physical_plan

# Jobs that write and return a result whose SQL statement is defined under another name.
STATEMENT_ALIASES = {
    "value_index_snapshot": "value_index_zip_year",
    "stored_tract_routes": "tract_routes",
}

JOBS_WITH_SQL = [
    name for name in JOBS if has_statement(STATEMENT_ALIASES.get(name, name))
]


class JobRuns:
    """Run the selected tests' jobs, capturing their results and the physical plans of all writes.

    Jobs run concurrently because stage scheduling dominates their runtime on small data.
    """

    def __init__(self, spark, data_dir: str, request):
        self.spark = spark
        self.data_dir = data_dir
        self.plans = []
        tests = [
            item
            for item in request.session.items
            if request.fixturename in item.fixturenames
        ]
        job_names = [
            test.callspec.params["name"] for test in tests if hasattr(test, "callspec")
        ]
        original_write = DataFrameWriter.parquet

        def capture_plan_and_write(writer, *args, **kwargs):
            self.plans.append(get_physical_plan(writer._df))
            original_write(writer, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
            patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
            self.results: dict[str, Future] = {
                n: pool.submit(self._run, n) for n in job_names or JOBS
            }

    def _run(self, name: str):
        result_df = JOBS[name](self.spark, self.data_dir)
        self.plans.append(get_physical_plan(result_df))
        return result_df.toArrow()

    def assert_as_stated(self, name: str) -> None:
        expected = run_sql(
            build_statement(STATEMENT_ALIASES.get(name, name)), self.data_dir
        )
        assert_tables_equal(self.results[name].result(), expected)


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir, request) -> JobRuns:
    return JobRuns(spark, sample_dir, request)


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_dir, request) -> JobRuns:
    with large_input_paths(spark):
        return JobRuns(spark, awkward_dir, request)


@pytest.fixture(scope="module")
def on_empty(spark, empty_dir, request) -> JobRuns:
    return JobRuns(spark, empty_dir, request)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(on_sample, name):
    on_sample.assert_as_stated(name)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_edge_case_rows(on_awkward, name):
    result = on_awkward.results[name].result()
    if name in JOBS_WITH_SQL:
        assert result.num_rows > 0
        on_awkward.assert_as_stated(name)


def test_plans_avoid_cross_joins_python_udfs_and_single_partition_sorts(on_awkward):
    forbidden_pattern = re.compile(
        r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
        r"|Sort \[.*\n.*Exchange SinglePartition"
    )
    assert [plan for plan in on_awkward.plans if forbidden_pattern.search(plan)] == []


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(on_empty, name):
    if name in JOBS_WITH_SQL:
        on_empty.assert_as_stated(name)
    else:
        assert on_empty.results[name].result().num_rows == (
            7 if name == "readable_sources" else 0
        )
