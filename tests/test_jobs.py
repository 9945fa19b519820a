"""Run jobs on the edge-case town dataset, capturing schemas and plans and checking results where a reference exists."""

from contextvars import ContextVar
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from junctura.cli import discover_jobs
from tests.brute_force.expected import ExpectedResults
from tests.compare import assert_same_rows, collect_rows
from tests.odd_town import write_tables

JOBS = discover_jobs()
JOBS_WITH_REFERENCE = sorted(name for name in JOBS if hasattr(ExpectedResults, name))
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("job_columns.txt").read_text().splitlines()
)
SORT_KEYS = {
    "roundabout_way_sets": ["line_id", "way_id"],
    "sorted_pairs": ["street_1", "street_2", "xstr_id"],
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def outcomes(request, spark, town, pool):
    """Yield a future per job with its rows, dtypes, and the physical plans of its result and intermediate writes."""
    plans = ContextVar("plans")
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        # Streaming micro-batches are written from a Spark-managed thread, so their plans are attributed to every job.
        plans.get(streaming_plans).append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_job(name):
        plans.set([])
        df = JOBS[name](spark, town)
        return (
            df.toArrow(),
            df.dtypes,
            [get_physical_plan(df), *plans.get(), *streaming_plans],
        )

    streaming_plans = []
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield {
            name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE)
def test_job_matches_brute_force(job, outcomes, expected):
    table, _, _ = outcomes[job].result()
    assert table.num_rows, "the town should give every job something to report"
    assert_same_rows(table, getattr(expected, job)())


@pytest.mark.parametrize("job", SORT_KEYS)
def test_job_output_is_ordered_by_sort_keys(job, outcomes):
    keys = collect_rows(outcomes[job].result()[0].select(SORT_KEYS[job]))
    assert len(keys) > 1 and keys == sorted(
        keys, key=lambda key: [(value is not None, value) for value in key]
    )
