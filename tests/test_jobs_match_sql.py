"""Tests that every exact job matches its reference SQL on typical, edge-case and empty input."""

import re

import pytest

from forgepulse.cli import discover_jobs
from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

EXACT_JOBS = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture
def checkpointed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan before each checkpoint, since checkpointing truncates lineage."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan_and_checkpoint)
    return plans


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, checkpointed_plans, name, data):
    job = EXACT_JOBS[name]
    data_dir = request.getfixturevalue(data)
    result_df = job(spark, data_dir)
    assert not UNSCALABLE_OPERATOR_PATTERN.findall(
        "".join([*checkpointed_plans, get_physical_plan(result_df)])
    )
    assert_matches_sql(result_df, get_reference_sql(job), data_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_reference_sql_returns_multiple_rows_for_edge_case_input(awkward_dir, name):
    assert run_sql(get_reference_sql(EXACT_JOBS[name]), awkward_dir).num_rows > 1


def test_only_separately_tested_jobs_lack_reference_sql():
    assert set(discover_jobs()) - set(EXACT_JOBS) == {
        "approx_distinct_repos",
        "approx_star_quantiles",
        "approx_top_words",
        "description_topics",
        "forecast_batch_counts",
        "ingest_line_folder",
        "predict_missing_language",
        "predict_repo_return",
        "repo_activity_clusters",
        "stream_closed_counts",
    }
