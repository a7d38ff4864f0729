"""Test that larger inputs increase the number of tasks rather than the size of each task."""

import pytest

from forgepulse import workspace
from forgepulse.plans import collector, serving, steps, streams, trends, upkeep
from forgepulse.sinks import files
from tests.building import make_df, make_observation, settings, write_table
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    get_reference_sql,
)
from tests.measuring import count_shuffled_rows, collect_task_metrics

N_ROWS = 6000
ROWS_PER_TASK = 300
# Unlike "Peak Execution Memory", this metric includes the file writer's implicit sort.
PEAK_MEMORY_METRIC = "Peak On Heap Execution Memory"


@pytest.fixture
def data_dir(tmp_path, monkeypatch) -> str:
    """Write enough observations for twenty tasks, with half on one hot key and some duplicates."""
    monkeypatch.setattr(workspace, "ROWS_HELD_PER_TASK", ROWS_PER_TASK)
    rows = [
        make_observation(
            n,
            n / 2,
            f"a/{n % 20}" if n % 2 else "a/bot",
            "Java",
            n % 7,
            n // 400,
            "a b!",
        )
        for n in range(N_ROWS - 600)
    ]
    return write_table(tmp_path, "observations", rows + rows[::9])


def assert_correct_without_buffering_scan(spark, tmp_path, data_dir, job) -> None:
    def run() -> None:
        assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)

    buffering_tasks = [
        task
        for task in collect_task_metrics(spark, tmp_path, run)
        if task["Peak Execution Memory"]
    ]
    assert (
        max(task["Input Metrics"]["Records Read"] for task in buffering_tasks)
        <= ROWS_PER_TASK
    )


def test_catalog_load_is_not_sorted_in_scan_tasks(spark, tmp_path, data_dir):
    assert_correct_without_buffering_scan(
        spark, tmp_path, data_dir, upkeep.upsert_repo_catalog
    )


def test_language_share_partition_count_scales_with_row_count(spark, data_dir):
    shares_df = trends.language_share_rollup(spark, data_dir)
    assert f", {N_ROWS // ROWS_PER_TASK}), REPARTITION_BY_NUM" in get_physical_plan(
        shares_df
    )
    assert_matches_sql(
        shares_df, get_reference_sql(trends.language_share_rollup), data_dir
    )


def test_session_finalization_pre_aggregates_before_shuffle(spark, tmp_path, data_dir):
    def run() -> None:
        sessions_df = streams.stream_sessions_with_lateness(spark, data_dir)
        assert_matches_sql(
            sessions_df, get_reference_sql(streams.stream_activity_sessions), data_dir
        )

    assert count_shuffled_rows(spark, tmp_path, run) < N_ROWS / 2


@pytest.mark.parametrize(
    "job",
    [
        steps.project_records,
        steps.encode_lines,
        serving.run_summary_report,
        collector.write_lines,
    ],
)
def test_large_input_is_not_sorted_in_scan_tasks(spark, tmp_path, data_dir, job):
    assert_correct_without_buffering_scan(spark, tmp_path, data_dir, job)


def test_write_tasks_do_not_buffer_lines(spark, tmp_path, data_dir):
    def run() -> None:
        written_df = collector.write_lines(spark, data_dir)
        assert_matches_sql(
            written_df, get_reference_sql(collector.write_lines), data_dir
        )

    tasks = collect_task_metrics(spark, tmp_path, run)
    write_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert {task[PEAK_MEMORY_METRIC] for task in write_tasks} == {0}


@pytest.mark.parametrize("file_format", ["text", "parquet"])
@pytest.mark.parametrize(("n_days", "sorts"), [(7, False), (50, True)])
def test_write_task_sorts_only_with_many_output_partitions(
    spark, tmp_path, file_format, n_days, sorts
):
    rows = [(f"day{n % n_days}", f"line {n}") for n in range(200)]
    output_dir = tmp_path / "days"
    lines_df = make_df(spark, "day string, value string", rows)

    def run() -> None:
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            files.replace_partitions(lines_df, str(output_dir), "day", file_format)

    tasks = collect_task_metrics(spark, tmp_path, run)
    assert any(task[PEAK_MEMORY_METRIC] for task in tasks) == sorts
    assert len(list(output_dir.glob("day=*/part-*"))) == n_days
    assert_rows(
        spark.read.load(str(output_dir), file_format).select("day", "value"), rows
    )


@pytest.mark.parametrize("job", [steps.encode_lines, serving.run_summary_report])
def test_scan_does_not_buffer_input_sized_for_hundreds_of_tasks(
    spark, tmp_path, data_dir, monkeypatch, job
):
    monkeypatch.setattr(workspace, "ROWS_HELD_PER_TASK", N_ROWS // 500)
    assert_correct_without_buffering_scan(spark, tmp_path, data_dir, job)


@pytest.mark.parametrize(
    ("worth", "tasks"), [(79, 79), (201, 200), (1600, 200), (1601, 1601)]
)
def test_task_count_is_capped_for_unbuffered_shuffle_up_to_size_limit(
    spark, worth, tasks
):
    assert (
        workspace.unbuffered_task_count(spark, worth * workspace.ROWS_HELD_PER_TASK)
        == tasks
    )


@pytest.mark.parametrize("n_different", [N_ROWS, 1], ids=["different", "copies"])
def test_hot_key_burst_is_not_sorted_in_single_task(
    spark, tmp_path, monkeypatch, n_different
):
    monkeypatch.setattr(workspace, "ROWS_HELD_PER_TASK", ROWS_PER_TASK)
    description = "word " * 2000
    burst_rows = [
        make_observation(n, 1, "a/bot", "Java", n, -n, description)
        for n in range(n_different)
    ]
    other_rows = [
        make_observation(
            N_ROWS + n, n, f"a/{n % 20}" if n % 2 else "a/bot", "Java", n % 7, n, "a b!"
        )
        for n in range(600)
    ]
    data_dir = write_table(
        tmp_path, "observations", burst_rows * (N_ROWS // n_different) + other_rows
    )

    def run() -> None:
        report_df = serving.run_summary_report(spark, data_dir)
        assert_matches_sql(
            report_df, get_reference_sql(serving.run_summary_report), data_dir
        )

    peak_memory = max(
        task[PEAK_MEMORY_METRIC] for task in collect_task_metrics(spark, tmp_path, run)
    )
    assert peak_memory < N_ROWS * len(description) / 2


def test_dedup_keeps_first_observation_in_burst_with_nulls_and_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "ROWS_HELD_PER_TASK", ROWS_PER_TASK)
    names, languages = ["a/bot", None], [None, "Java", "C#"]
    burst_rows = [
        make_observation(
            n, n % 59, names[n % 2], languages[n % 3], n, n % 5 or None, "a" * (n % 4)
        )
        for n in range(N_ROWS)
    ]
    other_rows = [
        make_observation(N_ROWS + n, n, f"a/{n % 20}" if n % 2 else "a/bot")
        for n in range(200)
    ]
    data_dir = write_table(
        tmp_path, "observations", burst_rows + burst_rows[::2] + other_rows
    )
    deduplicated_df = steps.dedup_in_epoch(spark, data_dir)
    assert_matches_sql(
        deduplicated_df, get_reference_sql(steps.dedup_in_epoch), data_dir
    )
