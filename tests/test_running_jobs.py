"""Tests for the CLI and the shared working directory."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from forgepulse import cli, workspace
from tests.building import lines, make_observation, write_table
from tests.comparing import assert_rows


def test_cli_runs_job_with_options_and_saves_result(spark, tmp_path):
    rows = [make_observation(1, 0, "a/one", "Go", description="b a b")]
    data_dir = write_table(tmp_path, "observations", rows)
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "top_words",
            data_dir,
            "--languages",
            "Go",
            "Ada",
            "--k",
            "1",
            "--save",
            result_path,
        ]
    )
    assert_rows(spark.read.parquet(result_path), [("Go", 1, "b", 2)])


@pytest.mark.usefixtures("spark")
def test_streaming_job_accepts_input_output_and_state_dirs(tmp_path, capsys):
    data_dir = write_table(tmp_path, "wire_lines", lines((0, "Java,1,web")))
    output_dir = tmp_path / "output"
    state_dir = tmp_path / "state"
    cli.main(
        [
            "analyse_line_stream",
            data_dir,
            f"--output-dir={output_dir}",
            f"--state-dir={state_dir}",
        ]
    )
    assert "java_words" in capsys.readouterr().out
    assert (output_dir / "results").is_dir() and (state_dir / "offsets").is_dir()


def test_options_are_parsed_by_type():
    parse_args = cli.build_parser().parse_args
    assert parse_args(["backfill_records", "in", "--days", "2024-02-29"]).days == [
        date(2024, 2, 29)
    ]
    assert (
        parse_args(["stream_closed_counts", "in", "--feed-has-ended"]).feed_has_ended
        is True
    )


def test_every_job_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert set(re.findall(r"^\| `(\w+)`", documentation, re.MULTILINE)) == set(
        cli.discover_jobs()
    )


def _mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a mock SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, folders=[])
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_scratch_dir(session, "lines").startswith(
        "hdfs:///shared/forgepulse/lines-"
    )
    assert session.sparkContext.folders == ["hdfs:///shared/"]


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(_mock_cluster_session({}))
