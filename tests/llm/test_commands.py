"""Tests for the corpus jobs' command-line interface."""

import runpy
import sys


def test_cli_forwards_options_and_saves_result(
    spark, sample_dir, sample_documents, tmp_path, monkeypatch
):
    shards_dir = tmp_path / "shards"
    result_dir = tmp_path / "saved"
    options = [
        "--output-dir",
        str(shards_dir),
        "--max-bytes",
        "400000",
        "--save",
        str(result_dir),
    ]
    monkeypatch.setattr(
        sys, "argv", ["forgepulse.llm", "document_shards", sample_dir, *options]
    )
    runpy.run_module("forgepulse.llm", run_name="__main__")
    assignments = spark.read.parquet(str(result_dir)).collect()
    assert len(assignments) == sample_documents.count()
    assert max(row.shard_bytes for row in assignments) <= 400_000
    assert len(list(shards_dir.glob("documents/shard_id=*"))) == len(
        {row.shard_id for row in assignments}
    )
