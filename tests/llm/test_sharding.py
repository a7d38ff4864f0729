"""Tests for extendible hashing (checked against a recursive reference) and shard output."""

import pytest
from pyspark.sql import functions as F
from forgepulse.llm.sharding import (
    assign_shards,
    build_shard_directory,
    document_size_bytes,
    write_shards,
)
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def split_recursively(
    rows: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes or len({hash_bits for hash_bits, _ in rows}) == 1:
        return [(prefix, len(rows), total_bytes)]
    child_buckets = {
        prefix + bit: [row for row in rows if row[0].startswith(prefix + bit)]
        for bit in "01"
    }
    return [
        leaf
        for child_prefix, bucket in child_buckets.items()
        for leaf in split_recursively(bucket, max_bytes, child_prefix)
    ]


@pytest.mark.parametrize("limit", [3000, 200_000])
def test_only_oversized_buckets_split(sample_documents, limit):
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0").alias("bits")
    expected = split_recursively(
        sample_documents.select(hash_bits, document_size_bytes()).collect(), limit
    )
    directory_df = build_shard_directory(sample_documents, limit)
    assert_rows(directory_df.select("prefix", "n_docs", "n_bytes"), expected)
    assert directory_df.where("oversized AND n_docs > 1").isEmpty()
    assigned_df = assign_shards(sample_documents, directory_df).join(
        directory_df, "shard_id"
    )
    assert (
        assigned_df.where(hash_bits.startswith(F.col("prefix"))).count()
        == sample_documents.count()
    )


def test_corpus_growth_only_moves_documents_to_child_shards(sample_documents):
    old_directory_df = build_shard_directory(
        sample_documents.where("doc_id < 700"), 120_000
    )
    before_df = assign_shards(sample_documents, old_directory_df).withColumnRenamed(
        "shard_id", "before"
    )
    after_rows = assign_shards(
        before_df, build_shard_directory(sample_documents, 120_000)
    ).collect()
    assert all(bin(row.shard_id).startswith(bin(row.before)) for row in after_rows)
    assert 0 < sum(row.shard_id != row.before for row in after_rows) < len(after_rows)


def test_write_shards_handles_edge_case_documents(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *["r" * 600] * 2, "no id", None]
    docs_df = documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, None]
    )
    docs_df = with_conflicting_columns(docs_df).withColumn("shard_id", F.lit("stale"))
    directory_df = write_shards(docs_df, str(tmp_path), max_bytes=1000)
    written_df = spark.read.parquet(str(tmp_path / "documents"))
    assert collect_sorted_rows(written_df.drop("shard_id")) == collect_sorted_rows(
        docs_df.drop("shard_id")
    )
    oversized_df = written_df.join(directory_df.where("oversized"), "shard_id").select(
        "doc_id"
    )
    assert_rows(oversized_df, [(7,), (8,), (50,), (50,)])


def test_bucket_at_capacity_and_empty_table_are_not_split(spark):
    assert_rows(
        build_shard_directory(documents(spark, ["ab", "é"]), 20),
        [(1, "", 0, 2, 20, False)],
    )
    directory_df = build_shard_directory(documents(spark, []))
    assert_rows(directory_df, [(1, "", 0, 0, 0, False)])
    assert assign_shards(documents(spark, []), directory_df).isEmpty()
