"""End-to-end tests for the corpus pipeline, using documents that exercise all five stages."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forgepulse.workspace import store
from tests.building import make_df
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text(77, 25)
FOREIGN_TEXT = "Это совсем другой язык"
# The password below is a dummy test value.
TEXTS = [
    *(generate_text(n) for n in range(8)),
    generate_text(8, 20_000),
    None,
    "",
    FOREIGN_TEXT,
    f"{generate_text(0)} again",
    f"{generate_text(13)} {BENCHMARK_ITEM}",
    f"{generate_text(14)} password=hunter22",
    generate_text(1),
]
DOC_IDS = [*range(len(TEXTS) - 1), 1]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = make_df(spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, data_dir, plain_ids):
    docs_df = with_conflicting_columns(documents(spark, TEXTS, DOC_IDS))
    docs_df = docs_df.withColumn(
        "lang", F.when(F.col("text") != FOREIGN_TEXT, F.col("lang"))
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[0] == [0, 1, *range(1, 9), 12, 13, 14]
    assert ids_by_stage[1] == [*range(9), 13, 14]
    assert ids_by_stage[2] == ids_by_stage[3] == [*range(9), 14]

    expected_texts = {
        **dict(enumerate(TEXTS[:9])),
        14: f"{generate_text(14)} password=[REDACTED]",
    }
    assert all(
        (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
        for row in docs_df.collect()
    )
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        i: len(plain_ids(text)) + 1 for i, text in expected_texts.items()
    }


def test_empty_input_returns_empty_output(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_in_every_column(spark, data_dir, name, stage):
    rows = [(None,) * 5, (1, None, None, None, None), (None, "word", None, None, None)]
    docs_df = spark.createDataFrame(rows, documents(spark, []).schema)
    assert len(stage(spark, docs_df, data_dir).collect()) == (
        1 if name == "language_id" else 3
    )
