"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
but the last preserve their input columns, including any extra ones, and empty input produces
empty output. ``run`` persists each stage's output to the shared directory before the next stage
reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import (
    decontamination,
    jaccard_join,
    language_id,
    packing,
    secret_scan,
)
from forgepulse.llm.tables import is_held_out, read_corpus_table
from forgepulse.llm.tokens import Tokenizer
from forgepulse.workspace import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    If there is no usable training data, keep every document that contains a letter.
    """
    model = language_id.fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(language_id.LETTER_PATTERN))
    return language_id.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group, and all texts without words."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, preserving all rows and null texts."""
    redacted = docs.withColumn(
        "text", secret_scan.redact(secret_scan.fit_secret_model(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into training sequences. A null text becomes one EOS token."""
    return packing.pack_documents(docs, Tokenizer.from_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
