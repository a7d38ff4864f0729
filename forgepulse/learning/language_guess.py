"""Naive Bayes classifier that predicts a repository's language from its description."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.config import TRACKED_LANGUAGES
from forgepulse.functions.text import has_letter, tokenize_description
from forgepulse.operators.repositories import observation_struct
from forgepulse.workspace import materialize

logger = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**18
SMOOTHING = 0.3


def build_labelled_dataset(
    observations: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return ``full_name, language, split, words`` for each eligible repository.

    A repository is eligible if its description contains a letter and its language is null or in
    ``languages``. Those without a language are ``unlabelled``. Of the rest, those whose name
    length is a multiple of five are held out as ``test``, which makes the split deterministic.
    """
    language = F.col("language")
    split = (
        F.when(language.isNull(), "unlabelled")
        .when(F.length("full_name") % 5 == 0, "test")
        .otherwise("train")
    )
    latest_language = F.max(
        F.when(language.isNotNull(), observation_struct("language"))
    )
    return (
        observations.groupBy("full_name")
        .agg(
            F.max(observation_struct("description"))
            .getField("description")
            .alias("description"),
            latest_language.getField("language").alias("language"),
        )
        .where(
            has_letter("description") & (language.isNull() | language.isin(*languages))
        )
        .withColumns({"split": split, "words": tokenize_description("description")})
        .drop("description")
    )


def predict_missing_language(
    observations: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Add ``predicted_language`` to each eligible repository, fitting on the train split only."""
    repos = materialize(build_labelled_dataset(observations, languages))
    train_df = repos.where(F.col("split") == "train")
    labels = sorted(
        row.language for row in train_df.select("language").distinct().collect()
    )
    if len(labels) < 2:
        logger.warning(
            "fewer than two languages to learn from; guessing the same for all"
        )
        return repos.drop("words").withColumn(
            "predicted_language", F.lit((labels or languages)[0])
        )

    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    examples = train_df.withColumn(
        "label", F.array_position(F.lit(labels), F.col("language")) - 1
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=SMOOTHING)]).fit(examples)
    prediction = F.get(F.lit(labels), F.col("prediction").cast("int")).alias(
        "predicted_language"
    )
    return model.transform(repos).select("full_name", "language", "split", prediction)
