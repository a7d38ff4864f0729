"""One-step-ahead forecasts of per-language record counts, using regression on recent batches."""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.config import TRACKED_LANGUAGES
from forgepulse.functions.aggregates import moving_median
from forgepulse.operators.records import filter_languages
from forgepulse.operators.series import batch_series_window, number_batches
from forgepulse.workspace import materialize

logger = logging.getLogger(__name__)

LOOKBACKS = (3, 10, 60)


def forecast_batch_counts(
    counts: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Return a ``forecast`` for the latest 20% of batches, training on the earlier ones.

    The model regresses the change in count on the differences between the previous count and
    moving medians over several lookback windows. Medians prevent a single spike from inflating
    later forecasts. Fitting requires at least two distinct label values; otherwise the forecast
    falls back to the previous count.
    """
    counts = materialize(counts)
    batches = number_batches(counts)
    is_test = F.col("batch_no") > batches.count() * 4 // 5
    features = _with_features(filter_languages(counts, languages))
    examples = materialize(features.join(batches, "batch_time"))
    train_df = examples.where(~is_test)
    test_df = examples.where(is_test)
    if not train_df.select(F.stddev("label")).first()[0]:
        logger.warning(
            "no regression is defined on these batches; repeating the previous count"
        )
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            regParam=0.01, fitIntercept=False, solver="normal"
        )
        predictions = regression.fit(train_df).transform(test_df)
    forecast = F.greatest(F.col("previous_count") + F.col("prediction"), F.lit(0.0))
    return predictions.select(
        "batch_time",
        "language",
        "repo_count",
        "previous_count",
        forecast.alias("forecast"),
    )


def _with_features(counts: DataFrame) -> DataFrame:
    """Add features from earlier batches only, and the change in count as the ``label``."""
    window = batch_series_window("language")
    previous = F.col("previous_count")
    deltas = [
        moving_median("repo_count", window.rowsBetween(-n, -1)) - previous
        for n in LOOKBACKS
    ]
    return (
        counts.withColumn("previous_count", F.lag("repo_count").over(window))
        .withColumns(
            {"pulls": F.array(*deltas), "label": F.col("repo_count") - previous}
        )
        .where(previous.isNotNull())
        .withColumn("features", array_to_vector("pulls"))
    )
