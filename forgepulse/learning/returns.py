"""Logistic regression that predicts which repositories will be active again the next day."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import bitmask_agg
from forgepulse.functions.clock import DAY, HOUR, utc_date
from forgepulse.workspace import materialize

logger = logging.getLogger(__name__)


def predict_repo_return(observations: DataFrame, training_days: int = 3) -> DataFrame:
    """Score each repository seen before the latest day, with the actual outcome in ``came_back``.

    The model trains on the ``training_days`` days preceding the latest one, using point-in-time
    features as of the start of each day. To avoid leakage, rows from the latest day are used
    only to compute ``came_back``.
    """
    activity = materialize(_aggregate_daily_activity(observations))
    latest_days = (
        activity.select("day").distinct().orderBy(F.desc("day")).take(training_days + 1)
    )
    days = [row.day for row in latest_days]
    examples = materialize(_build_training_examples(activity, days))
    is_target = F.col("as_of") == max(days, default=0)
    train_df = examples.where(~is_target)
    target_df = examples.where(is_target)

    return_rate = train_df.select(F.avg("label")).first()[0]
    if return_rate in (None, 0, 1):
        logger.warning("the past days show only one outcome; scoring by active days")
        scored = target_df.withColumn(
            "score", F.col("active_days") / (F.col("active_days") + 1)
        )
    else:
        model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(train_df)
        scored = model.transform(target_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select("full_name", "active_days", "came_back", "score")


def _aggregate_daily_activity(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per repository and day, with metrics unaffected by duplicate rows."""
    epoch_seconds = F.unix_seconds("observed_at")
    day = F.unix_date(utc_date("observed_at")).cast("bigint").alias("day")
    return observations.groupBy("full_name", day).agg(
        F.bit_count(bitmask_agg(F.pmod(epoch_seconds, DAY) / HOUR)).alias("hours"),
        F.max(epoch_seconds).alias("last_seen"),
        F.greatest(F.max("stars"), F.lit(0)).alias("stars"),
    )


def _build_training_examples(activity: DataFrame, days: Sequence[int]) -> DataFrame:
    """Build point-in-time features and a label for each repository as of each of ``days``."""
    day, as_of = F.col("day"), F.col("as_of")

    def prior_value(col_name: str) -> Column:
        return F.when(day < as_of, F.col(col_name))

    active_days = F.count(prior_value("day"))
    age_days = as_of - F.min(day)
    features = F.array(
        F.log1p(active_days),
        active_days / F.greatest(age_days, F.lit(1)),
        F.log1p(F.sum(prior_value("hours"))),
        F.log1p(as_of - F.max(prior_value("last_seen")) / DAY),
        F.log1p(F.max(prior_value("stars"))),
    )
    return (
        activity.withColumn("as_of", F.explode(F.lit(list(days)).cast("array<bigint>")))
        .where(day <= as_of)
        .groupBy("full_name", "as_of")
        .agg(
            active_days.alias("active_days"),
            F.bool_or(day == as_of).alias("came_back"),
            features.alias("features"),
        )
        .where(F.col("active_days") > 0)
        .withColumns(
            {
                "features": array_to_vector("features"),
                "label": F.col("came_back").cast("double"),
            }
        )
    )
