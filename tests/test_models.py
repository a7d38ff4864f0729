"""Tests that models beat baselines on held-out data, avoid leakage and handle small inputs."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.functions.clock import DAY
from forgepulse.learning import forecasts, language_guess, returns, segments, topics
from forgepulse.plans import analysis, models, models_sql
from forgepulse.sources.tables import read_table
from tests.building import at, make_df, make_observation
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "learned", "statement"),
    [
        (models.repo_activity_clusters, "cluster_id", models_sql.REPO_ACTIVITY),
        (
            models.predict_missing_language,
            "predicted_language",
            models_sql.LANGUAGE_SPLITS,
        ),
        (models.forecast_batch_counts, "forecast", models_sql.NEWEST_BATCHES),
        (models.predict_repo_return, "score", models_sql.REPO_RETURNS),
    ],
    ids=["clusters", "language", "forecast", "return"],
)
def test_non_prediction_columns_match_reference_sql(
    spark, request, data, job, learned, statement
):
    data_dir = request.getfixturevalue(data)
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df.drop(learned), statement, data_dir)
    assert result_df.where(F.col(learned).isNull()).isEmpty()


def test_clusters_are_compact_and_points_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    repos = models.repo_activity_clusters(spark, sample_dir).toPandas()
    points = np.log1p(repos[list(segments.FEATURE_COLUMNS)].to_numpy())
    labels = repos.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("points", [1, 3, 5])
def test_few_distinct_points_each_form_a_cluster(spark, points):
    stars = [0] * 3000 + list(range(points))
    rows = [
        make_observation(n, 0, f"a/{n}", stars=value) for n, value in enumerate(stars)
    ]
    clusters_df = segments.repo_activity_clusters(make_df(spark, "observations", rows))
    assert_rows(
        clusters_df.select("max_stars", "cluster_id").distinct(),
        enumerate(range(points)),
    )


def test_language_predictions_beat_majority_class_baseline(spark, sample_dir):
    repos = models.predict_missing_language(spark, sample_dir).toPandas()
    test_set = repos[repos.split == "test"]
    majority_class = repos[repos.split == "train"].language.mode()[0]
    assert len(test_set) >= 300
    accuracy = (test_set.predicted_language == test_set.language).mean()
    assert accuracy >= (test_set.language == majority_class).mean() + 0.15


@pytest.mark.parametrize("taught", [["Python"], ["Python", "C#"]])
def test_held_out_labels_do_not_leak_into_training(spark, taught):
    rows = [
        make_observation(n, 0, f"a/{n}", language, description=language)
        for n, language in enumerate(taught)
    ]
    rows += [
        make_observation(n, 0, f"a/{n}", "Java", description="python")
        for n in range(100, 120)
    ]
    predictions_df = language_guess.predict_missing_language(
        make_df(spark, "observations", rows)
    )
    held_out_df = predictions_df.where(F.col("split") == "test").select(
        "predicted_language"
    )
    assert_rows(held_out_df, [("Python",)] * 20)


def test_forecasts_beat_previous_count_baseline(spark, data_root):
    predictions = models.forecast_batch_counts(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    assert (
        len(predictions) >= 500
        and np.isfinite(predictions.forecast).all()
        and predictions.forecast.min() >= 0
    )
    mse = (
        predictions[["forecast", "previous_count"]]
        .sub(predictions.repo_count, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.forecast < mse.previous_count


def test_target_batch_does_not_leak_into_forecast(spark, sample_dir):
    counts_df = analysis.batch_counts(spark, sample_dir)
    is_latest = F.col("batch_time") == counts_df.select(F.max("batch_time")).scalar()
    perturbed_counts_df = counts_df.withColumn(
        "repo_count", F.col("repo_count") + 999 * is_latest.cast("int")
    )
    original_df, perturbed_df = map(
        forecasts.forecast_batch_counts, (counts_df, perturbed_counts_df)
    )
    assert_rows(
        perturbed_df.drop("repo_count"),
        collect_sorted_rows(original_df.drop("repo_count")),
    )


def test_repo_return_scores_meet_minimum_auc(spark, sample_dir):
    repos = models.predict_repo_return(spark, sample_dir).toPandas()
    positives = repos.score[repos.came_back].to_numpy()
    negatives = repos.score[~repos.came_back].to_numpy()
    assert (
        min(len(positives), len(negatives)) >= 100 and repos.score.between(0, 1).all()
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.62


def test_target_day_does_not_leak_into_scores(spark, sample_dir):
    observations_df = read_table(spark, sample_dir, "observations")
    day = F.floor(F.unix_seconds("observed_at") / DAY)
    target_day = observations_df.select(F.max(day)).first()[0]
    masked_name = F.when(day == target_day, "a/stranger").otherwise(F.col("full_name"))
    original_scores, masked_scores = (
        dict(returns.predict_repo_return(df).select("full_name", "score").collect())
        for df in (
            observations_df,
            observations_df.withColumn("full_name", masked_name),
        )
    )
    assert original_scores == pytest.approx(masked_scores, abs=1e-6)


def test_topics_separate_two_vocabularies(spark):
    vocabularies = {
        "C#": [
            "game",
            "sprite",
            "level",
            "puzzle",
            "arcade",
            "player",
            "shader",
            "quest",
        ],
        "Python": [
            "model",
            "tensor",
            "neural",
            "vision",
            "layer",
            "dataset",
            "loss",
            "epoch",
        ],
    }
    rows = [
        (
            language,
            "the " + " ".join(w for bit, w in enumerate(words) if mask >> bit & 1),
        )
        for language, words in vocabularies.items()
        for mask in range(256)
    ]
    repos_df = make_df(
        spark, "language string, description string", [*rows, ("Go", None)]
    )
    result = topics.description_topics(repos_df, k=2).toPandas()
    assert result.groupby("language").topic_share.sum().tolist() == pytest.approx(
        [1, 1, 1]
    )
    assert result.groupby("language").repo_count.sum().tolist() == [256, 1, 256]
    assert result[result.topic_id.isna()].repo_count.tolist() == [1, 1, 1]
    for language, words in vocabularies.items():
        top_topic = (
            result[result.language == language].nlargest(1, "topic_share").iloc[0]
        )
        assert top_topic.topic_share > 0.8 and set(
            top_topic.main_words.split()[:8]
        ) == set(words)


def test_topics_are_assigned_to_repos_with_only_rare_words(spark):
    words = ["".join(letters) for letters in product("bcdfghjklmnpqrst", repeat=4)]
    rows = [
        ("Go", " ".join(words[start : start + 64]))
        for start in range(0, len(words), 64)
    ]
    repos_df = make_df(spark, "language string, description string", rows)
    result = topics.description_topics(repos_df, k=2, iterations=2).toPandas()
    assert len(words) > 50_000 and result.repo_count.sum() == len(rows)
    assert result.topic_id.notna().all()


def test_forecast_beats_baseline_with_few_batches(spark):
    rows = [(at(60 * n), "Java", count) for n, count in enumerate([9, 1] * 5)]
    counts_df = make_df(
        spark, "batch_time timestamp, language string, repo_count bigint", rows
    )
    predictions = forecasts.forecast_batch_counts(counts_df).toPandas()
    mse = (
        predictions[["forecast", "previous_count"]]
        .sub(predictions.repo_count, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.forecast < mse.previous_count


def test_empty_input_returns_no_topics(spark, empty_dir):
    assert_rows(models.description_topics(spark, empty_dir), [])
