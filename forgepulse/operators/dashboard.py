"""Reconstruct the current or point-in-time dashboard state from the log of posted results."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.config import (
    ACTIVITY,
    BATCH_SECONDS,
    CHART_POINTS,
    DEFAULT_TOP_K,
    STARS,
    TOTALS,
    TRACKED_LANGUAGES,
    ResultFormat,
    build_result_formats,
    display_label,
    word_results,
)
from forgepulse.functions.clock import DAY, HOUR, batch_end, seconds_between
from forgepulse.functions.text import map_lookup
from forgepulse.operators.ranking import first_per_key, top_k
from forgepulse.operators.scans import build_balanced_order, add_running_aggregates
from forgepulse.sources.posts import get_value_for_label, parse_valid_posts
from forgepulse.workspace import materialize

logger = logging.getLogger(__name__)

LOOKBACKS = (HOUR, DAY)


def get_current_posts(
    posts: DataFrame, results: Sequence[ResultFormat], points: int = CHART_POINTS
) -> DataFrame:
    """Return the latest valid post per result, or per minute for the activity result.

    Activity is limited to its last ``points`` minutes, and ``position`` numbers a result's posts
    from oldest to newest. The tail of the log normally contains them all, so older posts are
    parsed only as a fallback.
    """
    posted_at = F.col("posted_at")
    latest_epoch = posts.select(F.unix_seconds(F.max(posted_at))).first()[0] or 0
    for lookback in LOOKBACKS:
        recent = posts.where(
            posted_at >= F.timestamp_seconds(F.lit(latest_epoch - lookback))
        )
        current = materialize(_get_latest_posts(recent, results, points))
        if current.count() == len(results) - 1 + points:
            return current
    return materialize(_get_latest_posts(posts, results, points))


def _get_latest_posts(
    posts: DataFrame, results: Sequence[ResultFormat], points: int
) -> DataFrame:
    is_activity = F.col("result_name") == ACTIVITY.name
    newest_first = [F.desc("posted_at"), F.desc("post_id")]
    minute = F.when(is_activity, batch_end("posted_at", BATCH_SECONDS))
    valid = (
        parse_valid_posts(posts, results)
        .drop("payload", "counts")
        .withColumn("minute", minute)
    )
    latest = first_per_key(valid, ["result_name", "minute"], newest_first)
    ranked = top_k(latest, ["result_name"], newest_first, points, "age")
    oldest_first = Window.partitionBy("result_name").orderBy(F.desc("age"))
    return ranked.withColumn("position", F.row_number().over(oldest_first))


def find_first_missing_result(
    current: DataFrame, results: Sequence[ResultFormat]
) -> str | None:
    """Return the name of the first result with no post yet, or None if all are present."""
    present = {
        row.result_name for row in current.select("result_name").distinct().collect()
    }
    return next((result.name for result in results if result.name not in present), None)


def build_dashboard_panels(
    posts: DataFrame,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    points: int = CHART_POINTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build all panels as ``panel, language, position, label, value`` rows.

    A language without data has a total of 0, a gap in the activity chart and no star bar. Until
    all results have been posted, the output is empty and a warning names the first missing one.
    """
    results = build_result_formats(languages)
    current = get_current_posts(posts, results, points)
    panels = _build_metric_panels(current, languages).unionByName(
        _build_word_panels(current, languages, k)
    )
    panels = panels.withColumn("position", F.col("position").cast("bigint"))
    if missing_result := find_first_missing_result(current, results):
        logger.warning("the dashboard is waiting for the result %r", missing_result)
        return panels.limit(0)
    return panels


def _build_metric_panels(current: DataFrame, languages: Sequence[str]) -> DataFrame:
    name = F.col("result_name")
    value = get_value_for_label(F.col("language"))
    labels = {language: display_label(language) for language in languages}
    return (
        current.where(name.isin(TOTALS.name, ACTIVITY.name, STARS.name))
        .withColumn("language", F.explode(F.lit(list(languages))))
        .where((name != STARS.name) | value.isNotNull())
        .select(
            name.alias("panel"),
            map_lookup("language", labels).alias("language"),
            "position",
            F.get("time_labels", 0).alias("label"),
            F.coalesce(value, F.when(name == TOTALS.name, 0.0)).alias("value"),
        )
    )


def _build_word_panels(
    current: DataFrame, languages: Sequence[str], k: int
) -> DataFrame:
    labels = {
        r.name: display_label(language)
        for language, r in word_results(languages).items()
    }
    entries = F.posexplode(F.slice(F.arrays_zip("labels", "values"), 1, k)).alias(
        "index", "entry"
    )
    return (
        current.where(F.col("result_name").isin(list(labels)))
        .select("result_name", entries)
        .select(
            F.lit("words").alias("panel"),
            map_lookup("result_name", labels).alias("language"),
            (F.col("index") + 1).alias("position"),
            F.col("entry.labels").alias("label"),
            F.col("entry.values").alias("value"),
        )
    )


def get_dashboard_state_per_load(
    page_loads: DataFrame,
    posts: DataFrame,
    languages: Sequence[str] = TRACKED_LANGUAGES,
) -> DataFrame:
    """Return the totals and staleness at each page load, or the result that was still missing.

    This is an as-of join of page loads against six results at once. Loads and posts are unioned
    into one timeline and posts are forward-filled, which avoids joining loads to all older posts.
    """
    name = F.col("result_name")
    results = build_result_formats(languages)
    totals = {
        f"{display_label(language).lower()}_total": get_value_for_label(
            language, "counts"
        )
        for language in languages
    }
    zero_filled = [
        F.coalesce(count, F.lit(0)).alias(column) for column, count in totals.items()
    ]
    post_events = parse_valid_posts(posts, results).select(
        *_event_sort_columns("posted_at", "post_id", is_load=False),
        name,
        F.when(
            name == TOTALS.name, F.struct("posted_at", "post_id", *zero_filled)
        ).alias("shown"),
    )
    load_events = page_loads.select(
        *_event_sort_columns("loaded_at", "load_id", is_load=True)
    )
    events = materialize(post_events).unionByName(load_events, allowMissingColumns=True)
    post_times = {
        result.name: F.when(name == result.name, F.col("time")) for result in results
    }
    order = build_balanced_order(events, "time", "is_load", "id")
    states = add_running_aggregates(
        events, order, F.max, {**post_times, "shown": F.col("shown")}
    )

    waiting_for = F.coalesce(
        *(F.when(F.col(result).isNull(), result) for result in post_times)
    )
    is_ready = waiting_for.isNull()
    return states.where("is_load").select(
        F.col("id").alias("load_id"),
        waiting_for.alias("waiting_for"),
        *(F.when(is_ready, F.col("shown")[column]).alias(column) for column in totals),
        F.when(is_ready, seconds_between(F.least(*post_times), "time")).alias(
            "stale_seconds"
        ),
    )


def _event_sort_columns(time_col: str, id_col: str, is_load: bool) -> list[Column]:
    """Return an event's sort key. On equal timestamps posts sort first, so loads include them."""
    return [
        F.col(time_col).alias("time"),
        F.lit(is_load).alias("is_load"),
        F.col(id_col).alias("id"),
    ]


def compute_totals_across_restarts(posts: DataFrame) -> DataFrame:
    """Return the final totals and cumulative lifetime totals for each run of the sender.

    Running totals never decrease, so a post whose counts sum to less than the previous post's
    marks a sender restart.
    """
    order = build_balanced_order(posts, "posted_at", "post_id")
    decimal_zero = F.lit(0).cast("decimal(38,0)")
    grand_total = F.aggregate(
        "counts", decimal_zero, lambda total, count: total + count
    )
    totals = parse_valid_posts(posts, [TOTALS]).select(
        *order.columns, "labels", "counts", grand_total.alias("total")
    )
    post = F.struct(*order.columns, "total")
    with_previous = add_running_aggregates(
        materialize(totals), order, F.max, {"previous": post}, include_own=False
    )
    is_run_start = F.coalesce(F.col("total") < F.col("previous.total"), F.lit(True))
    runs = (
        add_running_aggregates(
            materialize(with_previous),
            order,
            F.sum,
            {"run_no": is_run_start.cast("bigint")},
        )
        .groupBy("run_no")
        .agg(
            F.min("posted_at").alias("started_at"),
            F.max(F.struct(*order.columns, "labels", "counts")).alias("closing"),
        )
    )
    run_totals = (
        runs.select("run_no", "started_at", "closing.*")
        .withColumn("language", F.explode(F.array_distinct("labels")))
        .withColumn("run_count", get_value_for_label(F.col("language"), "counts"))
        .drop("labels", "counts")
    )
    lifetime_totals = add_running_aggregates(
        materialize(run_totals),
        order,
        F.sum,
        {"lifetime_count": F.col("run_count")},
        by=["language"],
    )
    return lifetime_totals.withColumnRenamed("posted_at", "ended_at").select(
        "run_no", "language", "started_at", "ended_at", "run_count", "lifetime_count"
    )
