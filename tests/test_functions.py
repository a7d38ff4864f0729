"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forgepulse.functions import clock, text
from forgepulse.functions.aggregates import exact_sum, safe_mean, format_mean
from forgepulse.functions.documents import parse_json_object
from tests.building import at, make_df
from tests.comparing import assert_rows


def test_clean_description_removes_invalid_characters_without_replacement(spark):
    cases = [
        ("real-time", "realtime"),
        ("café", "caf"),
        (" a\nb c ", " abc "),
        (None, " "),
    ]
    df = make_df(spark, "raw string", [(raw,) for raw, _ in cases])
    assert_rows(
        df.select("raw", text.clean_description(text.fill_missing_description("raw"))),
        cases,
    )


def test_batch_ends_dates_and_labels_use_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 58, 59, 500_000)
    cases = [
        (at(0), at(60), date(2024, 1, 1), "00:00:00"),
        (at(-0.000001), at(0), date(2023, 12, 31), "23:59:59"),
        (before_epoch, datetime(1969, 12, 31, 23, 59), date(1969, 12, 31), "23:58:59"),
        (None, None, None, None),
    ]
    df = make_df(spark, "t timestamp", [case[:1] for case in cases])
    derived_cols = (
        clock.batch_end("t", 60),
        clock.utc_date("t"),
        clock.batch_time_label("t"),
    )
    assert_rows(df.select("t", *derived_cols), cases)


def test_weeks_start_on_monday(spark):
    sunday_night_df = make_df(spark, "t timestamp", [(at(-1),)])
    assert_rows(
        sunday_night_df.select(F.inline(clock.calendar_periods("t"))),
        [("hour", at(-clock.HOUR)), ("day", at(-clock.DAY)), ("week", at(-clock.WEEK))],
    )


def test_mean_avoids_overflow_and_precision_loss(spark):
    large_value = 10**18 - 1
    rows = [("overflow", large_value)] * 20 + [
        ("cancel", large_value),
        ("cancel", 3),
        ("cancel", -large_value),
    ]
    grouped = make_df(spark, "case string, stars bigint", rows).groupBy("case")
    means_df = grouped.agg(safe_mean(exact_sum("stars"), F.count("*")))
    assert_rows(means_df, [("overflow", float(large_value)), ("cancel", 1.0)])


def test_format_mean_rounds_half_up_to_one_decimal(spark):
    cases = [
        (1, 20, "0.1"),
        (29, 20, "1.5"),
        (49_999_999, 10**9, "0.0"),
        (-1, 4, "-0.3"),
        (-1, 100, "0.0"),
        (860, 2, "430.0"),
        (9 * 10**18, 1, "9000000000000000000.0"),
    ]
    df = make_df(spark, "total bigint, n bigint", [case[:2] for case in cases])
    formatted_mean = format_mean(F.col("total").cast("decimal(30,0)"), F.col("n"))
    assert_rows(df.withColumn("mean", formatted_mean), cases)


# The malformed documents are synthetic test data.
@pytest.mark.parametrize(
    ("document", "expected"),
    [
        ('{"n": 1}', (1,)),
        (' {\n"other": {"n": 2}, "\\u006e": 1}\n', (1,)),
        ("{}", (None,)),
        ('{"n": "text"}', (None,)),
        ('{"n": 1', None),
        ('{"n": 1}}', None),
        ('{"n": 1}]', None),
        ('{"n": 1} tail', None),
        ('{"n": 1}, {"n": 2}', None),
        ('{"n": 1, "x": NaN}', None),
        ("{'n': 1}", None),
        ('[{"n": 1}]', None),
        ("null", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_json_object_accepts_only_a_single_well_formed_object(
    spark, document, expected
):
    df = make_df(spark, "text string", [(document,)])
    assert df.select(parse_json_object("text", "n bigint")).first()[0] == expected
