from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from pagetide.functions import payloads, text, times
from tests.builders import utc_time, to_dataframe
from tests.compare import collect_rows


def apply(spark, column_fn, values, data_type="STRING") -> dict:
    """Apply a column function to each value and return a mapping from input to result."""
    df = to_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        collect_rows(df.select("value", column_fn(F.col("value")).alias("result")))
    )


def test_parse_iso_time_returns_utc_timestamps(spark):
    expected = {
        "2024-01-03T05:00:00Z": utc_time("05:00"),
        "2024-01-03T05:00:00": utc_time("05:00"),
        "2024-01-03 05:00:00": utc_time("05:00"),
        "2024-01-03": utc_time("00:00"),
        "2024-01-03T05:00:00.1234569Z": utc_time("05:00:00.123456"),
        "2024-01-01T23:30:00-02:00": utc_time("2024-01-02T01:30"),
        "2024-01-03T05:00:00+0530": utc_time("2024-01-02T23:30"),
        # This local time falls in a DST gap in the session time zone.
        "2024-03-10T02:30:00": utc_time("2024-03-10T02:30"),
    }
    assert apply(spark, times.parse_iso_time, expected) == expected


def test_parse_iso_time_returns_null_for_invalid_input(spark):
    invalid_values = [
        None,
        "",
        "now",
        "2024",
        "10:00:00",
        "2024-02-30T00:00:00Z",
        "0000-01-01T00:00:00Z",
        " 2024-01-03",
    ]
    assert set(apply(spark, times.parse_iso_time, invalid_values).values()) == {None}


def test_iso_text_truncates_to_milliseconds(spark):
    expected = {
        utc_time("05:00:00"): "2024-01-03T05:00:00",
        utc_time("05:00:00.000999"): "2024-01-03T05:00:00",
        utc_time("05:00:00.007999"): "2024-01-03T05:00:00.007000",
        utc_time("2024-03-10T02:30"): "2024-03-10T02:30:00",
        utc_time("1969-12-31T23:59:59.999999"): "1969-12-31T23:59:59.999000",
    }
    assert apply(spark, times.iso_text, expected, "TIMESTAMP") == expected


def test_hours_and_dates_are_floored_before_and_after_epoch(spark):
    timestamps = [utc_time("00:59:59.999999"), utc_time("1969-12-31T23:59:59")]
    hours, dates = (
        apply(spark, floor_fn, timestamps, "TIMESTAMP")
        for floor_fn in (times.hour_start, times.utc_date)
    )
    assert list(hours.values()) == [utc_time("00:00"), utc_time("1969-12-31T23:00")]
    assert list(dates.values()) == [date(2024, 1, 3), date(1969, 12, 31)]


def test_report_range_excludes_current_and_last_complete_hour():
    expected = times.TimeRange(utc_time("05:00"), utc_time("11:00"))
    non_utc_time = utc_time("12:59").astimezone(
        timezone(timedelta(hours=5, minutes=45))
    )
    assert {
        times.report_range(t)
        for t in (utc_time("12:00"), datetime(2024, 1, 3, 12, 30), non_utc_time)
    } == {expected}


def test_range_ending_at_midnight_excludes_next_date():
    assert (
        times.TimeRange(utc_time("2024-01-02T18:00"), utc_time("00:00")).dates()
        == (date(2024, 1, 2),) * 2
    )


def test_boolean_parsing_matches_only_case_insensitive_true(spark):
    expected = {
        "true": True,
        "TRUE": True,
        "true\n": False,
        "1": False,
        "yes": False,
        None: False,
    }
    assert apply(spark, text.says_true, expected) == expected


def test_title_namespace_requires_exact_prefix(spark):
    expected = {
        "Talk:a:b": "Talk",
        "User_talk:": "User_talk",
        "Talk": "Main",
        "talk:a": "Main",
        "": "Main",
    }
    assert apply(spark, text.title_namespace, expected) == expected


def test_redirect_target_extracts_text_between_outer_brackets(spark):
    expected = {
        "Redirect to [[a]] [[b\n\U0001f600]]": "a]] [[b\n\U0001f600",
        "Redirect to [[]]": None,
        "Redirect to [[a]]\n": None,
        "redirect to [[a]]": None,
    }
    assert apply(spark, text.redirect_target, expected) == expected


def test_json_type_returns_standard_type_names(spark):
    expected = {
        "1": "number",
        "-1.5e300": "number",
        '"1"': "string",
        "null": "null",
        "true": "boolean",
    }
    expected |= {"[{}]": "array", '{"a": []}': "object", str(10**50): "number"}
    assert (
        apply(spark, lambda value: payloads.json_type(F.parse_json(value)), expected)
        == expected
    )
