"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.analytics import sketches
from pagetide.jobs.rollups import store_creator_sketches
from pagetide.models.bot_scores import score_bots
from pagetide.models.forecast import forecast_day, predict_hours
from pagetide.models.segments import segment_creators
from pagetide.operators.ingest import events_from_messages
from pagetide.plans import FORECAST_DAY, SCORING_START, estimates, live
from pagetide.sources.exports import SCHEMAS, read_export
from pagetide.streaming.counts import track_heavy_creators
from tests.builders import utc_time, make_event, append_parquet_file, to_dataframe
from tests.compare import collect_rows, sorted_rows


def assert_within_tolerance(estimate: int, exact_count: int) -> None:
    assert estimate > 0 and abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_quantiles(row: tuple, lags: list[int]) -> None:
    count, *quantiles, max_lag = row
    lags = sorted(lags)
    assert (count, max_lag) == (len(lags), lags[-1]) and quantiles == sorted(quantiles)
    for probability, estimate in zip([0.5, 0.95, 0.99], quantiles):
        min_rank = math.floor((probability - 0.005) * count)
        max_rank = math.ceil((probability + 0.005) * count)
        assert lags[max(min_rank, 1) - 1] <= estimate <= lags[min(max_rank, count) - 1]


def assert_heavy_hitter_creators(
    heavy_hitters: list[tuple], exact_counts: Counter
) -> None:
    day_counts = Counter()
    for (day, _), page_count in exact_counts.items():
        day_counts[day] += page_count
    reported_keys = {(day, user) for day, user, _, _ in heavy_hitters}
    assert len(reported_keys) == len(heavy_hitters)
    assert reported_keys >= {
        key
        for key, page_count in exact_counts.items()
        if page_count >= 0.01 * day_counts[key[0]]
    }
    for day, user, estimate, day_count in heavy_hitters:
        assert (
            day_count == day_counts[day]
            and exact_counts[day, user] >= 0.005 * day_count
        )
        assert abs(estimate - exact_counts[day, user]) <= 0.005 * day_count


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_distinct_creators_per_day_and_week(spark, request, export):
    export_dir = request.getfixturevalue(export)
    users = defaultdict(list)
    for time, domain, user in collect_rows(
        read_export(spark, export_dir, "page_log"), "created_at", "domain", "user_id"
    ):
        users[time.date(), domain].append(user)
    result = sorted_rows(estimates.approx_distinct_creators(spark, export_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(ids)) for key, ids in users.items()
    )
    for day, domain, _, daily, weekly in result:
        assert_within_tolerance(daily, len(set(users[day, domain])))
        assert_within_tolerance(
            weekly,
            len(
                {
                    user
                    for days_ago in range(7)
                    for user in users[day - timedelta(days_ago), domain]
                }
            ),
        )


def test_sketches_have_bounded_size_and_merge_across_dates(spark, warehouse, tmp_path):
    rows = [
        make_event(n, f"2024-01-0{1 + n // 30_000}T05:00", user_id=n % 45_000)
        for n in range(90_000)
    ]
    store_creator_sketches(
        spark, append_parquet_file(tmp_path / "log", rows[:40_000]), warehouse.root
    )
    store_creator_sketches(
        spark,
        append_parquet_file(tmp_path / "log", rows[40_000:]),
        warehouse.root,
        since=date(2024, 1, 2),
    )
    stored_sketches = warehouse["creator_sketches"].read()
    [(_, page_count, user_count)] = collect_rows(
        sketches.estimate_creators_between(
            stored_sketches, date(2024, 1, 1), date(2024, 1, 2)
        )
    )
    assert page_count == 60_000
    assert_within_tolerance(user_count, 45_000)
    assert all(
        len(sketch) < 17_000 for (sketch,) in collect_rows(stored_sketches, "sketch")
    )


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_lag_quantiles_with_negative_and_fractional_lags(spark, request, export):
    export_dir = request.getfixturevalue(export)
    lags = defaultdict(list)
    events = events_from_messages(read_export(spark, export_dir, "clean_messages"))
    for domain, created_at, published_at in collect_rows(
        events, "domain", "created_at", "published_at"
    ):
        lags[domain].append((published_at - created_at) // timedelta(milliseconds=1))
    result = {
        row[0]: row[1:]
        for row in collect_rows(estimates.approx_lag_quantiles(spark, export_dir))
    }
    assert result.keys() == lags.keys()
    for domain, row in result.items():
        assert_quantiles(row, lags[domain])


def test_lag_quantiles_when_input_exceeds_sketch_capacity(spark):
    events = spark.range(200_000).select(
        F.lit("en").alias("domain"),
        F.timestamp_millis(F.lit(0)).alias("created_at"),
        F.timestamp_millis(F.col("id") * 7919 % 200_000).alias("published_at"),
    )
    assert_quantiles(
        collect_rows(sketches.estimate_lag_quantiles(events))[0][1:],
        list(range(200_000)),
    )


def test_heavy_hitters_on_sample_export(spark, sample_export):
    events = collect_rows(
        read_export(spark, sample_export, "page_log"), "created_at", "user_id"
    )
    exact_counts = Counter((time.date(), user) for time, user in events)
    assert_heavy_hitter_creators(
        collect_rows(live.approx_heavy_creators(spark, sample_export)), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, warehouse, tmp_path
):
    users = [-1] * 20_000 + [-2] * 600 + [-3] * 299
    users += range(60_000 - len(users))
    random.Random(1).shuffle(users)
    rows = [make_event(seq, user_id=user) for seq, user in enumerate(users)]
    for batch_index in range(3):
        topic = append_parquet_file(tmp_path / "topic", rows[batch_index::3])
        track_heavy_creators(
            spark, f"events:{topic}", warehouse.root, str(tmp_path / "state")
        ).awaitTermination()
    heavy_hitters = collect_rows(
        warehouse["heavy_creators"]
        .read()
        .select("event_date", F.inline("creators"), "day_count")
    )
    assert_heavy_hitter_creators(
        heavy_hitters, Counter((date(2024, 1, 3), user) for user in users)
    )


def test_bot_scores_rank_bots_above_humans_on_held_out_days(spark, sample_export):
    result = collect_rows(estimates.learn_bot_scores(spark, sample_export))
    events = read_export(spark, sample_export, "page_log")
    flags_by_user_day = defaultdict(list)
    for user, time, is_bot in collect_rows(
        events, "user_id", "created_at", "user_is_bot"
    ):
        if time.date() >= SCORING_START:
            flags_by_user_day[user, time.date()].append(is_bot)
    assert sorted(row[:4] for row in result) == sorted(
        (*key, len(flags), any(flags)) for key, flags in flags_by_user_day.items()
    )

    bot_scores, human_scores = (
        np.array([row[4] for row in result if row[3] is label])
        for label in (True, False)
    )
    assert all(0 <= row[4] <= 1 for row in result)
    assert (np.sign(bot_scores[:, None] - human_scores[None, :]).mean() + 1) / 2 >= 0.9


def test_bot_score_ignores_label_user_name_and_user_id(spark, awkward_export):
    events = read_export(spark, awkward_export, "page_log")
    user_overrides = {
        "user_id": F.col("user_id") + 10**15,
        "user_name": F.lit("Bot"),
        "user_is_bot": F.lit(True),
    }
    relabeled_events = events.where(
        F.col("created_at") >= utc_time("2024-01-04T00:00")
    ).withColumns(user_overrides)

    def compute_scores(df) -> list[float]:
        return [
            row[2]
            for row in sorted_rows(
                score_bots(df, SCORING_START), "user_id", "event_date", "bot_score"
            )
        ]

    assert compute_scores(events.unionByName(relabeled_events)) == pytest.approx(
        compute_scores(events) * 2, abs=1e-6
    )


def test_bot_scores_are_constant_with_single_class_training_data(spark):
    rows = [
        make_event(1),
        make_event(2, "2024-01-05T05:00", user_is_bot=True),
        make_event(3, "2024-01-06T05:00", comment="7"),
    ]
    assert collect_rows(
        score_bots(to_dataframe(spark, rows), SCORING_START), "bot_score"
    ) == [(0.5,), (0.5,)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_previous_day_baseline(spark, data_root, scale):
    export_dir = str(data_root / scale)
    human_events = collect_rows(
        read_export(spark, export_dir, "page_log").where("NOT user_is_bot"),
        "domain",
        "created_at",
    )
    exact_counts = Counter(
        (domain, time.replace(minute=0, second=0, microsecond=0))
        for domain, time in human_events
    )
    result = collect_rows(estimates.forecast_domain_hours(spark, export_dir))
    assert len(result) == 24 * len(
        {domain for domain, time in human_events if time.date() < FORECAST_DAY}
    )
    assert all(
        actual == exact_counts[domain, hour] and 0 <= predicted < math.inf
        for domain, hour, actual, predicted in result
    )
    naive_error = sum(
        (actual - exact_counts[domain, hour - timedelta(1)]) ** 2
        for domain, hour, actual, _ in result
    )
    assert (
        sum((actual - predicted) ** 2 for *_, actual, predicted in result)
        < 0.8 * naive_error
    )


def test_forecast_learns_daily_and_weekend_seasonality_and_ignores_spikes(spark):
    def get_baseline_count(domain: str, hour: datetime) -> int:
        hourly_factor = 1 + 0.8 * math.sin((hour.hour + 9 * len(domain)) * math.pi / 12)
        return int(
            10_000 * len(domain) * hourly_factor * (1.25 if hour.weekday() >= 5 else 1)
        )

    hours = [
        utc_time("2023-12-25T00:00") + timedelta(hours=offset)
        for offset in range(13 * 24)
    ]
    history = [
        (
            hour,
            domain,
            get_baseline_count(domain, hour)
            * (5 if utc_time("04:00") <= hour < utc_time("12:00") else 1),
        )
        for hour in hours
        for domain in ("a", "bb", "ccc")
    ]
    forecast = predict_hours(
        to_dataframe(spark, history, SCHEMAS["stored_domain_hours"]), FORECAST_DAY
    )
    assert all(
        predicted == pytest.approx(get_baseline_count(*key), rel=0.01)
        for *key, predicted in collect_rows(forecast)
    )


def test_forecast_does_not_leak_future_data(spark):
    past = [
        make_event(1, "2024-01-05T09:00", domain=""),
        make_event(2, "2024-01-06T23:59:59.999999"),
    ]
    future = [
        make_event(3, "2024-01-07T00:00"),
        make_event(4, "2024-01-07T03:00", domain="new"),
        make_event(5, "2024-02-01T00:00"),
    ]
    without_future, with_future = (
        sorted_rows(
            forecast_day(to_dataframe(spark, rows), FORECAST_DAY).drop("actual_count")
        )
        for rows in (past, past + future)
    )
    assert len(without_future) == 48 and without_future == with_future


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, data_root, scale
):
    result = np.array(
        collect_rows(estimates.cluster_creators(spark, str(data_root / scale)))
    )
    features = np.c_[np.log(result[:, 1:4]), result[:, 4]]
    segments = result[:, 5].astype(int)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert ((features - centroids[segments]) ** 2).sum() <= 0.25 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_with_fewer_profiles_than_segments(spark):
    rows = [
        make_event(1),
        make_event(2, user_id=2),
        make_event(3, user_id=3, user_is_bot=True),
    ]
    rows.append(make_event(4, "2024-01-04T00:00", user_id=3, domain=""))
    first, second, third = sorted_rows(segment_creators(to_dataframe(spark, rows)))
    assert (first[:5], third[:5]) == ((1, 1, 1, 1, 0.0), (3, 2, 2, 2, 0.5))
    assert first[5] == second[5] != third[5]
