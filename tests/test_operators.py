"""Test the core operators against hand-computed and brute-force results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from pagetide.operators import activity, keyed, rollups
from pagetide.operators.joins import salted_lookup
from pagetide.operators.ordering import with_preceding_max, with_neighbours
from pagetide.operators.spans import merge_spans, aggregate_slot_spans
from tests.builders import utc_time, make_event, settings, to_dataframe
from tests.compare import collect_rows, sorted_rows

KEYED_SCHEMA = "key INT, value STRING, seq BIGINT"
ORDERED_SCHEMA = "key STRING, tick BIGINT, seq BIGINT"


def generate_skewed_rows(num_rows: int = 3000) -> list[tuple]:
    """Return ``(key, tick, seq)`` rows with a hot key, a hot null key, a hot tick and extreme seq values."""
    rng = random.Random(5)
    seqs = [-(2**63), 2**63 - 1, *rng.sample(range(10**6), num_rows - 2)]
    return [
        (
            rng.choice(["hot", None, f"key {rng.randrange(200)}"]),
            rng.choice([7, rng.randrange(99)]),
            seq,
        )
        for seq in seqs
    ]


def test_upsert_keeps_latest_value_by_seq_even_if_null(spark):
    existing_df = to_dataframe(
        spark, [(1, "old"), (2, "kept"), (3, "old")], "key INT, value STRING"
    )
    batch_df = to_dataframe(
        spark, [(1, None, 9), (1, "early", 4), (3, "new", -(2**63))], KEYED_SCHEMA
    )
    merged_df = keyed.upsert_by_key(existing_df, batch_df, ["key"])
    assert sorted_rows(merged_df, "key", "value") == [
        (1, None),
        (2, "kept"),
        (3, "new"),
    ]
    assert sorted_rows(
        keyed.upsert_by_key(merged_df, batch_df, ["key"])
    ) == sorted_rows(merged_df)


def test_insert_if_absent_keeps_first_value_even_if_null(spark):
    existing_df = to_dataframe(spark, [(1, None)], "key INT, value STRING")
    batch_df = to_dataframe(
        spark, [(1, "new", -5), (2, "second", 8), (2, "first", 3)], KEYED_SCHEMA
    )
    assert sorted_rows(
        keyed.insert_if_absent(existing_df, batch_df, ["key"]), "key", "value"
    ) == [(1, None), (2, "first")]


def test_counters_do_not_overflow_at_32_bits(spark):
    existing_df = to_dataframe(
        spark, [("en", 2**31 - 1)], "domain STRING, page_count INT"
    )
    batch_df = keyed.domain_page_counts(
        to_dataframe(spark, [make_event(1), make_event(2, domain="")])
    )
    assert sorted_rows(keyed.add_to_counters(existing_df, batch_df, ["domain"])) == [
        ("", 1),
        ("en", 2**31),
    ]


def test_top_users_breaks_ties_by_lowest_user_id(spark):
    events_df = to_dataframe(
        spark, [make_event(seq, user_id=26 - seq) for seq in range(1, 26)]
    )
    ranks = sorted_rows(rollups.top_users_rollup(events_df), "user_rank", "user_id")
    assert ranks == [(user_id, user_id) for user_id in range(1, 21)]


def test_hourly_user_pages_groups_by_user_name_and_keeps_titles_in_arrival_order(spark):
    rows = [
        make_event(3, "05:01", page_title="A"),
        make_event(1, "05:50", page_title="B"),
        make_event(2, "05:30", page_title="B"),
        make_event(4, user_name="Ann", page_title=""),
        make_event(5, user_name=None),
    ]
    pages_df = rollups.hourly_user_pages(to_dataframe(spark, rows))
    assert sorted_rows(pages_df, "user_name", "page_count", "page_titles") == [
        ("Ann", 1, ("",)),
        ("ann", 3, ("B", "B", "A")),
    ]


def test_title_chunks_are_bounded_and_concatenate_to_full_list(spark):
    events_df = to_dataframe(
        spark, [make_event(seq) for seq in random.Random(1).sample(range(500), 500)]
    )
    chunks = sorted_rows(
        rollups.hourly_title_chunks(events_df, chunk_titles=7),
        "chunk",
        "page_count",
        "page_titles",
    )
    assert [row[:2] for row in chunks] == list(enumerate([7] * 71 + [3]))
    assert [title for *_, titles in chunks for title in titles] == [
        f"Page {seq}" for seq in range(500)
    ]


@pytest.mark.parametrize("tasks", ["1", "8", "4000"])
def test_with_neighbours_is_independent_of_partition_boundaries(spark, tasks):
    groups = defaultdict(list)
    for key, _, seq in sorted(generate_skewed_rows(), key=lambda row: row[1:]):
        groups[key].append((seq,))
    expected = [
        (*current, position, previous, following)
        for members in groups.values()
        for position, (previous, current, following) in enumerate(
            zip([None, *members], members, [*members[1:], None]), 1
        )
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        result_df = with_neighbours(
            to_dataframe(spark, generate_skewed_rows(), ORDERED_SCHEMA),
            ["key"],
            ["tick", "seq"],
            ["seq"],
        )
    assert sorted_rows(result_df, "seq", "position", "previous", "following") == sorted(
        expected
    )


def test_with_neighbours_handles_thousands_of_partition_boundaries(spark):
    df = spark.range(200_000).select(
        (F.col("id") % 3).alias("key"), F.col("id").alias("seq")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        result_df = with_neighbours(df, ["key"], ["seq"], ["seq"])
    assert (
        result_df.where("previous.seq + 3 = seq AND position = seq DIV 3 + 1").count()
        == 200_000 - 3
    )


def test_with_neighbours_spreads_single_hot_key_across_partitions(spark):
    df = spark.range(40_000).select(
        F.lit("hot").alias("key"), F.lit(7).alias("tick"), F.col("id").alias("seq")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_neighbours(df, ["key"], ["tick", "seq"], ["seq"])
        partition_sizes = collect_rows(
            result_df.groupBy(F.spark_partition_id()).agg(
                F.count("previous").alias("rows")
            ),
            "rows",
        )
    assert max(partition_sizes) < (40_000 // 3,)


def test_preceding_max_carries_across_blocks(spark):
    rng = random.Random(2)
    ticks = [seq + rng.choice([0, -50, 400 * (seq % 701 == 0)]) for seq in range(3000)]
    df = to_dataframe(
        spark, [("any", tick, seq) for seq, tick in enumerate(ticks)], ORDERED_SCHEMA
    ).repartition(5)
    result_df = with_preceding_max(df, ["seq"], "tick", "highest")
    assert sorted_rows(result_df, "seq", "highest") == list(
        enumerate([None, *accumulate(ticks[:-1], max)])
    )


def test_salted_lookup_matches_left_join(spark):
    requests_df = to_dataframe(spark, generate_skewed_rows(), ORDERED_SCHEMA)
    lookup_df = to_dataframe(
        spark, [("hot", 1), ("key 3", 2), ("unasked", 3)], "key STRING, answer INT"
    )
    assert sorted_rows(salted_lookup(requests_df, lookup_df, ["key"])) == sorted_rows(
        requests_df.join(lookup_df, "key", "left")
    )


def test_merge_spans_treats_max_gap_as_inclusive(spark):
    max_gap = timedelta(minutes=5)
    times = ["05:00", "05:05", "05:05", "05:10:00.000001"]
    events_df = to_dataframe(
        spark, [make_event(seq, time) for seq, time in enumerate(times)]
    )
    runs_df = merge_spans(
        aggregate_slot_spans(events_df, ["user_id"], max_gap), ["user_id"], max_gap
    )
    assert sorted_rows(runs_df) == [
        (1, utc_time("05:00"), utc_time("05:05"), 3),
        (1, utc_time(times[3]), utc_time(times[3]), 1),
    ]


@pytest.mark.parametrize("k", [1, 3])
def test_date_range_top_k_includes_users_outside_every_daily_top_k(spark, k):
    rng = random.Random(k)
    days = [date(2023, 12, 28) + timedelta(offset) for offset in (0, 1, 2, 4, 5, 400)]
    daily_counts = [(day, 0, 30) for day in days]
    daily_counts += [
        (day, 100 * index + user_offset, 50)
        for index, day in enumerate(days, 1)
        for user_offset in range(4)
    ]
    daily_counts += [
        (day, user_id, rng.randint(1, 28))
        for day in days
        for user_id in rng.sample(range(1, 30), 12)
    ]
    date_ranges = [
        (start, end)
        for start in [date(1, 1, 1), *days]
        for end in [date(2023, 12, 31), *days]
    ]

    expected = []
    for request_id, (start, end) in enumerate(date_ranges):
        totals = Counter()
        for day, user_id, page_count in daily_counts:
            if start <= day <= end:
                totals[user_id] += page_count
        top_totals = sorted(totals.items(), key=lambda item: (-item[1], item[0]))[:k]
        top_users = tuple(
            (user_id, "steady" if user_id == 0 else "Unknown", page_count)
            for user_id, page_count in top_totals
        )
        expected.append((request_id, totals.total(), len(totals), top_users))

    requests = [
        (request_id, *date_range) for request_id, date_range in enumerate(date_ranges)
    ]
    result_df = activity.answer_activity_requests(
        to_dataframe(spark, daily_counts, "dt DATE, user_id BIGINT, page_count BIGINT"),
        to_dataframe(spark, [(0, "steady")], "user_id BIGINT, user_name STRING"),
        to_dataframe(spark, requests, "request_id INT, start_date DATE, end_date DATE"),
        k,
    )
    assert sorted_rows(result_df) == expected
