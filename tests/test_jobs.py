"""Tests for batch job reruns and late data, and for the end-to-end pipeline from frames to query results."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from pagetide import schemas
from pagetide.functions.times import utc_date
from pagetide.jobs import loading, repair, rollups
from pagetide.jobs.end_to_end import feed_to_reports
from pagetide.serving import Answers
from pagetide.sources.exports import export_path
from pagetide.sources.tables import BatchId, Table
from pagetide.sources.warehouse import ROLLUP_TABLES, Warehouse
from pagetide.streaming.ingest import store_events
from tests.builders import (
    utc_time,
    clean_payload,
    make_event,
    make_feed_frame,
    append_parquet_file,
    make_message,
    raw_payload,
    to_dataframe,
)
from tests.compare import collect_rows, sorted_rows

NOON = utc_time("12:30")


def page(
    seq: int, time: str, domain: str, page_id: int, title: str, user: tuple
) -> dict:
    user_fields = dict(zip(["user_id", "user_name", "user_is_bot"], user))
    return make_feed_frame(
        seq,
        raw_payload(
            make_event(
                seq,
                time,
                domain=domain,
                page_id=page_id,
                page_title=title,
                **user_fields,
            )
        ),
    )


# Synthetic frames. The last three are intentionally malformed or of the wrong type.
FRAMES = [
    page(1, "05:00:00", "en", 1, "A", (10, "ann", False)),
    page(2, "05:59:59", "en", 2, "B", (10, "ann", False)),
    page(3, "05:30:00", "de", 3, "C", (20, "botty", True)),
    page(4, "04:59:59", "en", 4, "D", (10, "ann", False)),
    page(5, "11:00:00", "en", 5, "E", (10, "anna", False)),
    page(6, "05:30:00", "de", 3, "C", (20, "botty", True)),
    page(7, "06:10:00.123456", "fr", 1, "F", (30, None, None)),
    page(8, "10:59:59", "", 6, "G", (40, "dan", False)),
    page(9, "2024-01-02T23:59:59", "en", 7, "H", (40, "dan", False)),
    make_feed_frame(10, raw_payload(make_event(10), page_id="12")),
    make_feed_frame(11, '{"page_id":1,'),
    make_feed_frame(12, raw_payload(make_event(12)), "error"),
]


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory) -> Answers:
    """Run the end-to-end pipeline on FRAMES in two increments and return a query service for the warehouse."""
    base_dir = tmp_path_factory.mktemp("system")
    for frames in (FRAMES[:4], FRAMES[4:]):
        feed_to_reports(
            spark,
            append_parquet_file(base_dir / "frames", frames, schemas.FRAME),
            str(base_dir / "warehouse"),
            NOON,
        )
    return Answers(spark, str(base_dir / "warehouse"))


def test_hourly_reports(answers):
    assert collect_rows(answers.domain_stats(NOON)) == [
        ("2024-01-03T05:00:00", "2024-01-03T06:00:00", (("de", 2), ("en", 2))),
        ("2024-01-03T06:00:00", "2024-01-03T07:00:00", (("fr", 1),)),
        ("2024-01-03T07:00:00", "2024-01-03T08:00:00", ()),
        ("2024-01-03T08:00:00", "2024-01-03T09:00:00", ()),
        ("2024-01-03T09:00:00", "2024-01-03T10:00:00", ()),
        ("2024-01-03T10:00:00", "2024-01-03T11:00:00", (("", 1),)),
    ]
    assert [row[2] for row in collect_rows(answers.bot_stats(NOON))] == [
        (("de", 2),),
        (),
        (),
        (),
        (),
        (),
    ]
    first, *middle, last = [row[2] for row in collect_rows(answers.top_users(NOON))]
    assert first == ((10, "ann", 2, ("A", "B")), (20, "botty", 2, ("C", "C")))
    assert (middle, last) == ([()] * 4, ((40, "dan", 1, ("G",)),))


def test_lookup_queries(answers):
    assert collect_rows(answers.domains()) == [("de",), ("en",), ("fr",)]
    assert collect_rows(answers.user_pages(10), "page_id") == [(1,), (2,), (4,), (5,)]
    assert collect_rows(answers.user_pages(20)) == [(20, 3, "2024-01-03T05:30:00")]
    assert collect_rows(answers.user_pages(99)) == []
    assert collect_rows(answers.domain_count("en")) + collect_rows(
        answers.domain_count("xx")
    ) == [("en", 5), ("xx", 0)]
    assert collect_rows(answers.page(1)) == [
        (1, "F", "fr", "2024-01-03T06:10:00.123000")
    ]
    assert collect_rows(answers.page(99)) == [(99, "Not found", "", "N/A")]


def test_user_activity_report(answers):
    day = date(2024, 1, 3)
    assert collect_rows(answers.user_activity(day, day)) == [
        (10, "anna", 4),
        (20, "botty", 2),
        (30, "Unknown", 1),
        (40, "dan", 1),
    ]
    assert collect_rows(answers.user_activity(day, date(2024, 1, 2))) == []


def test_spot_checks_read_latest_partitions_first(answers):
    latest_events = answers.latest_events(2)
    assert collect_rows(latest_events, "seq") == [(5,), (8,)]
    assert {Path(path).parent.name for path in latest_events.inputFiles()} == {
        "event_date=2024-01-03"
    }
    assert collect_rows(answers.latest_events(), "seq")[-2:] == [(4,), (9,)]
    assert collect_rows(answers.preview("users", rows=2)) == [
        (10, "anna"),
        (20, "botty"),
    ]


def test_missing_warehouse_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Answers(spark, str(tmp_path / "mistyped"))


@pytest.mark.parametrize(
    "job", [loading.rebuild_keyed_tables, loading.backfill_event_log]
)
def test_job_rejects_input_with_missing_columns(spark, warehouse, awkward_export, job):
    with pytest.raises(ValueError, match="lack the columns"):
        job(spark, export_path(awkward_export, "clean_messages"), warehouse.root)


def test_empty_feed_directory_produces_empty_reports(spark, warehouse, tmp_path):
    (tmp_path / "frames").mkdir()
    reports = feed_to_reports(spark, str(tmp_path / "frames"), warehouse.root, NOON)
    assert [row[2:] for row in collect_rows(reports)] == [((), (), ())] * 6


def test_refresh_includes_late_events_only_within_lookback_window(
    spark, warehouse, tmp_path
):
    def refresh(as_of, *rows: dict) -> list[tuple]:
        rollups.refresh_hourly_rollups(
            spark, append_parquet_file(tmp_path / "log", rows), warehouse.root, as_of
        )
        return sorted_rows(warehouse["top_users"].read(), "time_start", "page_count")

    assert refresh(NOON, make_event(1), make_event(2)) == [(utc_time("05:00"), 2)]
    assert refresh(NOON, make_event(3, "05:20")) == [(utc_time("05:00"), 3)]
    assert refresh(
        utc_time("13:30"), make_event(4, "05:40"), make_event(5, "11:00")
    ) == [(utc_time("05:00"), 3), (utc_time("11:00"), 1)]


def test_refresh_clears_stale_rows_only_for_hours_with_events(
    spark, warehouse, tmp_path
):
    faulty_log_path = append_parquet_file(
        tmp_path / "faulty",
        [make_event(1, user_is_bot=True), make_event(2, "07:00", user_is_bot=True)],
    )
    for log_path in (
        faulty_log_path,
        append_parquet_file(tmp_path / "corrected", [make_event(1, user_name=None)]),
    ):
        rollups.refresh_hourly_rollups(spark, log_path, warehouse.root, NOON)
    hours = [
        sorted_rows(warehouse[name].read(), "time_start") for name in ROLLUP_TABLES
    ]
    assert hours == [
        [(utc_time("05:00"),), (utc_time("07:00"),)],
        [(utc_time("07:00"),)],
        [(utc_time("07:00"),)],
    ]


def test_refresh_can_be_retried_after_partial_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    log_path = append_parquet_file(tmp_path / "log", [make_event(1, user_is_bot=True)])
    original_commit = Table.commit

    def fail_bot_stats_commit(table, *args):
        if table.path.endswith("bot_stats"):
            raise OSError("Made-up storage failure.")
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "commit", fail_bot_stats_commit)
        rollups.refresh_hourly_rollups(spark, log_path, warehouse.root, NOON)
    rollups.refresh_hourly_rollups(spark, log_path, warehouse.root, NOON)
    assert [warehouse[name].read().count() for name in ROLLUP_TABLES] == [1, 1, 1]


def test_rollup_backfills_can_be_rerun_after_ranking_changes(
    spark, warehouse, tmp_path
):
    for rows in (
        [make_event(user, user_id=user) for user in range(25)],
        [make_event(99, user_id=24)],
    ):
        log_path = append_parquet_file(tmp_path / "log", rows)
        rollups.backfill_hourly_counts(spark, log_path, warehouse.root)
        rollups.backfill_hourly_top_users(spark, log_path, warehouse.root)
    assert collect_rows(warehouse["domain_stats"].read()) == [
        (utc_time("05:00"), "en", 26)
    ]
    assert collect_rows(warehouse["bot_stats"].read()) == []
    assert sorted_rows(warehouse["top_users"].read(), "user_rank", "user_id") == list(
        enumerate([24, *range(19)], 1)
    )


def test_scheduled_refresh_counts_only_messages_published_before_run_time(
    spark, warehouse, tmp_path
):
    publish_times = ["06:59:59.999999", "07:00", "11:59:59.999999", "12:00"]
    messages = [
        make_message(seq, clean_payload(make_event(seq)), time)
        for seq, time in enumerate(publish_times)
    ]
    topic = append_parquet_file(tmp_path / "topic", messages, schemas.MESSAGE)

    def refresh_counts(run_time: str) -> list[tuple]:
        rollups.catch_up_refreshes(spark, topic, warehouse.root, utc_time(run_time))
        return collect_rows(
            warehouse["scheduled_counts"].read(),
            "first_count",
            "page_count",
            "missed_count",
        )

    assert [
        refresh_counts(run_time) for run_time in ("06:59", "07:30", "12:00", "13:00")
    ] == [
        [],
        [(1, 1, 0)],
        [(1, 3, 0)],
        [(1, 3, 1)],
    ]


def test_incremental_catch_up_matches_single_run(
    spark, warehouse, awkward_export, tmp_path
):
    topic = export_path(awkward_export, "clean_messages")
    single_run_warehouse = Warehouse(spark, str(tmp_path / "at-once"))
    rollups.catch_up_refreshes(
        spark, topic, single_run_warehouse.root, utc_time("2025-01-01T00:00")
    )
    for run_time in [
        "2024-01-02T11:00",
        "07:00",
        "07:59",
        "12:00",
        "06:00",
        "2025-01-01T00:00",
    ]:
        rollups.catch_up_refreshes(spark, topic, warehouse.root, utc_time(run_time))
    assert sorted_rows(warehouse["scheduled_counts"].read()) == sorted_rows(
        single_run_warehouse["scheduled_counts"].read()
    )


def test_late_arriving_file_is_counted_by_next_run(spark, warehouse, tmp_path):
    for seq, published_at, run_time in [
        (1, "05:50", "06:00"),
        (2, "05:55", "07:00"),
        (3, "05:56", "07:00"),
    ]:
        topic = append_parquet_file(
            tmp_path / "topic",
            [make_message(seq, clean_payload(make_event(seq)), published_at)],
            schemas.MESSAGE,
        )
        rollups.catch_up_refreshes(spark, topic, warehouse.root, utc_time(run_time))
        assert collect_rows(warehouse["scheduled_counts"].read(), "page_count") == [
            (seq,)
        ]


def test_refresh_aggregates_log_once_for_both_count_rollups(
    spark, warehouse, tmp_path, monkeypatch
):
    log_path = append_parquet_file(tmp_path / "log", [make_event(1, user_is_bot=True)])
    original_stage = Table.stage
    input_files = {}

    def record_input_files(table, rows):
        input_files[Path(table.path).name] = rows.inputFiles()
        return original_stage(table, rows)

    monkeypatch.setattr(Table, "stage", record_input_files)
    rollups.refresh_hourly_rollups(spark, log_path, warehouse.root, NOON)
    assert input_files["domain_stats"] == input_files[
        "bot_stats"
    ] and log_path not in str(input_files["bot_stats"])


def test_backfill_rejects_seq_collisions_unless_offset_is_applied(
    spark, warehouse, tmp_path
):
    first_archive = append_parquet_file(tmp_path / "first", FRAMES[:3], schemas.FRAME)
    second_archive = append_parquet_file(
        tmp_path / "second",
        [row | {"seq": row["seq"] - 1} for row in FRAMES[3:5]],
        schemas.FRAME,
    )
    loading.backfill_event_log(spark, first_archive, warehouse.root)
    with pytest.raises(ValueError, match="seq 3"):
        loading.backfill_event_log(spark, second_archive, warehouse.root)
    for _ in range(2):
        loading.backfill_event_log(
            spark, second_archive, warehouse.root, seq_offset=100
        )
    assert sorted_rows(warehouse["event_log"].read(), "seq") == [
        (1,),
        (2,),
        (3,),
        (103,),
        (104,),
    ]


@pytest.mark.parametrize("failing", ["event_log", "user_page_counts_by_date"])
def test_repair_removes_duplicates_exactly_once_after_partial_failure(
    spark, warehouse, monkeypatch, failing
):
    def load_batch(batch_number: int, *rows: dict) -> None:
        events = to_dataframe(spark, rows).withColumn(
            "event_date", utc_date("created_at")
        )
        store_events(warehouse, events, BatchId("loader", batch_number))

    def fail_table_commit(table, *args, original_commit=Table.commit, **kwargs):
        if table.path.endswith(failing):
            raise OSError("Made-up storage failure.")
        original_commit(table, *args, **kwargs)

    load_batch(
        0,
        make_event(1),
        make_event(2, page_id=1),
        make_event(3, page_id=1, domain="de"),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "commit", fail_table_commit)
        repair.repair_repeated_events(spark, warehouse.root)
    load_batch(1, make_event(4, "2024-01-04T05:00", page_id=1))
    for _ in range(2):
        repair.repair_repeated_events(spark, warehouse.root)
    assert sorted_rows(warehouse["event_log"].read(), "seq") == [(1,), (3,)]
    assert sorted_rows(warehouse["removed_events"].read(), "seq") == [(2,), (4,)]
    assert sorted_rows(warehouse["domain_page_counts"].read()) == [("de", 1), ("en", 1)]
    assert [
        count for *_, count in sorted_rows(warehouse["user_page_counts_by_date"].read())
    ] == [2, 0]


def test_incremental_loads_log_or_quarantine_each_frame_exactly_once(
    spark, warehouse, tmp_path
):
    for frames in (FRAMES[::2], FRAMES[1::2], []):
        source = append_parquet_file(tmp_path / "frames", frames, schemas.FRAME)
        loading.backfill_event_log(spark, source, warehouse.root)
        loading.quarantine_frames(spark, source, warehouse.root)
    assert sorted_rows(warehouse["event_log"].read(), "seq") == [
        (seq,) for seq in range(1, 10)
    ]
    assert sorted_rows(warehouse["quarantine"].read(), *FRAMES[0]) == [
        tuple(row.values()) for row in FRAMES[9:]
    ]


def test_merge_is_idempotent_per_load_and_rebuild_overwrites_tables(
    spark, warehouse, tmp_path
):
    def read_counts() -> list[list[tuple]]:
        return [
            collect_rows(warehouse[name].read())
            for name in ("domain_page_counts", "user_page_counts_by_date")
        ]

    load_path = append_parquet_file(tmp_path / "load", [make_event(1), make_event(2)])
    for load_name in ("monday", "monday", "tuesday"):
        loading.merge_events(spark, load_path, warehouse.root, load_name)
    assert read_counts() == [[("en", 4)], [(date(2024, 1, 3), 1, 4)]]
    loading.rebuild_keyed_tables(
        spark,
        append_parquet_file(tmp_path / "log", [make_event(7, domain="de", user_id=2)]),
        warehouse.root,
    )
    assert read_counts() == [[("de", 1)], [(date(2024, 1, 3), 2, 1)]]
    assert collect_rows(warehouse["pages_by_id"].read(), "page_id") == [(7,)]
