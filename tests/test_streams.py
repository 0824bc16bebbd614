"""Test that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagetide import schemas
from pagetide.jobs.compaction import compact_table
from pagetide.jobs.loading import rebuild_keyed_tables
from pagetide.operators.ingest import extract_event_ids
from pagetide.plans.live import stream_closed_hours
from pagetide.plans.shared import open_export_topic, union_keyed_tables
from pagetide.plans.sql import get_sql
from pagetide.session import estimate_size_bytes
from pagetide.sources.exports import SCHEMAS, read_export
from pagetide.sources.tables import Table
from pagetide.sources.topics import LATEST, FolderTopic, Pace
from pagetide.streaming import counts, ingest, patterns
from pagetide.streaming.replay import replay, replay_in_order, replay_with_restart
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    utc_time,
    clean_payload,
    make_event,
    append_parquet_file,
    make_message,
    raw_payload,
    settings,
    to_dataframe,
    write_export,
)
from tests.compare import assert_matches_sql, open_export, collect_rows, sorted_rows

TABLES = generate_edge_case_tables()


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def remove_last_batch_commit(checkpoint: Path) -> None:
    """Simulate a crash after the last batch is written but before it is committed to the checkpoint."""
    last_commit = max((checkpoint / "commits").glob("[0-9]"))
    for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
        commit_file.unlink()


def run_with_crash(
    spark, job, source: str, target: str, work_dir: Path, in_order: bool = False
) -> None:
    """Run ``job`` over a table in three batches, restarting it twice and replaying the second batch."""
    rows = sorted(TABLES[source], key=lambda row: row["seq"])
    batch_size = len(rows) // 3 + 1
    batches = [
        rows[index * batch_size :][:batch_size] if in_order else rows[index::3]
        for index in range(3)
    ]
    for batch_id, batch in enumerate(batches):
        topic = append_parquet_file(work_dir / "topic", batch, SCHEMAS[source])
        location = f"events:{topic}" if source == "page_log" else topic
        job(spark, location, target, str(work_dir / "checkpoint")).awaitTermination()
        if batch_id == 1:
            remove_last_batch_commit(work_dir / "checkpoint")


def get_closed_hour_bounds() -> tuple[Counter, Counter]:
    """Return the on-time and total event counts per closed hour and domain in the edge-case page log."""
    on_time, total, max_event_time = Counter(), Counter(), utc_time("0001-01-01T00:00")
    for row in sorted(TABLES["page_log"], key=lambda row: row["seq"]):
        key = (
            row["created_at"].replace(minute=0, second=0, microsecond=0),
            row["domain"],
        )
        total[key] += 1
        on_time[key] += max_event_time < key[0] + timedelta(hours=7)
        max_event_time = max(max_event_time, row["created_at"])
    closed_keys = [
        key for key in total if key[0] + timedelta(hours=7) <= max_event_time
    ]
    return Counter({key: on_time[key] for key in closed_keys}), Counter(
        {key: total[key] for key in closed_keys}
    )


def assert_closed_hours(published_df) -> None:
    rows = collect_rows(published_df)
    actual = Counter({(hour, domain): page_count for hour, domain, page_count in rows})
    on_time, total = get_closed_hour_bounds()
    assert len(rows) == len(actual) and on_time <= actual <= total


@pytest.mark.parametrize(
    ("job", "source", "table", "statement"),
    [
        (ingest.log_events, "clean_messages", "event_log", "event_log_stream"),
        (
            counts.count_hours,
            "clean_messages",
            "live_hourly_counts",
            "stream_hourly_counts",
        ),
        (
            counts.count_sliding_windows,
            "page_log",
            "live_sliding_counts",
            "stream_sliding_bot_counts",
        ),
        (
            counts.rank_hourly_users,
            "page_log",
            "live_top_users",
            "stream_hourly_top_users",
        ),
        (counts.monitor_ingest, "feed_frames", "ingest_health", "stream_ingest_health"),
        (patterns.track_bot_runs, "page_log", "bot_runs", "stream_bot_runs"),
        (
            patterns.pair_redirects,
            "page_log",
            "redirect_matches",
            "stream_redirect_matches",
        ),
    ],
)
def test_output_tables_are_correct_after_out_of_order_batches_and_replay(
    spark, warehouse, awkward_export, tmp_path, job, source, table, statement
):
    run_with_crash(spark, job, source, warehouse.root, tmp_path)
    assert_matches_sql(
        warehouse[table].read(), open_export(awkward_export), get_sql(statement)
    )


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        (ingest.publish_feed, "feed_frames", "gate_messages"),
        (ingest.clean_events, "raw_messages", "encode_events"),
    ],
)
def test_topics_receive_each_message_exactly_once(
    spark, awkward_export, tmp_path, job, source, statement
):
    target = FolderTopic(spark, str(tmp_path / "target"))
    run_with_crash(spark, job, source, target.path, tmp_path)
    published_df = target.read().selectExpr("seq", "string(value) AS value")
    assert_matches_sql(published_df, open_export(awkward_export), get_sql(statement))


def test_deduplication_state_survives_restarts_and_messages_are_unchanged(
    spark, awkward_export, tmp_path
):
    target = FolderTopic(spark, str(tmp_path / "target"))
    run_with_crash(
        spark,
        ingest.drop_redeliveries,
        "raw_messages",
        target.path,
        tmp_path,
        in_order=True,
    )
    assert_matches_sql(
        extract_event_ids(target.read()),
        open_export(awkward_export),
        get_sql("stream_dedup_events"),
    )

    mirror = FolderTopic(spark, str(tmp_path / "mirror"))
    replay(target, ingest.mirror_topic, mirror.path)
    assert sorted_rows(mirror.read()) == sorted_rows(target.read())
    assert (
        mirror.read()
        .exceptAll(read_export(spark, awkward_export, "raw_messages"))
        .isEmpty()
    )


def test_duplicate_with_lower_seq_in_later_batch_is_dropped(spark, tmp_path):
    target = FolderTopic(spark, str(tmp_path / "target"))
    for seq in (9, 4):
        topic = append_parquet_file(
            tmp_path / "topic",
            [make_message(seq, raw_payload(make_event(1)))],
            schemas.MESSAGE,
        )
        ingest.drop_redeliveries(
            spark, topic, target.path, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert collect_rows(target.read(), "seq") == [(9,)]


def test_known_names_survive_restarts(spark, warehouse, awkward_export, tmp_path):
    warehouse.take_over(
        "known_names", read_export(spark, awkward_export, "stored_users")
    )
    run_with_crash(
        spark,
        patterns.alert_on_renames,
        "page_log",
        warehouse.root,
        tmp_path,
        in_order=True,
    )
    alerts_df = warehouse["rename_alerts"].read()
    assert_matches_sql(
        alerts_df, open_export(awkward_export), get_sql("stream_rename_alerts")
    )


@pytest.mark.parametrize(
    ("job", "source", "failing", "checks"),
    [
        (
            patterns.alert_on_renames,
            "page_log",
            "known_names",
            {"rename_alerts": "stream_rename_alerts"},
        ),
        (
            patterns.pair_redirects,
            "page_log",
            "seen_pages",
            {"redirect_matches": "stream_redirect_matches"},
        ),
        (
            ingest.fan_out_events,
            "clean_messages",
            "users",
            {"event_log": "event_log_stream", None: "fan_out_stream"},
        ),
    ],
)
def test_retry_of_partially_written_batch_is_idempotent(
    spark,
    warehouse,
    awkward_export,
    tmp_path,
    monkeypatch,
    job,
    source,
    failing,
    checks,
):
    warehouse.take_over(
        "known_names", read_export(spark, awkward_export, "stored_users")
    )
    rows = sorted(TABLES[source], key=lambda row: row["seq"])
    original_commit = Table.commit
    location = ("events:" if source == "page_log" else "") + str(tmp_path / "topic")

    def run_job() -> None:
        job(
            spark, location, warehouse.root, str(tmp_path / "checkpoint")
        ).awaitTermination()

    def fail_for_one_table(table, *args, **kwargs):
        if table.path.endswith(failing):
            raise OSError("Made-up storage failure.")
        original_commit(table, *args, **kwargs)

    append_parquet_file(tmp_path / "topic", rows[:300], SCHEMAS[source])
    run_job()
    append_parquet_file(tmp_path / "topic", rows[300:], SCHEMAS[source])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Made-up"
    ):
        patch.setattr(Table, "commit", fail_for_one_table)
        run_job()
    run_job()
    for table, statement in checks.items():
        actual_df = warehouse[table].read() if table else union_keyed_tables(warehouse)
        assert_matches_sql(actual_df, open_export(awkward_export), get_sql(statement))


def test_rebuild_after_partially_written_batch_does_not_double_count(
    spark, warehouse, tmp_path, monkeypatch
):
    source = "events:" + append_parquet_file(
        tmp_path / "topic", [make_event(1), make_event(2)]
    )
    checkpoint = str(tmp_path / "checkpoint")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Table, "merge")
        ingest.fan_out_events(
            spark, source, warehouse.root, checkpoint
        ).awaitTermination()
    rebuild_keyed_tables(spark, warehouse["event_log"].path, warehouse.root)
    ingest.fan_out_events(spark, source, warehouse.root, checkpoint).awaitTermination()
    assert collect_rows(warehouse["domain_page_counts"].read()) == [("en", 2)]
    with pytest.raises(ValueError, match="stored table"):
        ingest.log_events(
            spark, "events:" + warehouse["event_log"].path, warehouse.root, checkpoint
        )


def test_topic_ignores_orphan_file_from_failed_task(spark, tmp_path):
    source = append_parquet_file(
        tmp_path / "source", [make_message(1, "kept")], schemas.MESSAGE
    )
    first_topic, second_topic = (
        FolderTopic(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    replay(FolderTopic(spark, source), ingest.mirror_topic, first_topic.path)
    append_parquet_file(
        first_topic.path, [make_message(1, "left over")], schemas.MESSAGE
    )
    replay(first_topic, ingest.mirror_topic, second_topic.path)
    assert (
        collect_rows(first_topic.read(), "value")
        == collect_rows(second_topic.read(), "value")
        == [(b"kept",)]
    )


def test_replay_with_restart_stops_early_and_reprocesses_batch(
    spark, warehouse, awkward_export, monkeypatch
):
    batch_ids, original_merge = [], Table.merge

    def spy_merge(table, df, batch):
        batch_ids.append(batch.number)
        original_merge(table, df, batch)

    monkeypatch.setattr(Table, "merge", spy_merge)
    replay_with_restart(
        open_export_topic(spark, awkward_export, "clean_messages"),
        ingest.count_domain_pages,
        warehouse.root,
    )
    assert batch_ids[:3] == [0, 0, 1]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.fan_out_events, "event_log"),
        (counts.count_hours, "live_hourly_counts"),
        (patterns.track_bot_runs, "bot_runs"),
        (patterns.pair_redirects, "seen_pages"),
    ],
)
def test_extreme_payloads_do_not_fail_job(spark, warehouse, tmp_path, job, table):
    # Synthetic messages: valid timestamps at calendar boundaries, and JSON that exceeds the parser's limits.
    times = [
        "0001-01-01T00:00:00+05:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-05:00",
    ]
    payloads = [
        clean_payload(make_event(1, user_is_bot=True), created_at=time)
        for time in times
    ]
    payloads += [
        '{"comment":' + "[" * 50_000 + "]" * 50_000 + "}",
        '{"page_id":' + "9" * 50_000 + "}",
    ]
    for start_seq in (0, 100):
        messages = [
            make_message(seq, payload)
            for seq, payload in enumerate(payloads, start_seq)
        ]
        topic = append_parquet_file(tmp_path / "topic", messages, schemas.MESSAGE)
        job(
            spark, topic, warehouse.root, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert warehouse[table].read().drop("seq").distinct().count() == len(times)


def test_new_checkpoint_is_not_treated_as_replay(spark, warehouse, tmp_path):
    for seq in (1, 2):
        topic = append_parquet_file(tmp_path / f"topic-{seq}", [make_event(seq)])
        checkpoint = str(tmp_path / f"checkpoint-{seq}")
        ingest.log_events(
            spark, f"events:{topic}", warehouse.root, checkpoint
        ).awaitTermination()
    assert sorted_rows(warehouse["event_log"].read(), "seq", "event_date") == [
        (n, utc_time("05:00").date()) for n in (1, 2)
    ]


def test_start_at_latest_skips_backlog_only_on_first_run(spark, tmp_path):
    target = FolderTopic(spark, str(tmp_path / "target"))
    for seq in (1, 2, 3):
        topic = append_parquet_file(
            tmp_path / "topic",
            [make_message(seq, raw_payload(make_event(seq)))],
            schemas.MESSAGE,
        )
        ingest.clean_events(
            spark, topic, target.path, str(tmp_path / "checkpoint"), start_at=LATEST
        ).awaitTermination()
    assert sorted_rows(target.read(), "seq") == [(2,), (3,)]


def test_active_query_merges_bot_runs_connected_by_late_event(
    spark, warehouse, tmp_path
):
    def make_bot_event(seq: int, time: str) -> dict:
        return make_event(seq, time, user_is_bot=True)

    topic = append_parquet_file(
        tmp_path / "topic",
        [
            make_bot_event(1, "2024-01-01T12:00"),
            make_bot_event(2, "2024-01-02T23:56"),
            make_bot_event(3, "00:06"),
        ],
    )
    checkpoint = str(tmp_path / "checkpoint")
    runs_table = warehouse["bot_runs"]
    query = patterns.track_bot_runs(
        spark, f"events:{topic}", warehouse.root, checkpoint, Pace("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert runs_table.read().count() == 3
        historical_parts = runs_table.parts(last="2024-01-01")
        append_parquet_file(topic, [make_bot_event(4, "00:01")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert runs_table.parts(last="2024-01-01") == historical_parts
    assert collect_rows(runs_table.read(first="2024-01-02")) == [
        (1, "en", utc_time("2024-01-02T23:56"), utc_time("00:06"), 3)
    ]


def test_closed_hour_is_published_and_evicted_from_state(spark, warehouse, tmp_path):
    def process_batch(*rows: dict):
        topic = append_parquet_file(tmp_path / "topic", rows)
        query = counts.publish_closed_hours(
            spark, f"events:{topic}", warehouse.root, str(tmp_path / "checkpoint")
        )
        query.awaitTermination()
        return (
            collect_rows(warehouse["closed_hours"].read()),
            warehouse["open_hours"].read().count(),
        )

    assert process_batch(make_event(1, "05:00"), make_event(2, "11:59:59.999999")) == (
        [],
        2,
    )
    assert process_batch(
        make_event(3, "05:59"), make_event(4, "12:00", domain="de")
    ) == ([(utc_time("05:00"), "en", 2)], 2)
    assert process_batch(make_event(5, "05:30")) == ([(utc_time("05:00"), "en", 2)], 2)


def test_closed_hour_counts_stay_within_bounds_after_replay(spark, warehouse, tmp_path):
    run_with_crash(
        spark,
        counts.publish_closed_hours,
        "page_log",
        warehouse.root,
        tmp_path,
        in_order=True,
    )
    assert_closed_hours(warehouse["closed_hours"].read())


def test_closed_hour_counts_from_export_stay_within_bounds(spark, awkward_export):
    assert_closed_hours(stream_closed_hours(spark, awkward_export))


@pytest.mark.parametrize("batches", [1, 3, 10])
def test_closed_hours_are_independent_of_batch_count(
    spark, warehouse, tmp_path, batches
):
    export = write_export(
        tmp_path / "export",
        {"page_log": [make_event(-(10**9), "1969-07-20T20:17"), *TABLES["page_log"]]},
    )
    log_topic = open_export_topic(spark, export, "page_log")
    replay_in_order(
        log_topic,
        counts.publish_closed_hours,
        warehouse.root,
        estimate_size_bytes(log_topic.read()) // batches + 1,
    )
    published_df = warehouse["closed_hours"].read()
    assert [batch.number + 1 for batch in warehouse["closed_hours"].last_batches()] == [
        batches
    ]
    assert (utc_time("1969-07-20T20:00"), "en", 1) in collect_rows(published_df)
    assert_matches_sql(
        published_df, open_export(export), get_sql("stream_closed_hours")
    )


def test_replay_with_restart_does_not_copy_partitioned_archive(
    spark, warehouse, tmp_path
):
    sources = set()

    def spy_job(spark, source, *args, **kwargs):
        sources.add(source)
        return ingest.count_domain_pages(spark, source, *args, **kwargs)

    for seq in (1, 2):
        append_parquet_file(
            tmp_path / "archive" / f"day={seq}",
            [make_message(seq, clean_payload(make_event(seq)))],
            schemas.MESSAGE,
        )
    replay_with_restart(
        FolderTopic(spark, str(tmp_path / "archive")), spy_job, warehouse.root
    )
    assert sources == {str(tmp_path / "archive")} and collect_rows(
        warehouse["domain_page_counts"].read()
    ) == [("en", 2)]


def test_messages_without_id_bypass_deduplication_and_add_no_state(spark, tmp_path):
    payloads = ["{}", "{}", '{"meta": {"id": "a"}}', '{"meta": {"id": "a"}}']
    topic = append_parquet_file(
        tmp_path / "topic",
        [make_message(seq, payload) for seq, payload in enumerate(payloads)],
        schemas.MESSAGE,
    )
    query = ingest.drop_redeliveries(
        spark, topic, str(tmp_path / "target"), str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert sorted_rows(FolderTopic(spark, str(tmp_path / "target")).read(), "seq") == [
        (0,),
        (1,),
        (2,),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_batch_committed_to_all_tables_is_not_rewritten_on_replay(
    spark, warehouse, tmp_path
):
    source = "events:" + append_parquet_file(tmp_path / "topic", [make_event(1)])
    for _ in range(2):
        ingest.fan_out_events(
            spark, source, warehouse.root, str(tmp_path / "checkpoint")
        ).awaitTermination()
        remove_last_batch_commit(tmp_path / "checkpoint")
    assert warehouse["event_log"].unused_folders() == []


@pytest.mark.parametrize("job", [patterns.track_bot_runs, patterns.pair_redirects])
def test_unrelated_history_does_not_increase_late_batch_io(
    spark, tmp_path, monkeypatch, job
):
    def make_bot_redirect(seq: int, time: str, **fields: object) -> dict:
        return make_event(
            seq,
            time,
            page_title="A",
            comment="Redirect to [[A]]",
            user_is_bot=True,
            **fields,
        )

    def measure_io_rows(name: str, history: list[dict]) -> tuple[int, int]:
        root = tmp_path / name
        original_scan = Table.scan
        scanned_files = set()

        def process_batch(*rows: dict) -> set[Path]:
            source = "events:" + append_parquet_file(root / "topic", rows)
            job(
                spark, source, str(root / "tables"), str(root / "state")
            ).awaitTermination()
            return set((root / "tables").rglob("*.parquet"))

        def spy_scan(table, parts):
            scanned_files.update(
                file
                for part in parts
                for file in Path(table.folder(part)).glob("*.parquet")
            )
            return original_scan(table, parts)

        existing_files = process_batch(
            make_bot_redirect(1, "2024-01-01T05:00"), *history
        )
        with monkeypatch.context() as patch:
            patch.setattr(Table, "scan", spy_scan)
            written_files = (
                process_batch(make_bot_redirect(100, "2024-01-01T05:03"))
                - existing_files
            )
        return tuple(
            sum(pq.read_metadata(file).num_rows for file in files)
            for files in (scanned_files, written_files)
        )

    unrelated_events = [
        make_bot_redirect(day, f"2024-01-0{day}T05:00", user_id=day % 2)
        for day in range(3, 9)
    ]
    unrelated_events.append(make_event(50, "2024-01-01T09:00"))
    assert (
        measure_io_rows("with", unrelated_events)
        == measure_io_rows("without", [])
        > (0, 0)
    )


def test_late_event_merges_into_multi_day_bot_run(spark, warehouse, tmp_path):
    run_events = [
        make_event(
            seq, utc_time("00:00") + timedelta(minutes=5 * seq), user_is_bot=True
        )
        for seq in range(1500)
    ]
    for rows in (run_events, [make_event(2000, "2024-01-02T23:55", user_is_bot=True)]):
        source = "events:" + append_parquet_file(tmp_path / "topic", rows)
        patterns.track_bot_runs(
            spark, source, warehouse.root, str(tmp_path / "checkpoint")
        ).awaitTermination()
    compact_table(runs_table := warehouse["bot_runs"])
    assert collect_rows(
        runs_table.scan(runs_table.parts()), "run_start", "page_count"
    ) == [(utc_time("2024-01-02T23:55"), 1501)]


def test_rename_alerts_read_only_affected_buckets_and_keep_them_compacted(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.take_over(
        "known_names",
        to_dataframe(
            spark, [(user_id, "old") for user_id in range(200)], SCHEMAS["stored_users"]
        ),
    )
    original_scan, scanned_buckets = Table.scan, set()

    def spy_scan(table, parts):
        scanned_buckets.update(part.partition for part in parts)
        return original_scan(table, parts)

    monkeypatch.setattr(Table, "scan", spy_scan)
    for seq in range(4):
        source = "events:" + append_parquet_file(
            tmp_path / "topic", [make_event(seq, user_name=f"name {seq}")]
        )
        patterns.alert_on_renames(
            spark, source, warehouse.root, str(tmp_path / "checkpoint")
        ).awaitTermination()
    names_table = warehouse["known_names"]
    assert (
        len(scanned_buckets) == 1
        and original_scan(names_table, names_table.parts()).count() == 200
    )
    assert warehouse["rename_alerts"].read().count() == 4


def test_large_unordered_archive_is_replayed_in_arrival_order(
    spark, awkward_export, tmp_path
):
    raw_topic = open_export_topic(spark, awkward_export, "raw_messages")
    target = FolderTopic(spark, str(tmp_path / "target"))
    total_bytes = sum(file.stat().st_size for file in Path(raw_topic.path).iterdir())
    replay_in_order(
        raw_topic,
        ingest.drop_redeliveries,
        target.path,
        batch_bytes=total_bytes // 2 + 1,
    )
    assert len(list(Path(target.path).glob("stream-*"))) == 2
    assert_matches_sql(
        extract_event_ids(target.read()),
        open_export(awkward_export),
        get_sql("stream_dedup_events"),
    )
