"""Tests for table storage under retries, failures and compaction."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pagetide.jobs.compaction import (
    compact_table,
    compact_warehouse,
    count_files_per_partition,
    list_unused_folders,
)
from pagetide.operators import keyed
from pagetide.plans.ingest import compact_event_log
from pagetide.serving import Answers
from pagetide.session import run_concurrently
from pagetide.sources import files
from pagetide.sources.event_log import append_event_log, scan_event_range
from pagetide.sources.exports import read_export
from pagetide.sources.tables import BatchId, Part, Table
from pagetide.sources.warehouse import KEYED_TABLES, create_warehouse
from pagetide.streaming.replay import split_by_seq_range
from tests.awkward import generate_edge_case_tables
from tests.builders import utc_time, make_event, settings, to_dataframe
from tests.compare import collect_rows, sorted_rows

COUNTER_SCHEMA = "domain STRING, page_count BIGINT"


@pytest.fixture
def log(spark, warehouse) -> Table:
    """Return an event log with three small appends to one date partition and a late event on the previous date."""
    table = warehouse["event_log"]
    for rows in (
        [make_event(1), make_event(2)],
        [make_event(3)],
        [make_event(4), make_event(5, "2024-01-02T23:59:59.999999")],
    ):
        append_event_log(to_dataframe(spark, rows).coalesce(1), table.path)
    return table


def test_batch_writes_are_idempotent_per_writer(spark, warehouse):
    counters = warehouse["domain_page_counts"]
    increment_df = to_dataframe(spark, [("en", 1)], COUNTER_SCHEMA)
    for batch_id in [
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("b", 0),
        BatchId("a", 0),
    ]:
        counters.append(increment_df, batch_id)
        counters.merge(increment_df, batch_id)
    assert collect_rows(counters.read()) == [("en", 3)]


def test_importing_existing_rows_is_idempotent(spark, warehouse):
    for _ in range(2):
        warehouse.take_over(
            "domain_page_counts", to_dataframe(spark, [("en", 5)], COUNTER_SCHEMA)
        )
    assert collect_rows(warehouse["domain_page_counts"].read()) == [("en", 5)]


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, warehouse):
    counters = warehouse["domain_page_counts"]
    counts_df = to_dataframe(spark, [("en", 5)], COUNTER_SCHEMA)
    counters.replace(counts_df)
    failing_df = counts_df.repartition(2).withColumn(
        "page_count", F.raise_error(F.col("domain"))
    )
    with pytest.raises(PySparkException):
        counters.merge(failing_df, BatchId("load"))
    assert collect_rows(counters.read()) == [("en", 5)]
    counters.merge(counts_df, BatchId("load"))
    assert collect_rows(counters.read()) == [("en", 10)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    counters = warehouse["domain_page_counts"]
    counters.replace(to_dataframe(spark, [("en", 5)], COUNTER_SCHEMA))
    snapshot_df, [old_part] = counters.read(), counters.parts()
    counters.replace(to_dataframe(spark, [("de", 1)], COUNTER_SCHEMA))
    assert (collect_rows(snapshot_df), collect_rows(counters.read())) == (
        [("en", 5)],
        [("de", 1)],
    )
    assert counters.unused_folders() == [counters.folder(old_part)]


def test_commit_rejects_rewrite_of_stale_parts(spark, warehouse):
    counters = warehouse["domain_page_counts"]
    counts_df = to_dataframe(spark, [("en", 5)], COUNTER_SCHEMA)
    counters.replace(counts_df)
    stale_parts = counters.parts()
    counters.replace(counts_df)
    with pytest.raises(RuntimeError, match="Another job"):
        counters.commit(counters.stage(counts_df), stale_parts)


def test_commit_retries_with_next_version_on_conflict(spark, warehouse, monkeypatch):
    counters = warehouse["domain_page_counts"]
    original_create_text = files.create_text

    def create_text_after_concurrent_append(*args):
        monkeypatch.undo()
        counters.append(to_dataframe(spark, [("de", 1)], COUNTER_SCHEMA))
        original_create_text(*args)

    monkeypatch.setattr(files, "create_text", create_text_after_concurrent_append)
    counters.append(to_dataframe(spark, [("en", 1)], COUNTER_SCHEMA))
    assert sorted_rows(counters.read()) == [("de", 1), ("en", 1)]


def test_concurrent_writers_do_not_lose_commits(spark, warehouse):
    def commit_parts(writer_id: str) -> None:
        for i in range(60):
            warehouse["rename_alerts"].commit([Part(f"{writer_id}-{i}", "")])

    run_concurrently(spark, [partial(commit_parts, writer_id) for writer_id in "ab"])
    assert len(set(warehouse["rename_alerts"].parts())) == 120
    assert len(list(Path(warehouse["rename_alerts"].path, "versions").iterdir())) == 120


def test_filesystem_without_atomic_commit_requires_single_writer(spark, tmp_path):
    (tmp_path / "draft").write_text("mine")
    commit = partial(
        files._commit_exclusively,
        spark,
        "s3a",
        "",
        str(tmp_path / "draft"),
        str(tmp_path / "version"),
    )
    with pytest.raises(OSError, match=files.SINGLE_WRITER):
        commit()
    with settings(spark, {files.SINGLE_WRITER: "true"}):
        commit()
    assert (tmp_path / "version").read_text() == "mine"


def test_lookup_reads_one_bucket_and_writes_nothing(spark, warehouse, monkeypatch):
    create_warehouse(spark, warehouse.root, key_buckets=5)
    events_df = to_dataframe(
        spark, [make_event(seq, user_id=seq // 2) for seq in range(200)]
    )
    for name in ("pages_by_id", "pages_by_user") * 2:
        warehouse[name].append(KEYED_TABLES[name](events_df))
    assert len(count_files_per_partition(warehouse["pages_by_id"])) == 5
    with pytest.raises(FileExistsError):
        create_warehouse(spark, warehouse.root, key_buckets=6)

    monkeypatch.delattr(DataFrameWriter, "parquet")
    page_df = Answers(spark, warehouse.root).page(7)
    user_pages_df = Answers(spark, warehouse.root).user_pages(7)
    assert (
        collect_rows(page_df, "page_title"),
        collect_rows(user_pages_df, "page_id"),
    ) == ([("Page 7",)], [(14,), (15,)])
    assert all(
        len({Path(path).parent.name for path in df.inputFiles()}) == 1
        for df in (page_df, user_pages_df)
    )


def test_small_upsert_skips_deduplication_of_unaffected_rows(spark, warehouse):
    pages = warehouse["pages_by_id"]
    changes = [
        make_event(-1, page_id=3),
        make_event(90_000, page_id=4),
        make_event(90_001),
    ]
    events = [make_event(seq) for seq in range(40_000)]
    pages.append(keyed.pages_by_id(to_dataframe(spark, events)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        pages.append(keyed.pages_by_id(to_dataframe(spark, changes[:2])))
        assert (
            "LeftAnti" in pages.read()._jdf.queryExecution().executedPlan().toString()
        )
        pages.merge(keyed.pages_by_id(to_dataframe(spark, changes[1:])))
        assert sorted_rows(pages.read()) == sorted_rows(
            keyed.pages_by_id(to_dataframe(spark, events + changes))
        )


@pytest.mark.parametrize("file_bytes", [30_000, 10**9])
def test_compaction_deduplicates_and_writes_disjoint_key_ranges_at_any_file_size(
    spark, warehouse, file_bytes
):
    table = warehouse["pages_by_user"]
    for start_seq in (0, 20_000, 40_000):
        table.append(
            keyed.pages_by_user(
                to_dataframe(
                    spark, [make_event(start_seq + n, page_id=n) for n in range(20_000)]
                )
            )
        )
    compact_table(table, file_bytes)
    by_file = table.scan(table.parts()).groupBy(F.input_file_name().alias("file"))
    file_stats = sorted_rows(
        by_file.agg(F.min("page_id"), F.max("page_id"), F.count("*")).drop("file")
    )
    assert sum(count for *_, count in file_stats) == 20_000 and (
        len(file_stats) > 3
    ) == (file_bytes < 10**9)
    assert all(previous[1] < current[0] for previous, current in pairwise(file_stats))


def test_merge_rewrites_only_affected_date_partitions(spark, warehouse):
    daily_counts = warehouse["user_page_counts_by_date"]
    daily_counts.merge(
        keyed.user_daily_counts(
            to_dataframe(spark, [make_event(1, "2024-01-02T05:00"), make_event(2)])
        )
    )
    unaffected_parts = daily_counts.parts(last=date(2024, 1, 2))
    daily_counts.merge(
        keyed.user_daily_counts(
            to_dataframe(spark, [make_event(3), make_event(4, "2024-01-04T05:00")])
        )
    )
    assert daily_counts.parts(last=date(2024, 1, 2)) == unaffected_parts
    assert [
        count for _, _, count in sorted_rows(daily_counts.scan(daily_counts.parts()))
    ] == [1, 2, 1]


@pytest.mark.parametrize("name", KEYED_TABLES)
def test_out_of_order_batches_match_full_load_before_and_after_compaction(
    spark, warehouse, awkward_export, name
):
    events_df = read_export(spark, awkward_export, "page_log")
    transform = KEYED_TABLES[name]
    table = warehouse[name]
    early_df, middle_df, late_df = split_by_seq_range(events_df, 3)
    table.merge(transform(late_df))
    table.merge(transform(early_df))
    table.append(transform(middle_df))
    expected = sorted_rows(transform(events_df))
    assert sorted_rows(table.read()) == expected
    compact_table(table)
    assert sorted_rows(table.scan(table.parts())) == expected


def test_range_scan_is_half_open_and_prunes_date_partitions(spark, log):
    scan_df = scan_event_range(
        spark, log.path, utc_time("2024-01-02T00:00"), utc_time("00:00")
    )
    assert collect_rows(scan_df, "seq") == [(5,)]
    assert {Path(path).parent.name for path in scan_df.inputFiles()} == {
        "event_date=2024-01-02"
    }
    assert (
        scan_event_range(spark, log.path, utc_time("00:00"), utc_time("05:00")).count()
        == 0
    )
    assert (
        scan_event_range(
            spark, log.path, utc_time("05:00"), utc_time("05:00:00.000001")
        ).count()
        == 4
    )


def test_compaction_merges_small_files_and_is_idempotent(spark, warehouse, log):
    rows_before = sorted_rows(log.read())
    single_file_parts = log.parts(last=date(2024, 1, 2))
    compact_warehouse(spark, warehouse.root)
    compacted_parts = log.parts()
    compact_table(log)
    assert (
        log.parts() == compacted_parts
        and log.parts(last=date(2024, 1, 2)) == single_file_parts
    )
    assert count_files_per_partition(log) == {"2024-01-02": 1, "2024-01-03": 1}
    assert [
        Path(folder).name for folder in list_unused_folders(spark, warehouse.root)
    ] == ["event_date=2024-01-03"] * 3
    assert sorted_rows(log.read()) == rows_before


def test_compaction_splits_large_partition_into_multiple_files(spark, log):
    append_event_log(
        to_dataframe(spark, [make_event(seq) for seq in range(10, 20_000)]).repartition(
            40
        ),
        log.path,
    )
    rows_before = sorted_rows(log.read())
    compact_table(log, file_bytes=100_000)
    assert 1 < count_files_per_partition(log)["2024-01-03"] < 40
    assert sorted_rows(log.read()) == rows_before


def test_compaction_skips_large_files(log):
    parts = log.parts()
    compact_table(log, file_bytes=100)
    assert log.parts() == parts


def test_compaction_aborts_on_row_count_mismatch(log, monkeypatch):
    rows_before = sorted_rows(log.read())
    original_stage = log.stage
    monkeypatch.setattr(
        log,
        "stage",
        lambda df, **options: original_stage(df.where("seq <> 3"), **options),
    )
    with pytest.raises(RuntimeError, match="3 of 4 rows"):
        compact_table(log)
    assert sorted_rows(log.read()) == rows_before


def test_compaction_preserves_concurrent_append(spark, log, monkeypatch):
    original_stage = log.stage

    def append_then_stage(df, **options):
        append_event_log(to_dataframe(spark, [make_event(6)]), log.path)
        return original_stage(df, **options)

    monkeypatch.setattr(log, "stage", append_then_stage)
    compact_table(log)
    assert sorted_rows(log.read(), "seq") == [(seq,) for seq in range(1, 7)]


def test_compaction_summary_accounts_for_every_event(spark, awkward_export):
    seqs_by_date = {}
    for row in generate_edge_case_tables()["page_log"]:
        seqs_by_date.setdefault(row["created_at"].date(), []).append(row["seq"])
    summary = sorted_rows(compact_event_log(spark, awkward_export))
    assert [row[:4] for row in summary] == sorted(
        (day, len(seqs), min(seqs), max(seqs)) for day, seqs in seqs_by_date.items()
    )
    assert all(
        1 == files_after < files_before for *_, files_before, files_after in summary
    )
