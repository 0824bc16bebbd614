"""Patterns across events, found on a stream: bot runs, renames and quick redirects.

An event may complete a pattern however late it comes, so no watermark could ever release this state. It is
kept in warehouse tables instead of the state store, where a batch reads only the part that it can affect.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.analytics.names import detect_name_changes, filter_named_events
from pagetide.analytics.redirects import match_redirects, with_redirect_target
from pagetide.functions.times import DAY, MINUTE, to_micros, utc_date
from pagetide.jobs.compaction import compact_table
from pagetide.operators.ingest import filter_bots
from pagetide.operators.joins import filter_by_keys
from pagetide.operators.keyed import latest_user_names
from pagetide.operators.spans import merge_spans, aggregate_slot_spans
from pagetide.session import materialize, run_concurrently
from pagetide.sources.tables import BatchId, Part
from pagetide.sources.topics import AVAILABLE_NOW, Pace
from pagetide.sources.warehouse import LONG_RUNS, Warehouse
from pagetide.streaming.runner import for_each_batch, stream_events

# The longest pause within one run of a bot.
BOT_RUN_GAP = 5 * MINUTE

_BATCHES_PER_COMPACTION = 4


def track_bot_runs(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    gap: timedelta = BOT_RUN_GAP,
) -> StreamingQuery:
    """Keep ``bot_runs``: the runs of each bot on each domain. A late event can extend a run or join two.

    A batch reads only the days on which a run that it touches can end, and the few runs longer than a day. It appends
    the runs that changed and takes back those that they supersede, so no other run is rewritten.
    """
    runs = Warehouse(spark, target)["bot_runs"]
    keys = ["user_id", "domain"]

    def store(events: DataFrame, batch: BatchId) -> None:
        if runs.holds(batch):
            return
        new = materialize(
            aggregate_slot_spans(filter_bots(events), keys, gap), "bot-spans"
        )
        first_day = utc_date(
            F.timestamp_micros(F.unix_micros("run_start") - to_micros(gap))
        )
        last_day = utc_date(
            F.timestamp_micros(F.unix_micros("run_end") + to_micros(gap + DAY))
        )
        days = new.select(
            F.explode(F.sequence(F.unix_date(first_day), F.unix_date(last_day))).alias(
                "day"
            )
        ).distinct()
        in_reach = {
            day
            for (day,) in days.select(
                F.date_from_unix_date("day").cast("string")
            ).collect()
        }
        old = filter_by_keys(
            runs.read_partitions(in_reach | {LONG_RUNS}),
            new.select(keys).distinct(),
            "run_start",
        )
        taken_back = old.withColumn("page_count", -F.col("page_count"))
        runs.append(
            runs.layout.fold(
                merge_spans(new.unionByName(old), keys, gap).unionByName(taken_back)
            ),
            batch,
        )

    return for_each_batch(stream_events(spark, source, pace), store, checkpoint, pace)


def alert_on_renames(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append to ``rename_alerts`` whenever an event shows a user under another name than the last known.

    ``known_names`` holds those names and may be filled beforehand. A batch reads only the buckets of its own users,
    and the job keeps the table folded. Batches must come in arrival order.
    """
    warehouse = Warehouse(spark, target)
    known_names = warehouse["known_names"]
    alerts = warehouse["rename_alerts"]

    def store(events: DataFrame, batch: BatchId) -> None:
        if known_names.holds(batch):
            return
        named = materialize(
            filter_named_events(events).select("seq", "user_id", "user_name"),
            "named-events",
        )
        latest = known_names.stage(latest_user_names(named))
        earlier = known_names.read_partitions({part.partition for part in latest})
        known = materialize(
            earlier.join(
                known_names.scan(latest).select("user_id"), "user_id", "left_semi"
            ),
            "names",
        )
        # Alerts go first: should the second write fail, the replay still finds the names from before.
        alerts.append(detect_name_changes(named, known), batch)
        known_names.commit(latest, batch=batch)
        if batch.number % _BATCHES_PER_COMPACTION == _BATCHES_PER_COMPACTION - 1:
            compact_table(known_names)

    return for_each_batch(stream_events(spark, source, pace), store, checkpoint, pace)


def pair_redirects(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append to ``redirect_matches`` each redirect and target that were created within an hour.

    A pair is found by the batch that brings its second row, whichever of the two that is. Earlier rows come
    from ``seen_pages`` and ``seen_redirects``, of which only the hours that the batch can match are read.
    """
    warehouse = Warehouse(spark, target)
    pages, redirects, matches = (
        warehouse[name] for name in ("seen_pages", "seen_redirects", "redirect_matches")
    )

    def store(events: DataFrame, batch: BatchId) -> None:
        if pages.holds(batch):
            return
        sources = with_redirect_target(events).where(F.col("target_title").isNotNull())
        writes = partial(pages.stage, events), partial(redirects.stage, sources)
        new_pages, new_redirects = run_concurrently(spark, writes)
        targets = pages.scan(
            new_pages + _parts_at_hour_offsets(new_redirects, (-1, 0), pages.parts())
        )
        waiting = redirects.scan(
            _parts_at_hour_offsets(new_pages, (0, 1), redirects.parts())
        )
        pairs = match_redirects(redirects.scan(new_redirects), targets)
        # Pairs go first: should a later write fail, the replay does not meet its own rows as earlier ones.
        matches.append(
            pairs.unionByName(match_redirects(waiting, pages.scan(new_pages))), batch
        )
        redirects.commit(new_redirects, batch=batch)
        pages.commit(new_pages, batch=batch)

    return for_each_batch(stream_events(spark, source, pace), store, checkpoint, pace)


def _parts_at_hour_offsets(
    origins: list[Part], steps: tuple[int, ...], parts: list[Part]
) -> list[Part]:
    """Those ``parts`` whose hour lies one of the ``steps`` after the hour of an origin."""
    hours = {int(origin.partition) + step for origin in origins for step in steps}
    return [part for part in parts if int(part.partition) in hours]
