"""Hourly rollups of the event log. Events are bucketed into UTC hours by event time, regardless of arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import (
    REPORT_HOURS,
    REPORT_LAG_HOURS,
    add_hours,
    floor_divide,
    hour_start,
)
from pagetide.operators.ingest import filter_bots
from pagetide.operators.joins import skew_join
from pagetide.operators.ordering import top_per_group, with_neighbours
from pagetide.session import materialize, shuffle_partitions

# Maximum number of users in a top-users list.
TOP_USERS = 20

# Users are grouped by id and name, so a user who is renamed within an hour gets one group per name.
USER_HOUR_KEYS = ("time_start", "user_id", "user_name")

# Approximate block size for sorting the titles of a user-hour in parallel across tasks.
TITLES_PER_BLOCK = 20_000

# Offsets from the start of an hour to the first and last hourly refresh that compute it.
FIRST_REFRESH_HOURS = REPORT_LAG_HOURS + 1
LAST_REFRESH_HOURS = REPORT_LAG_HOURS + REPORT_HOURS


def with_hour(events: DataFrame) -> DataFrame:
    """Add ``time_start``, the event time truncated to the hour."""
    return events.withColumn("time_start", hour_start("created_at"))


def page_and_bot_counts() -> tuple[Column, Column]:
    """Return aggregate expressions for ``page_count`` (all events) and ``created_by_bots`` (bot events)."""
    return F.count("*").alias("page_count"), F.count_if("user_is_bot").alias(
        "created_by_bots"
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Compute total and bot page counts per hour and domain in a single pass."""
    return with_hour(events).groupBy("time_start", "domain").agg(*page_and_bot_counts())


def hourly_domain_counts(events: DataFrame) -> DataFrame:
    """Compute ``page_count`` per hour and domain, including bot events."""
    return hourly_counts(events).drop("created_by_bots")


def hourly_bot_counts(events: DataFrame) -> DataFrame:
    """Compute ``created_by_bots`` per hour and domain, omitting groups with no bot events."""
    return hourly_counts(filter_bots(events)).drop("page_count")


def hourly_user_counts(events: DataFrame) -> DataFrame:
    """Compute ``page_count`` per hour, user id and user name, excluding events with a null user name."""
    return (
        _named_events_with_hour(events)
        .groupBy(*USER_HOUR_KEYS)
        .agg(F.count("*").alias("page_count"))
    )


def hourly_user_pages(
    events: DataFrame, block_titles: int = TITLES_PER_BLOCK
) -> DataFrame:
    """Return ``hourly_user_counts`` plus each group's ``page_titles`` in arrival order, including duplicates."""
    user_events = _named_events_with_hour(events)
    large_groups = materialize(
        _user_hour_seq_bounds(user_events).where(F.col("page_count") > block_titles),
        "large-user-hours",
    )
    if large_groups.isEmpty():
        return _collect_titles(user_events, *USER_HOUR_KEYS)
    events_with_bounds = skew_join(user_events, large_groups, USER_HOUR_KEYS, "left")
    small_group_titles = _collect_titles(
        events_with_bounds.where(F.col("page_count").isNull()), *USER_HOUR_KEYS
    )
    return small_group_titles.union(
        _collect_titles_in_blocks(events_with_bounds, block_titles, *USER_HOUR_KEYS)
    )


def hourly_title_chunks(events: DataFrame, chunk_titles: int = 100) -> DataFrame:
    """Return ``hourly_user_pages`` split into rows of up to ``chunk_titles`` titles, with a 0-based ``chunk`` index.

    An unchunked array must fit in one task's memory. Chunking supports arbitrarily large groups, such as a bot's hour.
    """
    user_events = _named_events_with_hour(events).select(
        *USER_HOUR_KEYS, "seq", "page_title"
    )
    numbered = with_neighbours(user_events, USER_HOUR_KEYS, ["seq"], ["seq"])
    chunked = numbered.withColumn(
        "chunk", floor_divide(F.col("position") - 1, chunk_titles)
    )
    return _collect_titles(chunked, *USER_HOUR_KEYS, "chunk")


def hourly_top_users(user_hours: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the top ``k`` rows per hour by page count, ranked in ``user_rank``.

    Ties are broken by ascending user id, then name. Tied rows beyond rank ``k`` are dropped.
    """
    order = [F.desc("page_count"), "user_id", "user_name"]
    ranked = top_per_group(user_hours, ["time_start"], order, k, "user_rank")
    return ranked.select(
        "time_start", "user_rank", *user_hours.drop("time_start").columns
    )


def top_users_rollup(
    events: DataFrame, k: int = TOP_USERS, block_titles: int = TITLES_PER_BLOCK
) -> DataFrame:
    """Return the top users per hour with their page titles.

    Ranking uses counts alone, so only the top users' titles are shuffled and collected. Small groups are partitioned
    by hour, so one task can write an hour's lists to a single file. Large lists are built once and never reshuffled.
    """
    user_events = _named_events_with_hour(events)
    keys = ["time_start", "user_rank", "user_id", "user_name"]
    top_users = materialize(
        hourly_top_users(_user_hour_seq_bounds(user_events), k), "top-users"
    )
    top_user_events = skew_join(user_events, top_users, USER_HOUR_KEYS)
    small_groups = top_user_events.where(F.col("page_count") <= block_titles)
    titles = _collect_titles(
        small_groups.repartition(shuffle_partitions(events.sparkSession), "time_start"),
        *keys,
    )
    if top_users.where(F.col("page_count") > block_titles).isEmpty():
        return titles
    return titles.union(_collect_titles_in_blocks(top_user_events, block_titles, *keys))


def scheduled_counts(events: DataFrame) -> DataFrame:
    """Compute the counts that hourly refreshes would produce per hour and domain, based on publish times.

    A refresh sees only events published before it, so all runs can be derived in one pass. ``first_count`` comes
    from the first run that covers the hour, and ``page_count`` and ``created_by_bots`` come from the last.
    ``missed_count`` counts late events that missed the last run. Counts are also grouped by ``due_at``, the time of
    the first refresh after the events were published.
    """
    published_at = F.col("published_at")
    before_first_refresh = published_at < add_hours("time_start", FIRST_REFRESH_HOURS)
    before_last_refresh = published_at < add_hours("time_start", LAST_REFRESH_HOURS)
    return (
        with_hour(events)
        .groupBy(
            add_hours(hour_start(published_at), 1).alias("due_at"),
            "time_start",
            "domain",
        )
        .agg(
            F.count_if(before_first_refresh).alias("first_count"),
            F.count_if(before_last_refresh).alias("page_count"),
            F.count_if(before_last_refresh & F.col("user_is_bot")).alias(
                "created_by_bots"
            ),
            F.count_if(~before_last_refresh).alias("missed_count"),
        )
    )


def _named_events_with_hour(events: DataFrame) -> DataFrame:
    return with_hour(events.where(F.col("user_name").isNotNull()))


def _collect_titles(events: DataFrame, *keys: str) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("seq", "page_title")))
    return events.groupBy(*keys).agg(
        F.count("*").alias("page_count"), entries["page_title"].alias("page_titles")
    )


def _user_hour_seq_bounds(user_events: DataFrame) -> DataFrame:
    return user_events.groupBy(*USER_HOUR_KEYS).agg(
        F.count("*").alias("page_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def _collect_titles_in_blocks(
    df: DataFrame, block_titles: int, *keys: str
) -> DataFrame:
    """Run ``_collect_titles`` per ``seq`` range for groups larger than a block, then concatenate the lists in order."""
    seq, first_seq, last_seq = (
        F.col(name).cast("double") for name in ("seq", "first_seq", "last_seq")
    )
    block = F.floor(
        (seq - first_seq)
        / (last_seq - first_seq + 1)
        * F.col("page_count")
        / block_titles
    )
    blocks = _collect_titles(
        df.where(F.col("page_count") > block_titles).withColumn("block", block),
        *keys,
        "block",
    )
    titles = F.sort_array(F.collect_list(F.struct("block", "page_titles")))[
        "page_titles"
    ]
    return blocks.groupBy(*keys).agg(
        F.sum("page_count").alias("page_count"), F.flatten(titles).alias("page_titles")
    )
