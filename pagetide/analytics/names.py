"""User name history and change detection. Events are ordered by arrival, and those with a null name are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.ordering import with_neighbours
from pagetide.session import materialize


def filter_named_events(events: DataFrame) -> DataFrame:
    """Return rows with a non-null user name. The empty string counts as a name."""
    return events.where(F.col("user_name").isNotNull())


def build_name_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one ``name_version`` per run of a user's consecutive events with the same name.

    A version is valid from ``from_seq`` to ``until_seq`` (exclusive), which is null for the current name. Reverting
    to an earlier name starts a new version.
    """
    named_events = filter_named_events(events).select(
        "user_id", "seq", "user_name", "created_at"
    )
    # Keep only the first event of each run and each user's last event. Their positions determine the event counts.
    boundaries = (
        with_neighbours(named_events, ["user_id"], ["seq"], ["user_name"])
        .withColumn(
            "opens_run", ~F.col("user_name").eqNullSafe(F.col("previous.user_name"))
        )
        .where(F.col("opens_run") | F.col("following").isNull())
        .select(
            *named_events.columns, "opens_run", F.col("position").alias("event_number")
        )
    )
    runs = with_neighbours(
        materialize(boundaries, "name-marks"),
        ["user_id"],
        ["seq"],
        ["seq", "opens_run", "event_number"],
    ).where("opens_run")
    is_closed = F.col("following.opens_run")
    next_event_number = F.col("following.event_number")
    run_end = F.when(is_closed, next_event_number).otherwise(
        F.coalesce(next_event_number, "event_number") + 1
    )
    return runs.select(
        "user_id",
        F.col("position").cast("int").alias("name_version"),
        "user_name",
        F.col("seq").alias("from_seq"),
        F.when(is_closed, F.col("following.seq")).alias("until_seq"),
        F.col("created_at").alias("first_created_at"),
        (run_end - F.col("event_number")).alias("event_count"),
    )


def detect_name_changes(events: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return events where a user's name differs from their last known name.

    ``known_names`` has at most one row per user, with the name from before ``events``. A user's first name
    does not count as a change.
    """
    named_events = filter_named_events(events).select("user_id", "seq", "user_name")
    # Known names get a null seq, so they sort before all of the user's events.
    initial_names = filter_named_events(known_names).select("user_id", "user_name")
    timeline = named_events.unionByName(initial_names, allowMissingColumns=True)
    return (
        with_neighbours(
            timeline, ["user_id"], ["seq"], ["user_name"], sized_like=named_events
        )
        .select(
            "seq",
            "user_id",
            F.col("previous.user_name").alias("old_name"),
            F.col("user_name").alias("new_name"),
        )
        .where(F.col("old_name") != F.col("new_name"))
    )
