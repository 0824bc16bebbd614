"""Cluster creators by page count, domain count, active days and share of bot-flagged pages."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import utc_date
from pagetide.session import materialize

_COUNT_COLUMNS = ["page_count", "domain_count", "active_days"]


def build_creator_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's page count, distinct domain count, active days and share of bot-flagged pages."""
    return (
        events.groupBy("user_id", "domain", utc_date("created_at").alias("event_date"))
        .agg(F.count("*").alias("pages"), F.count_if("user_is_bot").alias("bot_pages"))
        .groupBy("user_id")
        .agg(
            F.sum("pages").alias("page_count"),
            F.count_distinct("domain").alias("domain_count"),
            F.count_distinct("event_date").alias("active_days"),
            (F.sum("bot_pages") / F.sum("pages")).alias("bot_share"),
        )
    )


def segment_creators(
    events: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's profile with a zero-based k-means ``segment``.

    Counts are log-transformed. Many users have identical profiles, so the model is fitted on the
    distinct profiles, weighted by user count.
    """
    profiles = materialize(build_creator_profiles(events), "creator-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*map(F.log, _COUNT_COLUMNS), "bot_share"))
    distinct_profiles = (
        profiles.groupBy(*_COUNT_COLUMNS, "bot_share")
        .count()
        .sortWithinPartitions(*_COUNT_COLUMNS, "bot_share")
    )
    # Spark's block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        solver="row",
        weightCol="count",
        predictionCol="segment",
    )
    model = k_means.fit(
        materialize(distinct_profiles, "distinct-profiles").withColumn(
            "features", features
        )
    )
    return model.transform(profiles.withColumn("features", features)).drop("features")
