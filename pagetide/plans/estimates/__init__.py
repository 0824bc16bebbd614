"""Plans for sketch-based approximations and machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import sketches
from pagetide.jobs.rollups import store_creator_sketches
from pagetide.models.bot_scores import score_bots
from pagetide.models.forecast import forecast_day
from pagetide.models.segments import segment_creators
from pagetide.operators.ingest import events_from_messages
from pagetide.plans import FORECAST_DAY, SCORING_START
from pagetide.plans.shared import create_scratch_warehouse, page_log
from pagetide.sources.exports import export_path, read_export


def approx_distinct_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day distinct creator counts per domain using only stored sketches."""
    warehouse = create_scratch_warehouse(spark)
    store_creator_sketches(spark, export_path(data_dir, "page_log"), warehouse.root)
    return sketches.estimate_daily_and_weekly_creators(
        warehouse["creator_sketches"].read()
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per domain, from page creation to arrival on the clean topic."""
    return sketches.estimate_lag_quantiles(
        events_from_messages(read_export(spark, data_dir, "clean_messages"))
    )


def learn_bot_scores(
    spark: SparkSession, data_dir: str, cut_date: date = SCORING_START
) -> DataFrame:
    """Compute daily bot scores per user from ``cut_date`` onward, using a model trained on earlier days."""
    return score_bots(page_log(spark, data_dir), cut_date)


def forecast_domain_hours(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual counts of human-created pages per domain for each hour of ``day``."""
    return forecast_day(page_log(spark, data_dir), day)


def cluster_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all creators into five segments by volume, breadth, regularity and bot flag usage."""
    return segment_creators(page_log(spark, data_dir))
