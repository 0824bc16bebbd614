"""Test behaviour that matters at scale: predicate pushdown, skew handling and joins without broadcasts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators import rollups
from pagetide.operators.joins import skew_join, many_to_many_join, salted_lookup
from pagetide.plans.catalog import PLANS
from pagetide.plans.sql import get_sql
from pagetide.session import materialize
from pagetide.sources.exports import read_export
from tests.builders import settings
from tests.compare import assert_matches_sql, open_export, collect_rows, sorted_rows

NUM_ROWS = 30_000
# The JVM never JIT-compiles methods larger than this.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_rows(df: DataFrame) -> int:
    return max(collect_rows(df.groupBy(F.spark_partition_id()).count(), "count"))[0]


def create_skewed_df(spark, hot_key: int, seq_column: str = "seq") -> DataFrame:
    """Return a DataFrame where 90% of the rows have ``hot_key`` and the rest have distinct keys."""
    key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(hot_key)
    return materialize(
        spark.range(NUM_ROWS).select(key.alias("key"), F.col("id").alias(seq_column)),
        "hot-rows",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_spreads_hot_key_across_partitions(spark, nothing_is_small, how):
    skewed_df = create_skewed_df(spark, 20)
    lookup_df = materialize(
        spark.range(0, NUM_ROWS, 4).select(F.col("id").cast("int").alias("key"), "id"),
        "stored",
    )
    joined_df = skew_join(skewed_df, lookup_df, ["key"], how)
    assert sorted_rows(joined_df) == sorted_rows(skewed_df.join(lookup_df, "key", how))
    assert get_max_partition_rows(
        joined_df
    ) < NUM_ROWS / 2 and "Broadcast" not in get_physical_plan(joined_df)


def test_many_to_many_join_handles_skew_on_both_sides(spark, nothing_is_small):
    left_df = create_skewed_df(spark, 20, "left_seq")
    right_df = create_skewed_df(spark, 30, "right_seq")
    joined_df = many_to_many_join(left_df, right_df, ["key"], "left_seq", "right_seq")
    assert sorted_rows(joined_df) == sorted_rows(left_df.join(right_df, "key"))
    assert all(
        get_max_partition_rows(joined_df.where(F.col("key") == hot_key)) < NUM_ROWS / 2
        for hot_key in (20, 30)
    )


@pytest.mark.parametrize("name", ["encode_events", "normalize_events"])
def test_parsing_codegen_stays_under_jit_method_limit(
    spark, sample_export, capsys, name
):
    PLANS[name](spark, sample_export).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_salted_lookup_spreads_hot_key_across_partitions(spark, nothing_is_small):
    lookup_df = spark.range(100).select(F.col("id").alias("key"), "id")
    assert (
        get_max_partition_rows(
            salted_lookup(create_skewed_df(spark, 20), lookup_df, ["key"])
        )
        < NUM_ROWS / 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "domain_stats_report",
        "bot_stats_report",
        "user_range_totals",
        "scan_event_range",
    ],
)
def test_time_range_filters_are_pushed_down(spark, awkward_export, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(created_at" in get_physical_plan(
            PLANS[name](spark, awkward_export)
        )


@pytest.mark.parametrize(
    "name",
    ["top_users_report", "lookup_page", "creation_sessions", "out_of_order_profile"],
)
def test_unused_comment_column_is_pruned(spark, nothing_is_small, awkward_export, name):
    assert "comment" not in get_physical_plan(PLANS[name](spark, awkward_export))


@pytest.mark.parametrize("name", ["encode_events", "normalize_events"])
def test_json_is_parsed_once_and_never_shuffled(spark, awkward_export, name):
    plan = get_physical_plan(PLANS[name](spark, awkward_export))
    assert plan.count("from_json(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["hourly_top_users", "top_users_six_hours", "domain_top_creators"]
)
def test_top_k_limit_is_applied_before_shuffle(
    spark, awkward_export, monkeypatch, name
):
    monkeypatch.setattr(rollups, "materialize", lambda df, _: df)
    assert "row_number(), 20, Partial" in get_physical_plan(
        PLANS[name](spark, awkward_export)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"), [("hourly_top_users", 1), ("top_users_report", 2)]
)
def test_title_lists_need_no_window_or_extra_shuffle(
    spark, awkward_export, name, shuffles
):
    plan = get_physical_plan(PLANS[name](spark, awkward_export))
    assert "Window" not in plan and plan.count(" Exchange ") == shuffles


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (rollups.top_users_rollup, "hourly_top_users"),
        (rollups.hourly_user_pages, "hourly_user_pages"),
    ],
)
def test_long_title_lists_are_complete_when_sorted_in_blocks(
    spark, nothing_is_small, awkward_export, operator, statement
):
    result_df = operator(read_export(spark, awkward_export, "page_log"), block_titles=3)
    assert "flatten(" in str(result_df._jdf.queryExecution().optimizedPlan())
    assert_matches_sql(result_df, open_export(awkward_export), get_sql(statement))


def test_user_lookup_filters_users_before_aggregation(spark, awkward_export):
    plan = get_physical_plan(PLANS["lookup_user_pages"](spark, awkward_export))
    assert plan.index("partial_max_by") < plan.index("LeftSemi")
