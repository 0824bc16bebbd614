"""Test which rows per-cohort deduplication passes to the estimator, and how many rows it shuffles."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.copies import deduplicate_by_cohort
from pagetide.llm.quality_rules import QualityRules
from pagetide.llm.robust_covariance import MinimumCovarianceDeterminant
from pagetide.session import materialize
from tests.builders import settings
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WITHOUT_BROADCASTS,
    create_documents_df,
    generate_text,
)

POINT_SCHEMA = "doc_id LONG, lang STRING, source STRING, draw LONG, vector ARRAY<DOUBLE>, copy_keys ARRAY<LONG>"
NUM_COPY_KEYS = 8


def run_fold_copies(spark, rows: list[tuple]) -> list[tuple]:
    cohorts = [
        F.format_string("%s/%s", "lang", "source"),
        F.format_string("%s", "lang"),
        F.lit("all"),
    ]
    return sorted_rows(
        deduplicate_by_cohort(
            materialize(
                spark.createDataFrame(rows, POINT_SCHEMA).coalesce(3), "points"
            ),
            cohorts,
        )
    )


def reference_fold_copies(rows: list[tuple]) -> list[tuple]:
    members = {
        (cohort.replace("None", "null"), draw, tuple(keys))
        for _, lang, source, draw, _, keys in rows
        for cohort in (f"{lang}/{source}", f"{lang}", "all")
    }
    draws = defaultdict(list)
    for cohort, draw, keys in members:
        for key in keys:
            draws[cohort, key].append(draw)
    candidates = [
        (cohort, draw, {key for key in keys if min(draws[cohort, key]) == draw})
        for cohort, draw, keys in members
    ]
    return sorted(
        (cohort, draw, (draw / 2,))
        for cohort, draw, keys in candidates
        if len(keys) == NUM_COPY_KEYS
    )


def make_rules_with_fit_hook(before_fit: Callable[[DataFrame], None]) -> QualityRules:
    """Build the default quality rules with an estimator that calls ``before_fit`` on the deduplicated rows."""

    class SpyEstimator(MinimumCovarianceDeterminant):
        def fit(self, points: DataFrame) -> DataFrame:
            before_fit(points)
            return QualityRules().estimator.fit(points)

    return QualityRules(estimator=SpyEstimator(QualityRules().estimator.dimensions))


@pytest.fixture
def shuffle_reads(spark, request):
    """Yield a function listing this test's shuffle records read per task, with auto-broadcast and coalescing off."""
    sc = spark.sparkContext
    job_group = request.node.nodeid

    def get_records_read() -> list[int]:
        tracker = sc.statusTracker()
        scala_sc = sc._jsc.sc()
        scala_sc.listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        tasks_by_stage = [
            scala_sc.statusStore().taskList(stage, 0, 1000) for stage in stages
        ]
        tasks = [
            stage_tasks.apply(index)
            for stage_tasks in tasks_by_stage
            for index in range(stage_tasks.size())
        ]
        return [
            task.taskMetrics().get().shuffleReadMetrics().recordsRead()
            for task in tasks
        ]

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    with settings(
        spark,
        WITHOUT_BROADCASTS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield get_records_read
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("session_settings", [{}, WITHOUT_BROADCASTS])
def test_deduplicates_within_each_cohort_regardless_of_ids_and_nulls(
    spark, session_settings
):
    rng = random.Random(0)
    contents = [
        (draw, [draw / 2], rng.sample(range(20_000), NUM_COPY_KEYS))
        for draw in range(-200, 200)
    ]
    contents.append((200, [100.0], [-1] * NUM_COPY_KEYS))
    rows = [
        (
            rng.choice([None, 1, 2]),
            rng.choice([None, "de", "en"]),
            rng.choice([None, "", "web"]),
            *content,
        )
        for content in contents
        for _ in range(rng.choice([1, 1, 1, 2, 5]))
    ]
    with settings(spark, session_settings):
        assert run_fold_copies(spark, rows + rows[:20]) == reference_fold_copies(rows)


def test_empty_input_returns_no_rows(spark):
    assert run_fold_copies(spark, []) == []


def test_exact_duplicates_do_not_cause_shuffle_skew(spark, shuffle_reads):
    duplicated, *others = [
        (draw, [draw / 2], [*range(draw * NUM_COPY_KEYS, (draw + 1) * NUM_COPY_KEYS)])
        for draw in range(101)
    ]
    rows = [
        (doc_id, "en", "web", *content)
        for doc_id, content in enumerate([duplicated] * 9900 + others)
    ]
    assert run_fold_copies(spark, rows) == reference_fold_copies(rows)
    assert 0 < max(shuffle_reads()) < len(rows) / 2


def test_estimator_receives_each_text_once_per_cohort(spark):
    duplicated, unique = (generate_text(random.Random(seed), 100) for seed in range(2))
    rows = [
        (1, duplicated, "en", "web"),
        (1, duplicated, "en", None),
        (None, duplicated, None, None),
    ] * 2
    rows += [
        (1, unique, "en", "web"),
        *((2, text, "de", "web") for text in EDGE_CASE_TEXTS),
    ]
    fit_inputs = []
    assert make_rules_with_fit_hook(fit_inputs.append).report(
        create_documents_df(spark, rows)
    ).count() == len(rows)
    cohorts = [
        tuple(json.loads(cohort).values())
        for (cohort,) in collect_rows(fit_inputs[0], "cohort")
    ]
    expected = [("en", "web"), ("en",), ()] * 2 + [("en", None), (None, None), (None,)]
    assert sorted(cohorts, key=repr) == sorted(expected, key=repr)


def test_minhash_keys_of_unique_texts_are_not_shuffled_per_cohort(spark, shuffle_reads):
    rng, records_read = random.Random(1), []
    texts = [generate_text(rng, 80) for _ in range(500)]
    make_rules_with_fit_hook(lambda _: records_read.extend(shuffle_reads())).report(
        create_documents_df(spark, enumerate(texts))
    )
    assert 0 < sum(records_read) < 3 * NUM_COPY_KEYS * len(texts)
