"""Quality filtering that rejects documents whose statistics are outliers for their language and source."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.copies import compute_minhash_keys, deduplicate_by_cohort
from pagetide.llm.frames import temp_column_name, store, with_arrow_columns
from pagetide.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from pagetide.llm.text_statistics import STATISTICS, compute_statistics, with_statistics
from pagetide.operators.columns import with_computed_once

# The feature vector. Proportions use the arcsine square root transform to stabilize their variance. No feature
# measures document length, so a document is not an outlier just for being long.
_FEATURE_EXPRESSIONS = (
    "ln(word_chars / n_words)",
    "asin(sqrt(n_symbols / word_chars))",
    "asin(sqrt(n_signs / word_chars))",
    "asin(sqrt(n_capitals / word_chars))",
    "asin(sqrt(n_letters / word_chars))",
    "asin(sqrt(n_short_words / n_words))",
    "n_dup_lines / (n_lines + 10)",
    "n_repeat_words / (n_words + 100)",
)
_GLOBAL_COHORT = "{}"


@dataclass(frozen=True)
class QualityRules:
    """Two base rules, followed by a robust outlier test for the documents that pass them.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    its words are in repeated trigrams. The rest are compared with the minimum covariance determinant estimate for
    their ``lang`` and ``source``, and rejected if their Mahalanobis distance exceeds a threshold. ``false_alarms`` is
    that threshold's false positive rate on normally distributed data. Real statistics have heavier tails, hence the
    small default.

    A null ``lang`` or ``source`` is treated as an ordinary value. A pair with too few documents falls back to the
    language-level estimate, and then to the global one. The outlier test is skipped only if the corpus has fewer
    usable rows than the estimator's ``min_rows``. Null or empty text has no words and fails. Texts are never
    truncated. Duplicate rows get the same result, and other columns are ignored.

    Exact and near duplicates are deduplicated before fitting so that they cannot dominate an estimate. Every row is
    still evaluated.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 1e-6
    estimator: MinimumCovarianceDeterminant = MinimumCovarianceDeterminant(
        len(_FEATURE_EXPRESSIONS)
    )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, language, source and statistics, plus ``base_failed``, ``distance`` and ``kept``.

        ``distance`` is null where the outlier test did not apply. The texts are read once.
        """
        stats_df = self._measure(docs)
        return self._judge(stats_df.drop("copy_keys"), self._fit(stats_df))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the passing documents with all their columns. Statistics are recomputed to avoid shuffling text."""
        packed_df = docs.select(
            "lang", "source", "text", F.struct("*").alias("document")
        )
        evaluated_df = self._judge(
            with_statistics(packed_df), self._fit(self._measure(docs))
        )
        return evaluated_df.where("kept").select("document.*")

    def _measure(self, docs: DataFrame) -> DataFrame:
        stats_df = with_arrow_columns(
            docs.select("doc_id", "lang", "source", "text"),
            lambda texts: [
                *map(compute_statistics(texts).get, STATISTICS),
                compute_minhash_keys(texts),
            ],
            ", ".join(
                [*(f"{name} LONG" for name in STATISTICS), "copy_keys ARRAY<LONG>"]
            ),
        )
        return store(stats_df.drop("text"), "statistics")

    def _fit(self, stats_df: DataFrame) -> DataFrame:
        vectors_df = stats_df.where(~self._base_failed()).select(
            "doc_id",
            "lang",
            "source",
            _feature_vector().alias("vector"),
            "copy_keys",
            F.xxhash64(*STATISTICS, "copy_keys").alias("draw"),
        )
        return self.estimator.fit(
            store(
                deduplicate_by_cohort(vectors_df, _cohort_keys()), "statistic-vectors"
            )
        )

    def _judge(self, stats_df: DataFrame, estimates_df: DataFrame) -> DataFrame:
        result_df = stats_df.withColumn("base_failed", self._base_failed())
        result_df = with_computed_once(
            result_df, "vector", F.when(~F.col("base_failed"), _feature_vector())
        )
        estimate_cols = [temp_column_name() for _ in _cohort_keys()]
        # Broadcast the global estimate: all rows share its join key, so a shuffle would send them to a single task.
        level_dfs = [
            estimates_df,
            estimates_df,
            F.broadcast(estimates_df.where(F.col("cohort") == _GLOBAL_COHORT)),
        ]
        for estimate_col, cohort_key, level_df in zip(
            estimate_cols, _cohort_keys(), level_dfs, strict=True
        ):
            lookup_df = level_df.select(
                "cohort", F.struct("centre", "whitening").alias(estimate_col)
            )
            result_df = result_df.withColumn("cohort", cohort_key).join(
                lookup_df, "cohort", "left"
            )
        distance = F.sqrt(
            self.estimator.squared_distance(
                "vector", "estimate.centre", "estimate.whitening"
            )
        )
        result_df = with_computed_once(
            result_df.withColumn("estimate", F.coalesce(*estimate_cols)),
            "distance",
            distance,
        )
        max_distance = math.sqrt(
            chi_square_quantile(1 - self.false_alarms, len(_FEATURE_EXPRESSIONS))
        )
        is_accepted = ~F.col("base_failed") & F.coalesce(
            F.col("distance") <= max_distance, F.lit(True)
        )
        return result_df.select(
            *stats_df.columns, "base_failed", "distance", is_accepted.alias("kept")
        )

    def _base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < max(self.min_words, 1)) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def _feature_vector() -> Column:
    return F.array(*map(F.expr, _FEATURE_EXPRESSIONS))


def _cohort_keys() -> list[Column]:
    """Return a document's cohort keys, from most to least specific."""
    keys = [
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        for columns in (["lang", "source"], ["lang"])
    ]
    return [*keys, F.lit(_GLOBAL_COHORT)]
