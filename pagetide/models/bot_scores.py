"""Score daily user activity for bot-like behavior to detect unflagged bots.

Each sample is a user-day: one user on one UTC date. Its features use only its own timestamps, domains, titles and
comments. The bot flag is the label; the flag, user name and user ID are never used as features.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.text import redirect_target
from pagetide.functions.times import MINUTE, elapsed, time_bucket_index, utc_date
from pagetide.session import materialize

_USER_DAY_KEYS = ["user_id", "event_date"]
_DEFAULT_SCORE = 0.5


def build_user_day_features(events: DataFrame) -> DataFrame:
    """Return one row per user-day with ``page_count``, the ``is_bot`` label and a ``features`` array."""
    title = F.col("page_title")
    comment = F.col("comment")
    text_features = {
        "numbered_title": title.rlike(r"\d"),
        "title_digits": F.regexp_count(title, F.lit(r"\d")) / (F.length(title) + 1),
        "ascii_title": F.octet_length(title) == F.length(title),
        "numbered_comment": comment.rlike(r"\d"),
        "empty_comment": comment == "",
        "comment_length": F.log1p(F.length(comment)),
        "redirect": redirect_target(comment).isNotNull(),
    }
    dated_events = events.withColumn("event_date", utc_date("created_at"))
    daily_stats = dated_events.groupBy(*_USER_DAY_KEYS).agg(
        F.count("*").alias("page_count"),
        F.bool_or("user_is_bot").alias("is_bot"),
        F.count_distinct("domain").alias("domains"),
        (elapsed(F.min("created_at"), F.max("created_at")) / F.count("*") + 1).alias(
            "seconds_per_page"
        ),
        *(
            F.avg(feature.cast("double")).alias(name)
            for name, feature in text_features.items()
        ),
    )
    rate_stats = (
        dated_events.groupBy(*_USER_DAY_KEYS, time_bucket_index("created_at", MINUTE))
        .count()
        .groupBy(*_USER_DAY_KEYS)
        .agg(
            F.count("*").alias("active_minutes"), F.max("count").alias("busiest_minute")
        )
    )
    log_scaled_columns = [
        "page_count",
        "domains",
        "seconds_per_page",
        "active_minutes",
        "busiest_minute",
    ]
    features = F.array(*map(F.log, log_scaled_columns), *text_features)
    return daily_stats.join(rate_stats, _USER_DAY_KEYS).select(
        *_USER_DAY_KEYS, "page_count", "is_bot", features.alias("features")
    )


def score_bots(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on user-days before ``cutoff_date`` and assign the remaining ones a ``bot_score`` from 0 to 1."""
    user_days = materialize(build_user_day_features(events), "bot-cases")
    is_training = F.col("event_date") < cutoff_date
    score = _fit_score_expression(user_days.where(is_training))
    return user_days.where(~is_training).select(
        *_USER_DAY_KEYS, "page_count", "is_bot", score.alias("bot_score")
    )


def _fit_score_expression(training: DataFrame) -> Column:
    """Fit a logistic regression and return it as an expression over ``features``, or a constant if a class is absent."""
    if not training.agg(F.bool_or("is_bot") & ~F.bool_and("is_bot")).first()[0]:
        return F.lit(_DEFAULT_SCORE)
    examples = training.select(
        array_to_vector("features"), F.col("is_bot").cast("double")
    )
    model = LogisticRegression(regParam=0.003, maxIter=50, tol=1e-4).fit(
        examples.toDF("features", "label")
    )
    weights = model.coefficients.toArray().tolist()
    margin = sum(
        (F.col("features")[index] * weight for index, weight in enumerate(weights)),
        model.intercept,
    )
    return 1 / (1 + F.exp(-margin))
