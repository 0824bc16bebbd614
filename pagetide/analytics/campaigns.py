"""Detect mass page-creation campaigns by inferring the templates that scripts use.

A template is a string with placeholders, ``<#>`` for a number and ``<*>`` for a word, such as ``Lake_<*>_(<#>)``.
Many titles can share one word by chance, because people reuse common words. They count as a campaign if they share a
second word, if the shared word is rare elsewhere while several others vary around it, or if their comments also match
one template. Detection ignores accounts, domains and bot flags, so a campaign is found regardless of how it is
distributed across them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.text import NAMESPACES
from pagetide.operators.joins import skew_join
from pagetide.session import materialize

NUMBER_SLOT, WORD_SLOT = "<#>", "<*>"

_NUMBER, _WORD = r"\p{Nd}+", r"[\p{L}\p{M}]+"
_NAMESPACE_PATTERN = rf"\A(?:{'|'.join(NAMESPACES)}):"

# A word is part of an anchor's template if it occurs in at least this fraction of the anchor's titles.
_MIN_COOCCURRENCE = 0.6
# A word is specific to a template that accounts for at least this fraction of its occurrences.
_MIN_SPECIFICITY = 0.8


def find_campaign_events(
    events: DataFrame, min_titles: int = 20, min_agreement: float = 2 / 3
) -> DataFrame:
    """Return events that belong to a campaign, with its ``campaign_id`` and title and comment templates.

    A campaign requires ``min_titles`` distinct titles, so redeliveries of one event do not qualify. Unless the titles
    alone are sufficient evidence, a ``min_agreement`` fraction of its events must match its comment template;
    ``comment_share`` is the actual fraction. The id depends only on the title template and is stable across runs.
    """
    normalized_events = events.withColumn("title_form", _mask_numbers("page_title"))
    templates = materialize(
        _infer_title_templates(normalized_events, min_titles), "title-templates"
    )
    stats = templates.groupBy("title_template").agg(
        F.sum("titles").alias("titles"), F.max("evident").alias("evident")
    )
    matched_events = skew_join(normalized_events, templates, ["title_form"])
    campaigns = (
        _infer_comment_templates(matched_events)
        .join(stats, "title_template")
        .where(
            (F.col("titles") >= min_titles)
            & (F.col("evident") | (F.col("comment_share") >= min_agreement))
        )
        .withColumn("campaign_id", F.lpad(F.hex(F.xxhash64("title_template")), 16, "0"))
    )
    campaigns = materialize(campaigns.drop("titles", "evident"), "campaigns")
    campaign_forms = skew_join(
        templates, campaigns, ["title_template"], spread_by="title_form"
    )
    return skew_join(
        normalized_events, materialize(campaign_forms, "campaign-forms"), ["title_form"]
    ).select(
        *events.columns,
        "campaign_id",
        "title_template",
        "comment_template",
        "comment_share",
    )


def summarize_campaigns(campaign_events: DataFrame) -> DataFrame:
    """Aggregate ``find_campaign_events`` output per campaign: event, user and domain counts, time range, first title.

    Many users or a low ``bot_share`` suggest a script running under regular accounts.
    """
    campaign_keys = [
        "campaign_id",
        "title_template",
        "comment_template",
        "comment_share",
    ]
    return (
        campaign_events.groupBy(*campaign_keys, "user_id", "domain")
        .agg(
            F.count("*").alias("events"),
            F.count_if("user_is_bot").alias("bot_events"),
            F.min(F.struct("created_at", "seq", "page_title")).alias("first"),
            F.max("created_at").alias("last_created_at"),
        )
        .groupBy(*campaign_keys)
        .agg(
            F.sum("events").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_distinct("domain").alias("domain_count"),
            (F.sum("bot_events") / F.sum("events")).alias("bot_share"),
            F.min("first")["created_at"].alias("first_created_at"),
            F.max("last_created_at").alias("last_created_at"),
            F.min("first")["page_title"].alias("first_title"),
        )
    )


def _infer_title_templates(normalized_events: DataFrame, min_titles: int) -> DataFrame:
    """Map each ``title_form`` (a title with its numbers masked) and its ``titles`` count to a template.

    An anchor is a word that occurs at the same position in at least ``min_titles`` titles with the same structure. Its
    template keeps the anchors that co-occur in most of those titles, and any number of other words may vary.
    ``evident`` marks templates whose titles alone are sufficient evidence of a campaign. Each form is assigned its
    best matching template, ranked by ``evident`` and then by support.
    """
    forms = normalized_events.groupBy("title_form").agg(
        F.count_distinct(F.xxhash64("page_title")).alias("titles")
    )
    named_forms = forms.withColumn(
        "name", F.regexp_replace("title_form", _NAMESPACE_PATTERN, "")
    )
    anchored_forms = materialize(
        _with_anchors(materialize(named_forms, "title-forms"), min_titles),
        "anchored-forms",
    )
    by_anchor = anchored_forms.select("*", F.inline("anchors")).drop("at")

    fixed_words = (
        by_anchor.select(
            "place", "support", "titles", F.explode("anchors").alias("companion")
        )
        .groupBy("place", "support", "companion")
        .agg(F.sum("titles").alias("together"))
        .where(F.col("together") >= _MIN_COOCCURRENCE * F.col("support"))
        .groupBy("place")
        .agg(F.sort_array(F.collect_list("companion")).alias("fixed"))
    )
    candidates = skew_join(
        by_anchor,
        materialize(fixed_words, "anchor-templates"),
        ["place"],
        spread_by="title_form",
    )
    matches = candidates.where(
        F.size(F.array_except("fixed.place", "anchors.place")) == 0
    )

    varies_widely = (F.size(_words("name")) > 2) | F.col("name").contains(NUMBER_SLOT)
    is_evident = (F.size("fixed") > 1) | (F.col("peculiar") & varies_widely)
    best_match = F.max(
        F.struct(is_evident.alias("evident"), "support", F.col("fixed.at").alias("at"))
    ).alias("best")
    masked_name = _mask_words(
        "name", keep=lambda word, pos: F.array_contains("best.at", pos)
    )
    template = F.concat(
        F.regexp_extract("title_form", _NAMESPACE_PATTERN, 0), masked_name
    ).alias("title_template")
    return (
        matches.groupBy(*named_forms.columns)
        .agg(best_match)
        .select(*forms.columns, template, "best.evident")
    )


def _with_anchors(forms: DataFrame, min_titles: int) -> DataFrame:
    """Add an ``anchors`` array to each title form, dropping forms that have no anchor.

    Each anchor has a position (``at``), a ``support`` count, a specificity flag (``peculiar``) and ``place``, a hash
    of the word, its position and the title structure. A form with no words is treated as having one empty word.
    """
    pattern = F.concat(
        F.regexp_extract("title_form", _NAMESPACE_PATTERN, 0),
        F.regexp_replace("name", _WORD, WORD_SLOT),
    )
    hashed_forms = forms.withColumn("outline", F.xxhash64(pattern))
    words = hashed_forms.select(
        "*", F.posexplode_outer(_words("name")).alias("at", "word")
    )
    keyed_words = words.fillna({"at": 0, "word": ""}).withColumn(
        "place", F.xxhash64("outline", "at", "word")
    )
    support = materialize(
        keyed_words.groupBy("place", "word").agg(F.sum("titles").alias("support")),
        "word-places",
    )
    word_counts = support.groupBy("word").agg(F.sum("support").alias("uses"))
    is_specific = (F.col("support") >= _MIN_SPECIFICITY * F.col("uses")) & (
        F.col("word") != ""
    )
    anchors = support.where(F.col("support") >= min_titles).join(word_counts, "word")
    anchors = materialize(
        anchors.select("place", "support", is_specific.alias("peculiar")), "anchors"
    )
    matches = skew_join(keyed_words, anchors, ["place"], spread_by="title_form")
    return matches.groupBy(*forms.columns).agg(
        F.collect_list(F.struct("at", *anchors.columns)).alias("anchors")
    )


def _infer_comment_templates(matched_events: DataFrame) -> DataFrame:
    """Return each title template's most common ``comment_template`` and the fraction of its events that match it.

    Words that occur in more than half of the comments are kept. All others become placeholders.
    """
    forms = matched_events.groupBy(
        "title_template", _mask_numbers("comment").alias("form")
    ).count()
    forms = materialize(forms, "comment-forms")
    totals = materialize(
        forms.groupBy("title_template").agg(F.sum("count").alias("total")),
        "template-sizes",
    )
    fixed_words = (
        skew_join(forms, totals, ["title_template"], spread_by="form")
        .withColumn("word", F.explode(F.array_distinct(_words("form"))))
        .groupBy("title_template", "total", "word")
        .agg(F.sum("count").alias("count"))
        .where(2 * F.col("count") > F.col("total"))
        .groupBy("title_template")
        .agg(F.collect_list("word").alias("fixed_words"))
    )
    template = _mask_words(
        "form", keep=lambda word, pos: F.array_contains("fixed_words", word)
    )
    most_common = F.max(F.struct("count", "template"))
    return (
        skew_join(
            forms,
            materialize(fixed_words, "fixed-words"),
            ["title_template"],
            "left",
            spread_by="form",
        )
        .groupBy("title_template", template.alias("template"))
        .agg(F.sum("count").alias("count"))
        .groupBy("title_template")
        .agg(
            most_common["template"].alias("comment_template"),
            (most_common["count"] / F.sum("count")).alias("comment_share"),
        )
    )


def _mask_numbers(text_col: str) -> Column:
    return F.regexp_replace(text_col, _NUMBER, NUMBER_SLOT)


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(_WORD), 0)


def _mask_words(text_col: str, keep: Callable[[Column, Column], Column]) -> Column:
    """Replace each word in ``text_col`` with a placeholder, unless ``keep(word, position)`` is true."""
    words = F.transform(
        _words(text_col),
        lambda word, pos: F.when(keep(word, pos), word).otherwise(WORD_SLOT),
    )
    return F.array_join(
        F.zip_with(
            F.split(text_col, _WORD),
            words,
            lambda sep, word: F.concat_ws("", sep, word),
        ),
        "",
    )
