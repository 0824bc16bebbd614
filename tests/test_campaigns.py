"""Test that injected campaigns are fully detected among ordinary pages. All titles and comments are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest

from pagetide.analytics.campaigns import find_campaign_events, summarize_campaigns
from pagetide.plans.networks import campaign_pages
from pagetide.sources.exports import export_path, read_export
from tests.builders import make_event, to_dataframe
from tests.compare import collect_rows, sorted_rows

WORDS = ["".join(parts) for parts in product(["ka", "lu", "ми", "té", "ナ"], repeat=3)]


def generate_campaign_events() -> list[dict]:
    rng = random.Random(8)
    bot_imports = [
        {
            "page_title": f"File:Scan_{n}-{n % 3}.png",
            "comment": f"import batch {n // 10}",
            "user_is_bot": True,
        }
        for n in range(60)
    ]
    bot_imports[7]["comment"] = "fixed by hand"
    throwaway_accounts = [
        {
            "page_title": f"Lake_{word}_(north)",
            "comment": f"stub about {word}",
            "user_id": -n,
            "domain": str(n % 4),
        }
        for n, word in enumerate(WORDS[:40])
    ]
    redelivered = [
        {"page_id": 5, "page_title": "Storm_1999", "comment": "same again"}
    ] * 200
    organic = [
        {
            "page_title": f"{rng.choice(['List', 'History', *WORDS[:5]])}_{rng.choice(WORDS)}",
            "comment": " ".join(rng.sample(WORDS, rng.randrange(5))),
        }
        for _ in range(600)
    ]
    edge_cases = [
        {"page_title": title, "comment": "x " * 5000}
        for title in ("", "<#>", "_", "a " * 5000)
    ]
    rows = bot_imports + throwaway_accounts + redelivered + organic + edge_cases
    return [make_event(seq, **fields) for seq, fields in enumerate(rows)]


@pytest.fixture(scope="module")
def members(spark):
    return find_campaign_events(to_dataframe(spark, generate_campaign_events()))


def test_campaign_members_match_injected_events(members):
    assert sorted_rows(members, "seq") == [(seq,) for seq in range(100)]


def test_templates_use_placeholders_for_variable_tokens(members):
    columns = [
        "title_template",
        "comment_template",
        "comment_share",
        "event_count",
        "user_count",
        "domain_count",
    ]
    assert sorted_rows(
        summarize_campaigns(members), *columns, "bot_share", "first_title"
    ) == [
        (
            "File:Scan_<#>-<#>.png",
            "import batch <#>",
            59 / 60,
            60,
            1,
            1,
            1.0,
            "File:Scan_0-0.png",
        ),
        (
            "Lake_<*>_(north)",
            "stub about <*>",
            1.0,
            40,
            40,
            4,
            0.0,
            "Lake_kakaka_(north)",
        ),
    ]


def test_fully_detects_campaigns_with_multiple_variable_words(spark):
    rng = random.Random(3)
    templates = [
        "{}_river_{}_basin",
        "User_talk:{}_{}_of_{}_county_{}",
        "{}_{}_station",
    ]
    titles = [
        template.format(*rng.choices(WORDS, k=4))
        for template in templates
        for _ in range(40)
    ]
    injected = [
        make_event(seq, page_title=title, comment="x " * (seq % 5))
        for seq, title in enumerate(titles, 5000)
    ]
    detected_df = find_campaign_events(
        to_dataframe(spark, generate_campaign_events() + injected)
    )
    assert sorted_rows(detected_df, "seq") == [
        (seq,) for seq in [*range(100), *range(5000, 5120)]
    ]
    summaries = collect_rows(
        summarize_campaigns(detected_df.where("seq >= 5000")),
        "title_template",
        "event_count",
    )
    assert sorted(summaries) == sorted(
        (template.replace("{}", "<*>"), 40) for template in templates
    )


def test_detected_share_matches_40_percent_mass_creation_rate(spark, sample_export):
    events = spark.read.parquet(export_path(sample_export, "campaign_log"))
    assert find_campaign_events(events).count() / events.count() == pytest.approx(
        0.4, abs=0.04
    )


def test_detects_sample_bot_events_without_using_bot_flag(spark, sample_export):
    detected_seqs = {
        seq for (seq,) in collect_rows(campaign_pages(spark, sample_export), "seq")
    }
    bot_flags = collect_rows(
        read_export(spark, sample_export, "page_log"), "seq", "user_is_bot"
    )
    bot_seqs, non_bot_seqs = (
        {seq for seq, is_bot in bot_flags if is_bot is label} for label in (True, False)
    )
    assert len(detected_seqs & bot_seqs) >= 0.85 * len(bot_seqs)
    assert len(detected_seqs & non_bot_seqs) <= 0.15 * len(non_bot_seqs)
