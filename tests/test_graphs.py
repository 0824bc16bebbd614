"""Tests that compare the iterative graph algorithms with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from pagetide.analytics import networks, redirects
from pagetide.operators.graphs import connected_components, follow_pointers, page_rank
from pagetide.sources.exports import read_export
from tests.builders import make_event, to_dataframe
from tests.compare import collect_rows, sorted_rows


def exact_page_rank(nodes: list, weights: dict, damping: float = 0.85) -> dict:
    """Compute exact PageRank scores by solving the linear system."""
    matrix = np.array(
        [[weights.get((source, target), 0) for source in nodes] for target in nodes],
        float,
    )
    matrix[:, matrix.sum(axis=0) == 0] = 1
    matrix /= matrix.sum(axis=0)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damping * matrix, teleport))
    )


def test_follow_pointers_handles_long_chains_and_cycles(spark):
    rng = random.Random(3)
    pointers = {node: node + 1 for node in range(300)}
    pointers |= {node: rng.randrange(1000, 1210) for node in range(1000, 1200)}
    pointers |= {2000: 2000, 2001: 2000} | {
        3000 + node: 3000 + (node + 1) % 64 for node in range(64)
    }

    def resolve_chain(node: int) -> tuple:
        current = node
        for hops in range(1, len(pointers) + 1):
            current = pointers[current]
            if current not in pointers:
                return node, current, hops
        return node, None, None

    resolved = follow_pointers(
        to_dataframe(spark, pointers.items(), "node BIGINT, target BIGINT")
    )
    assert sorted_rows(resolved) == [resolve_chain(node) for node in sorted(pointers)]


def test_connected_components_on_shuffled_chain_star_and_random_graph(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(-100, 100), 200)))
    edges += [(900, leaf) for leaf in range(500, 600)]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(140)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    labels = connected_components(
        to_dataframe(spark, [*edges, *edges[:9], (5000, 5000)], "a BIGINT, b BIGINT")
    )
    assert sorted_rows(labels, "node", "component") == sorted(
        (node, min(members)) for node, members in components.items()
    )


@pytest.mark.parametrize(
    "weights", [{}, {("a", "b"): 3, ("b", "a"): 1, ("c", "a"): 1, ("c", ""): 5}]
)
def test_page_rank_with_dangling_nodes_and_cycle(spark, weights):
    nodes = ["", "a", "b", "c", "lonely"]
    edges = to_dataframe(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source STRING, target STRING, weight INT",
    )
    scores = page_rank(to_dataframe(spark, zip(nodes), "node STRING"), edges)
    assert dict(collect_rows(scores)) == pytest.approx(
        exact_page_rank(nodes, weights), abs=1e-9
    )


def test_domain_pagerank_matches_brute_force(spark, awkward_export):
    events = read_export(spark, awkward_export, "page_log")
    paths = defaultdict(list)
    for *_, user, domain in sorted_rows(
        events.where("NOT user_is_bot"), "created_at", "seq", "user_id", "domain"
    ):
        paths[user].append(domain)
    transitions = Counter(
        (a, b) for path in paths.values() for a, b in pairwise(path) if a != b
    )
    domains = sorted({domain for path in paths.values() for domain in path})

    def count_transitions(domain: str, endpoint_index: int) -> int:
        return sum(
            count
            for edge, count in transitions.items()
            if edge[endpoint_index] == domain
        )

    result = sorted_rows(networks.compute_domain_pagerank(events))
    assert [row[:3] for row in result] == [
        (domain, count_transitions(domain, 1), count_transitions(domain, 0))
        for domain in domains
    ]
    assert {row[0]: row[3] for row in result} == pytest.approx(
        exact_page_rank(domains, transitions), abs=1e-9
    )


def test_redirects_resolve_against_latest_page_in_same_domain(spark):
    pages = [
        ("A", "B"),
        ("B", "C"),
        ("C", "A"),
        ("C", None),
        ("D", "Elsewhere"),
        ("E", "E"),
        ("F", "E"),
    ]
    rows = [
        make_event(
            seq, page_title=title, comment=f"Redirect to [[{target}]]" if target else ""
        )
        for seq, (title, target) in enumerate(pages)
    ]
    rows.append(make_event(99, domain="de", page_title="Elsewhere"))
    assert sorted_rows(
        redirects.resolve_redirects(to_dataframe(spark, rows)).drop("domain")
    ) == [
        ("A", "resolved", "C", 2),
        ("B", "resolved", "C", 1),
        ("D", "broken", "Elsewhere", 1),
        ("E", "loop", None, None),
        ("F", "loop", None, None),
    ]
