"""Test graph algorithms and network analytics against Python reference implementations."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from channelmart.analytics import networks
from channelmart.operators.graphs import connected_components
from channelmart.queries.snapshot import read_posts
from tests.helpers import collect_in_order, make_posts, values

EDGE_CASE_POSTS = [
    ("A", "@b @B @b@c"),
    ("a", "mail@b.example @a @unknown @"),
    ("b", "@c @A"),
    ("c", None),
    ("with space", "@c @ሰላም"),
    ("d", "@d"),
]


@pytest.fixture(params=["odd", "usual"])
def staged(spark, data_dir, request):
    """Return staged posts and a seed channel for graph traversal."""
    if request.param == "usual":
        return read_posts(spark, f"{data_dir}/sf0.01"), "zelvorapharmahub"
    return (
        make_posts(
            spark, ({"channel_name": c, "message_text": t} for c, t in EDGE_CASE_POSTS)
        ),
        "a",
    )


def mention_graph(posts_df):
    rows = [
        (c.lower(), t or "")
        for c, t in collect_in_order(posts_df, "channel_name", "message_text")
    ]
    edges = Counter(
        (channel, handle)
        for channel, text in rows
        for handle in {
            mention.lower() for mention in re.findall(r"@(\w+)", text, re.ASCII)
        }
    )
    return {channel for channel, _ in rows}, edges


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(400), 400)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 800)), (1000, 1000)]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "source int, target int")
    )
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([999, *range(500, 800)], 500)
        | {1000: 1000}
    )
    assert values(components_df, "node", "component") == sorted(expected.items())


def test_channel_influence_matches_pagerank(staged):
    nodes, mentions = mention_graph(staged[0])
    edges = {
        (a, b): weight for (a, b), weight in mentions.items() if a != b and b in nodes
    }
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in edges.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {
            node: 0.15 / len(nodes) + 0.85 * mass
            for node, mass in contributions.items()
        }

    in_degree = Counter(target for _, target in edges)
    expected = [
        (node, pytest.approx(ranks[node], rel=1e-12), in_degree[node])
        for node in sorted(nodes)
    ]
    assert values(networks.channel_influence(staged[0])) == expected


def test_channel_discovery_matches_breadth_first_search(staged):
    nodes, edges = mention_graph(staged[0])
    visited, hops = {staged[1]: (0, None)}, 0
    while frontier_edges := sorted(
        (a, b) for a, b in edges if a in visited and b not in visited
    ):
        hops += 1
        for source, target in frontier_edges:
            visited.setdefault(target, (hops, source))
    expected = sorted(
        (node, *hop_info, node in nodes) for node, hop_info in visited.items()
    )
    assert values(networks.channel_discovery_hops(*staged)) == expected


def test_channel_discovery_has_no_depth_limit(spark):
    chain_df = make_posts(
        spark,
        (
            {"channel_name": f"c{n}", "message_text": f"@c{n + 1} @c0"}
            for n in range(20)
        ),
    )
    assert values(networks.channel_discovery_hops(chain_df, "C0"), "hops") == list(
        range(21)
    )
