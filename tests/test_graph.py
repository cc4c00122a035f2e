"""Tests comparing the graph algorithms with single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    to_multiset,
    create_df,
    read_stored_rows,
    parse_tags,
    to_tuples,
)
from threadmill.graph import people, subjects
from threadmill.graph.communities import detect_communities
from threadmill.graph.cores import core_numbers
from threadmill.graph.network import Network, add_group_name_and_size
from threadmill.model import Dump
from threadmill.session import tuned
from threadmill.workspace import run_concurrently


def make_qa_posts(site: str, edges: list[tuple]) -> list[tuple]:
    """Build one question and one answer for each (asker, answerer) edge."""
    posts = []
    for i, (asker, answerer) in enumerate(edges):
        posts.append(
            (site, f"q{i}", "1", None, None, None, asker and str(asker), None, None)
        )
        posts.append(
            (
                site,
                f"a{i}",
                "2",
                f"q{i}",
                None,
                None,
                answerer and str(answerer),
                None,
                None,
            )
        )
    return posts


@pytest.fixture(scope="module")
def posts(sample_dir):
    """Return the sample posts plus synthetic sites with cycles, a clique with a tail, a hub, self-answers and duplicates."""
    cycle_edges = [
        (100 * size + i, 100 * size + (i + 1) % size)
        for size in (2, 3, 7)
        for i in range(size)
    ]
    synthetic_posts = make_qa_posts(
        "rings",
        [
            *cycle_edges,
            (1, 200),
            (1, 300),
            (1, 300),
            (2, 700),
            (5, 5),
            (None, 6),
            ("", 7),
        ],
    )
    synthetic_posts += make_qa_posts(
        "clique", [*combinations(range(1, 8), 2), (7, 8), (8, 9), (9, 8), (9, 10)]
    )
    synthetic_posts += make_qa_posts("hub", [(asker, 1) for asker in range(2, 400)])
    return (
        read_stored_rows(sample_dir, "qa_posts")
        + synthetic_posts
        + synthetic_posts[::5]
    )


def count_edge_weights(posts) -> Counter:
    askers = {(post[0], post[1]): post[6] for post in posts if post[2] == "1"}
    pairs = [
        (post[0], askers.get((post[0], post[3])), post[6])
        for post in set(posts)
        if post[2] == "2"
    ]
    return Counter(
        ((site, a), (site, b)) for site, a, b in pairs if None not in (a, b) and a != b
    )


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def find_connected_components(adjacency: dict) -> list[set]:
    components, unvisited = [], set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        components.append(component)
        unvisited -= component
    return components


def make_dump(spark, posts) -> Dump:
    return Dump.of(posts=create_df(spark, "qa_posts", posts))


def test_pagerank_matches_exact_solution_within_tolerance(spark, posts):
    edge_weights = count_edge_weights(posts)
    expected = {}
    for site in {a[0] for a, _ in edge_weights}:
        user_index = {
            user: i
            for i, user in enumerate(
                u for u in build_adjacency(edge_weights) if u[0] == site
            )
        }
        transitions = np.zeros((len(user_index), len(user_index)))
        for (asker, answerer), weight in edge_weights.items():
            if asker[0] == site:
                transitions[user_index[answerer], user_index[asker]] = weight
        transitions[:, transitions.sum(axis=0) == 0] = 1
        teleport = np.full(len(user_index), 0.15 / len(user_index))
        expected.update(
            zip(
                user_index,
                np.linalg.solve(
                    np.eye(len(user_index))
                    - 0.85 * transitions / transitions.sum(axis=0),
                    teleport,
                ),
            )
        )

    rows = to_tuples(people.expertise_rank(make_dump(spark, posts)))

    assert len(rows) == len(expected)
    assert {(site, user): score for site, user, score in rows} == pytest.approx(
        expected, rel=0.001
    )
    assert sum(score for site, _, score in rows if site == "rings") == pytest.approx(1)


@pytest.mark.parametrize("links_per_batch", [10_000, 5])
def test_connected_components_handle_long_chains(spark, posts, links_per_batch):
    chain_users = random.Random(2).sample(range(1, 2_001), 2_000)
    posts = posts + make_qa_posts("chain", list(zip(chain_users, chain_users[1:])))
    components = find_connected_components(build_adjacency(count_edge_weights(posts)))
    expected = [
        (*user, min(component)[1], len(component))
        for component in components
        for user in component
    ]
    with tuned(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        assert to_multiset(
            people.user_components(make_dump(spark, posts))
        ) == to_multiset(expected)


def expected_core_numbers(posts) -> Counter:
    adjacency = build_adjacency(count_edge_weights(posts))
    remaining, k, expected = set(adjacency), 1, []
    while remaining:
        peeled = {user for user in remaining if len(adjacency[user] & remaining) <= k}
        expected += [(*user, len(adjacency[user]), k) for user in peeled]
        remaining -= peeled
        k += not peeled
    return to_multiset(expected)


def test_core_numbers_match_peeling_algorithm_on_long_chain(spark, posts):
    posts = posts + make_qa_posts(
        "chain", [(user, user + 1) for user in range(1, 2_000)]
    )
    assert to_multiset(
        people.user_core_numbers(make_dump(spark, posts))
    ) == expected_core_numbers(posts)


def test_core_numbers_are_independent_of_block_size(spark):
    rng = random.Random(5)
    posts = make_qa_posts(
        "random", [(rng.randint(1, 25), rng.randint(1, 120)) for _ in range(400)]
    )
    posts += make_qa_posts("clique", [*combinations(range(1, 8), 2), (7, 8), (8, 9)])
    cores_df = core_numbers(
        people.build_answer_network(make_dump(spark, posts)), links_per_block=300
    )
    assert to_multiset(
        cores_df.select("site", "name", "neighbour_count", "core_number")
    ) == expected_core_numbers(posts)


def test_tag_communities_are_connected_with_high_modularity(spark, sample_dir):
    planted_tags = [
        "<a><b><c>",
        "|c|b|a|a|",
        "<x><y><z>",
        "<z><y><x>",
        "<c><x>",
        "<alone>",
        None,
    ]
    posts = read_stored_rows(sample_dir, "qa_posts")
    posts += [
        ("planted", str(i), "1", None, None, None, None, tags, None)
        for i, tags in enumerate(planted_tags)
    ]
    questions = [post for post in set(posts) if post[2] == "1"]
    edge_weights = Counter(
        ((q[0], a), (q[0], b))
        for q in questions
        for a, b in combinations(sorted(parse_tags(q[7])), 2)
    )

    rows = to_tuples(subjects.tag_communities(make_dump(spark, posts)))

    adjacency = build_adjacency(edge_weights)
    volumes = {
        tag: sum(
            edge_weights[tag, other] + edge_weights[other, tag] for other in neighbours
        )
        for tag, neighbours in adjacency.items()
    }
    assert to_multiset(
        ((site, tag), weight) for site, tag, weight, _ in rows
    ) == to_multiset(volumes.items())
    community = {(site, tag): (site, name) for site, tag, _, name in rows}
    intra_adjacency = {
        tag: {other for other in neighbours if community[other] == community[tag]}
        for tag, neighbours in adjacency.items()
    }
    assert all(
        community[tag] == min(component)
        for component in find_connected_components(intra_adjacency)
        for tag in component
    )
    assert {tag: name for site, tag, _, name in rows if site == "planted"} == dict(
        zip("abcxyz", "aaaxxx")
    )

    site_volume = Counter()
    community_volume = Counter()
    for tag, volume in volumes.items():
        site_volume[tag[0]] += volume
        community_volume[community[tag]] += volume
    intra_fraction = sum(
        2 * weight / site_volume[a[0]]
        for (a, b), weight in edge_weights.items()
        if community[a] == community[b]
    )
    expected_fraction = sum(
        (volume / site_volume[site]) ** 2
        for (site, _), volume in community_volume.items()
    )
    assert (intra_fraction - expected_fraction) / len(site_volume) >= 0.6


def test_tag_chain_communities_have_high_modularity_and_are_independent_of_other_sites(
    spark,
):
    chain_edges = [
        ("chain", f"{tag:03}", f"{tag + 1:03}", 100 + tag) for tag in range(399)
    ]
    other_edges = [
        ("other", f"{a:03}", f"{b:03}", 1)
        for a, b in combinations(range(0, 400, 40), 2)
    ]

    def detect_chain_communities(edges) -> dict:
        edges_df = create_df(
            spark, "site string, a string, b string, weight bigint", edges
        )
        communities_df = add_group_name_and_size(
            detect_communities(Network.from_pairs(edges_df, "a", "b", "weight")),
            "community",
            "size",
        )
        return dict(
            communities_df.filter("site = 'chain'")
            .select("name", "community")
            .collect()
        )

    community, with_other_site = run_concurrently(
        spark,
        lambda: detect_chain_communities(chain_edges),
        lambda: detect_chain_communities(other_edges + chain_edges),
    )

    total_weight = sum(edge[3] for edge in chain_edges)
    volumes = Counter()
    for _, a, b, weight in chain_edges:
        volumes.update({community[a]: weight})
        volumes.update({community[b]: weight})
    intra_fraction = (
        sum(weight for _, a, b, weight in chain_edges if community[a] == community[b])
        / total_weight
    )
    assert (
        intra_fraction
        - sum((volume / 2 / total_weight) ** 2 for volume in volumes.values())
        >= 0.85
    )
    assert with_other_site == community
