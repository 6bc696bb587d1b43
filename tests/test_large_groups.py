"""Test that large groups with little overlap give exact results without pairwise expansion."""

import random
from collections import defaultdict

import pytest

from tablewright.operators import graph
from tablewright.sources.scratch import materialize
from tests.comparison import assert_rows, recorded_writes


@pytest.fixture(scope="module")
def network(table):
    """Build sparsely overlapping large groups that all share three members, plus small groups."""
    rng = random.Random(11)
    groups = [[*rng.sample(range(3, 1500), 90), 0, 1, 2] for _ in range(7)]
    groups += [rng.sample(range(1500), rng.randint(1, 4)) for _ in range(200)]
    groups += [rng.sample(group, 3) for group in groups[:7] for _ in range(4)] + [
        [0, 1]
    ] * 3
    rows = [
        (i, member, 2000 + i % 4)
        for i, members in enumerate(groups)
        for member in members
    ]
    return groups, materialize(table(rows, "group long, member long, year long"))


def _build_adjacency(groups) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for members in groups:
        for member in members:
            neighbours[member] |= set(members) - {member}
    return neighbours


def test_pagerank_avoids_pairwise_expansion_of_large_groups(network):
    groups, memberships_df = network
    neighbours = _build_adjacency(groups)
    num_nodes = len(neighbours)
    scores = dict.fromkeys(neighbours, 1 / num_nodes)
    for _ in range(7):
        contributions = dict.fromkeys(neighbours, 0.0)
        for member, peers in neighbours.items():
            for peer in peers or neighbours:
                contributions[peer] += scores[member] / len(peers or neighbours)
        scores = {
            member: 0.15 / num_nodes + 0.85 * contributions[member]
            for member in neighbours
        }
    with recorded_writes() as writes:
        ranks_df = graph.pagerank(memberships_df.drop("year"), iterations=7)
    assert_rows(ranks_df, scores.items())
    (adjacency_df,) = (df for df in writes if {"degree", "peers"} <= set(df.columns))
    assert (
        adjacency_df.selectExpr("sum(size(peers))").first()[0]
        < 5 * memberships_df.count()
    )
    assert sum("score" in df.columns for df in writes) == 1
