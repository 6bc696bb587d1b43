"""Tests for label propagation when the edge table is too large to broadcast."""

import random

import pytest

from tablewright.operators import graph
from tablewright.operators.sieve import prefilter_by_keys
from tablewright.sources.scratch import materialize
from tests.comparison import assert_rows, find_shuffles


def test_later_iterations_recount_only_neighbors_of_changed_nodes(table, monkeypatch):
    rng = random.Random(4)
    rows = {
        (i, (i // 3 + rng.randrange(12)) % 300) for i in range(900) for _ in range(4)
    }
    rows |= {(i // 2, i) for i in range(2000, 40_000)}
    edges = materialize(table(rows, "group long, member long"))
    expected = graph.label_communities(edges).collect()

    vote_counts = []
    original_most_voted = graph._most_voted

    def spy_most_voted(votes, voter):
        vote_counts.append(votes.count())
        return original_most_voted(votes, voter)

    monkeypatch.setattr(graph, "_most_voted", spy_most_voted)
    monkeypatch.setattr(graph, "is_broadcast", lambda _: False)
    assert_rows(graph.label_communities(edges), expected)
    assert len(vote_counts) > 6
    assert max(vote_counts[4:]) < len(rows) / 10


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_prefilter_keeps_all_rows_of_matching_keys_without_shuffle(
    spark, table, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    settings({"spark.sql.adaptive.enabled": "false"})
    edges = spark.range(3000).selectExpr(
        "nullif(string(id div 3), '0') AS group", "id AS member"
    )
    filtered = prefilter_by_keys(
        edges, materialize(table([("7",), (None,)], "group string")), "group"
    )
    assert not find_shuffles("member", [filtered])
    group_sizes = dict(filtered.groupBy("group").count().collect())
    assert (
        {"7", None} <= group_sizes.keys()
        and set(group_sizes.values()) == {3}
        and len(group_sizes) < 20
    )
