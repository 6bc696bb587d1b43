"""Test the graph and similarity operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablewright.operators import graph
from tablewright.operators.similarity import find_near_duplicates
from tablewright.sources.scratch import materialize
from tests.comparison import assert_rows


def _make_groups(include_large: bool) -> list[list[int]]:
    """Build small random groups, a chain, an isolated pair and a singleton.

    If ``include_large`` is set, also add large overlapping groups.
    """
    rng = random.Random(7)
    groups = [rng.sample(range(330), rng.randint(1, 4)) for _ in range(120)]
    groups += [[i, i + 1] for i in range(1000, 1004)] + [[-2, -1], [-2, -1], [2**40]]
    if include_large:
        groups += [
            list(range(200)),
            list(range(200)),
            list(range(150, 300)),
            list(range(0, 330, 4)),
        ]
    return groups


def _build_adjacency(groups) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for members in groups:
        for member in members:
            neighbours[member] |= set(members) - {member}
    return neighbours


def _distances(neighbours, source: int) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for member in queue:
        for peer in neighbours[member] - distances.keys():
            distances[peer] = distances[member] + 1
            queue.append(peer)
    return distances


def _group_by_label(labels_df) -> set[frozenset]:
    members_by_label = defaultdict(set)
    for member, label in labels_df.collect():
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def test_long_chain_forms_one_connected_component(spark):
    memberships_df = spark.range(3000).selectExpr(
        "id AS group", "explode(array(id, id + 1)) AS member"
    )
    sizes_df = (
        graph.connected_components(memberships_df)
        .groupBy("component")
        .count()
        .select("count")
    )
    assert_rows(sizes_df, [(3001,)])


def test_detects_planted_communities_despite_bridges_and_large_group(table):
    rng = random.Random(3)
    communities = [range(start, start + 8) for start in range(0, 80, 8)]
    groups = [rng.sample(community, 4) for community in communities for _ in range(25)]
    groups += [[community[0], (community[0] + 9) % 80] for community in communities] + [
        range(80)
    ]
    rows = [
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    labels_df = graph.label_communities(
        materialize(table(rows, "group long, member long"))
    )
    assert _group_by_label(labels_df) == set(map(frozenset, communities))


def test_label_propagation_converges(table):
    rng = random.Random(4)
    rows = {
        (i, (i // 3 + rng.randrange(12)) % 300) for i in range(900) for _ in range(4)
    }
    memberships_df = materialize(table(rows, "group long, member long"))
    labels_df = graph.label_communities(memberships_df).toDF("member", "label")
    votes_df = memberships_df.join(labels_df, "member").withColumn("weight", F.lit(1))
    assert_rows(graph.next_labels(memberships_df, votes_df), labels_df.collect())


def test_oscillating_labels_are_merged(table, monkeypatch):
    iterations = [
        [(1, 0), (2, 0)],
        [(1, 7), (2, 8)],
        [(1, 8), (2, 7)],
        [(1, 7), (2, 8)],
    ]
    label_dfs = (table(labels, "member long, label long") for labels in iterations)
    monkeypatch.setattr(graph, "next_labels", lambda *_: next(label_dfs))
    memberships_df = table([(0, 1), (0, 2)], "group long, member long")
    assert_rows(graph.label_communities(memberships_df), [(1, 7), (2, 7)])


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_finds_near_duplicates_regardless_of_edit_position(table):
    rng, alphabet = random.Random(5), "ab é😀"

    def apply_random_edits(word: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    lengths = (0, 1, 2, 8, 9, 10, 11, 12, 19, 20, 21, 30, 64)
    words = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    words += [apply_random_edits(word) for word in words for _ in range(12)]
    rows = [(i, word, "xxy"[i % 3]) for i, word in enumerate(words)]
    expected = [
        (a[0], b[0], distance)
        for a, b in combinations(rows, 2)
        if a[2] == b[2] and (distance := _edit_distance(a[1], b[1])) <= 2
    ]
    assert len(expected) > 300
    assert_rows(
        find_near_duplicates(table(rows, "id long, text string, block string")),
        expected,
    )


def test_finds_near_duplicates_in_large_block_with_common_tokens(spark):
    name = F.concat(
        F.lit("the county "),
        F.md5(F.col("id").cast("string")).substr(1, 12),
        F.lit(" field"),
    )
    texts_df = spark.range(5_000).select(
        "id", name.alias("text"), F.lit("one").alias("block")
    )
    variant_df = texts_df.filter("id = 7").selectExpr("-1L", "text || 's'", "block")
    assert_rows(find_near_duplicates(texts_df.union(variant_df)), [(-1, 7, 1)])
