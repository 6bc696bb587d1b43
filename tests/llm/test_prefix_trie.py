"""All conversations in this module are synthetic test data."""

from collections import Counter
from hashlib import md5
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import count_min, prefix_trie, queries
from tests.comparison import assert_rows, plan_of, recorded_writes, find_shuffles
from tests.llm import plain

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def to_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, 3 * turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]


def make_branching_conversations() -> dict:
    """Generate conversations that duplicate, extend or diverge from each other; a third are identical."""
    rng = Random(0)
    messages = [
        ("user", "é"),
        ("user", "bb"),
        ("assistant", "é"),
        ("", ""),
        ("use", "ré"),
    ]
    conversations = [
        rng.choices(messages, [8, 2, 2, 1, 1], k=rng.randint(0, 9)) for _ in range(400)
    ]
    conversations += [messages[:3]] * 200 + [
        messages * 30,
        messages * 20 + messages[::-1],
    ]
    return dict(
        zip(rng.sample(range(-(10**6), 10**6), len(conversations)), conversations)
    )


@pytest.mark.parametrize("most_bytes", [0, 2**20])
def test_merged_sketch_never_underestimates(table, monkeypatch, most_bytes):
    monkeypatch.setattr(count_min, "SHARD_DIGESTS", 300)
    counts = Counter(
        {md5(b"%d" % i).digest(): 1 + (i % 9 == 0) * (i % 4) for i in range(5000)}
    )
    digests_df = table(zip(counts.elements()), "digest binary").repartition(5)
    sketch = count_min.build_summary(digests_df, counts.total(), most_bytes)
    estimates = sketch.estimate(pa.array([b"skipped, 16 long", *counts])[1:])
    errors = estimates - np.minimum(list(counts.values()), 2)
    assert errors.min() == 0 and (errors.mean() < 0.02) == (most_bytes > 0)


def test_size_limited_summary_still_identifies_unique_digests(table, monkeypatch):
    monkeypatch.setattr(count_min, "SHARD_DIGESTS", 10_000)
    distinct_digests = [md5(b"%d" % i).digest() for i in range(200_000)]
    rows = distinct_digests + distinct_digests[:500] + distinct_digests[:1] * 100_000
    summary = count_min.build_summary(
        table(zip(rows), "digest binary"), len(rows), most_bytes=4096
    )
    estimates = summary.estimate(pa.array(distinct_digests))
    assert summary.bits.nbytes == 4096
    assert (estimates[:500] == 2).all() and (estimates[500:] == 1).mean() > 0.999


@pytest.mark.parametrize("is_cramped", [False, True])
def test_nodes_match_reference_trie(table, with_clashes, monkeypatch, is_cramped):
    conversations = make_branching_conversations()
    options = {}
    if is_cramped:
        monkeypatch.setattr(prefix_trie, "RANGE_TURNS", 7)
        conversations |= {
            10**7 + i: [("user", f"{i} {turn}") for turn in range(9)]
            for i in range(300)
        }
        options = {"sketch_bytes": 0}
    turns_df = with_clashes(
        table(
            Random(1).sample(
                to_turn_rows(conversations), len(to_turn_rows(conversations))
            ),
            TURN_SCHEMA,
        )
    )
    trie = prefix_trie.build_trie(
        turns_df, table(zip(conversations), "conv_id long"), **options
    )
    assert_rows(queries.trie_report(trie), plain.build_trie_nodes(conversations))


def test_conversations_can_be_reconstructed_from_trie(table):
    conversations = {
        conv_id: messages
        for conv_id, messages in make_branching_conversations().items()
        if messages
    }
    turns_df = table(to_turn_rows(conversations), TURN_SCHEMA)
    trie = prefix_trie.build_trie(turns_df)
    nodes = {
        bytes(row.node): row
        for row in prefix_trie.with_texts(trie.nodes, turns_df).collect()
    }

    def get_path(node) -> list[tuple]:
        return (
            [*get_path(nodes[bytes(node.parent)]), (node.role, node.text)]
            if node.depth
            else []
        )

    assert {
        conv_id: get_path(nodes[bytes(node)]) for conv_id, node in trie.ends.collect()
    } == conversations


def test_prefixes_of_typical_length_conversations_need_one_shuffle(table, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    with recorded_writes() as written_dfs:
        prefix_trie.build_trie(
            table(to_turn_rows(make_branching_conversations()), TURN_SCHEMA)
        )
    prefixes_df = next(df for df in written_dfs if "node" in df.columns)
    assert len(find_shuffles("conv_id", [prefixes_df])) == 1


def test_handles_edge_case_turns(table):
    long_text = "é" * 2_000_000
    rows = [
        (1, -(2**63), "user", long_text),
        (1, None, None, None),
        (1, 2**63 - 1, "a", "z"),
    ]
    rows += [
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (3, 5, "", None),
        (3, 5, "", None),
    ]
    rows += [
        (4, 0, "tied", "x"),
        (4, 0, "tied", "y"),
        (5, 9, "tied", "y"),
        (5, 9, "tied", "x"),
    ]
    prefix = [("", ""), ("user", long_text)]
    tied_turns = [("tied", "x"), ("tied", "y")]
    conversations = {
        1: [*prefix, ("a", "z")],
        2: prefix,
        3: [("", "")] * 2,
        4: tied_turns,
        5: tied_turns,
    }
    report_df = queries.trie_report(prefix_trie.build_trie(table(rows, TURN_SCHEMA)))
    assert_rows(report_df, plain.build_trie_nodes(conversations))


def test_null_id_rows_form_one_conversation_with_lowest_priority(table):
    rows = [(None, 0, "user", "hi"), (None, 1, "user", "more"), (9, 0, "user", "hi")]
    nodes_df = prefix_trie.build_trie(table(rows, TURN_SCHEMA)).nodes
    actual_df = nodes_df.select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "saved_bytes"
    )
    assert_rows(actual_df, [(0, 9, None, 2, 2), (1, 9, 9, 2, 2), (2, None, 9, 1, 0)])


@pytest.mark.parametrize("talks", [{}, {4: [("user", "alone")]}], ids=["none", "one"])
def test_trie_without_shared_prefixes(table, talks):
    report_df = queries.trie_report(
        prefix_trie.build_trie(table(to_turn_rows(talks), TURN_SCHEMA))
    )
    assert_rows(report_df, plain.build_trie_nodes(talks))


def test_conversation_log_texts_and_tails_are_not_shuffled(
    spark, medium_data, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    turns_df = spark.read.parquet(f"{medium_data}/conversations.parquet")
    conversations = {}
    for conv_id, _, role, text in sorted(turns_df.collect()):
        conversations.setdefault(conv_id, []).append((role, text))
    with recorded_writes() as written_dfs:
        trie = prefix_trie.build_trie(turns_df)
    assert not find_shuffles("text", written_dfs) and "Exchange" not in plan_of(
        trie.tails
    )
    assert trie.tails.count() > 2 * trie.grouped.count()
    assert_rows(
        queries.shared_prefixes(spark, medium_data),
        plain.build_trie_nodes(conversations),
    )
