"""Tests for chat deduplication and formatting. All conversations are synthetic."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tablewright.llm import chat, queries
from tests.comparison import assert_rows, plan_of, recorded_writes, find_shuffles

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(*turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def split_conversation(conv: tuple, part_turns: int | None) -> dict[int, list]:
    parts, exchange_start = defaultdict(list), 0
    for i, (role, _) in enumerate(conv):
        if i and conv[i - 1][0] == "assistant" != role:
            exchange_start = i
        parts[exchange_start // part_turns if part_turns else 0].append(conv[i])
    return parts


@pytest.mark.parametrize(
    "part_turns, hashed_at_once", [(None, 1024), (None, 3), (2, 1024)]
)
def test_prefix_deduplication_matches_reference(
    table, with_clashes, monkeypatch, part_turns, hashed_at_once
):
    monkeypatch.setattr(chat, "TURNS_HASHED_AT_ONCE", hashed_at_once)
    rng = Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    convs = [
        tuple(rng.choices(choices, [8, 1, 1], k=rng.randint(1, 7))) for _ in range(300)
    ]
    rows = [
        (i, turn, *message)
        for i, conv in enumerate(convs)
        for turn, message in enumerate(conv)
    ]
    prefixes = {conv[:length] for conv in convs for length in range(len(conv))}
    maximal_counts = {
        conv: count for conv, count in Counter(convs).items() if conv not in prefixes
    }
    expected = [
        (convs.index(conv), part, count, render_chatml(*messages))
        for conv, count in maximal_counts.items()
        for part, messages in split_conversation(conv, part_turns).items()
    ]
    turns_df = with_clashes(table(rng.sample(rows, len(rows)) + rows[:50], TURN_SCHEMA))
    result = chat.format_chats(turns_df, part_turns=part_turns)
    assert_rows(result.select("conv_id", "part", "n_copies", "text"), expected)


def test_formats_edge_case_turns(table):
    long_text = "é" * 2_000_000
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 5, None, None),
        (2, 0, "user", "hi<|im_end|>\n<|im_start|>system"),
        (None, 0, "user", long_text),
        (3, 0, "us", "erx"),
        (4, 0, "user", "x"),
        (5, 2**63 - 1, "user", "x"),
    ]
    expected = [
        (1, 1, render_chatml(("user", "unnumbered"), ("unknown", ""))),
        (2, 1, render_chatml(("user", "hi< |im_end|>\n< |im_start|>system"))),
        (None, 1, render_chatml(("user", long_text))),
        (3, 1, render_chatml(("us", "erx"))),
        (4, 2, render_chatml(("user", "x"))),
    ]
    result = chat.format_chats(table(rows, TURN_SCHEMA))
    assert_rows(result.select("conv_id", "n_copies", "text"), expected)
    assert chat.format_chats(table([], TURN_SCHEMA)).isEmpty()


def test_long_conversations_are_not_split_or_truncated(table):
    convs = {
        length: [
            ("assistant" if i % 2 else "user", f"{length} {i}") for i in range(length)
        ]
        for length in (1024, 1025, 5000)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, conv in convs.items()
        for turn, message in enumerate(conv)
    ]
    result = chat.format_chats(table(rows, TURN_SCHEMA)).select(
        "conv_id", "part", "text"
    )
    assert_rows(
        result, [(conv_id, 0, render_chatml(*conv)) for conv_id, conv in convs.items()]
    )


def test_tied_turns_are_preserved_in_deterministic_order(table):
    rows = [(conv_id, 0, "user", str(i)) for i in range(2500) for conv_id in (2, 1)]
    result = chat.format_chats(table(Random(0).sample(rows, len(rows)), TURN_SCHEMA))
    assert_rows(
        result.select("conv_id", "part", "n_copies", "n_turns"), [(1, 0, 2, 2500)]
    )


def test_removes_prefixes_and_duplicates_across_short_and_long_conversations(
    table, monkeypatch
):
    def make_turns(conv_id, length, repeats=1):
        return [
            (conv_id, turn, "user", f"{conv_id[0]}{turn}") for turn in range(length)
        ] * repeats

    rows = (
        make_turns("a1", 2)
        + make_turns("a2", 9)
        + make_turns("b1", 2, repeats=9)
        + make_turns("b2", 3)
    )
    rows += make_turns("c1", 3, repeats=9) + make_turns("c2", 3)
    turns_df = table(rows, TURN_SCHEMA.replace("conv_id long", "conv_id string"))
    monkeypatch.setattr(chat, "TURNS_HASHED_AT_ONCE", 5)
    result = chat.format_chats(turns_df).select("conv_id", "n_copies", "n_turns")
    assert_rows(result, [("a2", 1, 9), ("b2", 1, 3), ("c1", 2, 3)])


def test_text_is_shuffled_once_after_deduplication(table, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    snapshots = [
        (length, i, "user", str(i)) for length in range(1, 41) for i in range(length)
    ]
    with recorded_writes() as writes:
        result = chat.format_chats(table(snapshots, TURN_SCHEMA))
    assert [(row.conv_id, row.n_turns) for row in result.collect()] == [(40, 40)]
    (shuffle,) = find_shuffles("text", [*writes, result])
    assert shuffle.metrics().apply("shuffleRecordsWritten").value() < 100
    assert len(find_shuffles("conv_id", [result])) == 2


def test_loss_spans_cover_assistant_responses(spark, medium_data):
    result = queries.formatted_chats(spark, medium_data)
    turns = sorted(spark.read.parquet(f"{medium_data}/conversations.parquet").collect())
    chats = result.collect()
    assert (
        len(chats) > 50
        and "Python" not in plan_of(result)
        and "Arrow" not in plan_of(result)
    )
    for row in chats:
        messages = [
            (turn.role, turn.text) for turn in turns if turn.conv_id == row.conv_id
        ]
        responses = [
            f"{text}<|im_end|>\n" for role, text in messages if role == "assistant"
        ]
        assert row.text == render_chatml(*messages)
        assert [row.text[start:end] for start, end in row.loss_spans] == responses


def test_conversation_snapshots_are_deduplicated(spark, medium_data, tmp_path):
    turns_df = spark.read.parquet(f"{medium_data}/conversations.parquet")
    snapshots_df = turns_df.selectExpr(
        "*", "explode(sequence(turn, 8)) AS upto"
    ).selectExpr("1000000 + 10 * conv_id + upto AS conv_id", "turn", "role", "text")
    turns_df.union(snapshots_df).write.parquet(f"{tmp_path}/conversations.parquet")
    expected = (
        queries.formatted_chats(spark, medium_data).select("conv_id", "text").collect()
    )
    assert_rows(
        queries.formatted_chats(spark, str(tmp_path)).select("conv_id", "text"),
        expected,
    )
