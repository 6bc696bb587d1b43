"""Format chat logs as training text, keeping only the longest snapshot of each conversation.

Logs often store a new snapshot of a conversation after every turn. Each conversation prefix gets a
rolling hash, and an anti-join drops conversations whose full hash matches a proper prefix of
another. Identical conversations are deduplicated, keeping the lowest id. Up to that point only
hashes are shuffled, and no Python runs on the executors.

The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. A null role defaults to
``unknown``, null text to an empty string and a null turn to -1. Duplicate rows count once. Distinct
rows with the same turn number are all kept, ordered by hash. Rows with a null ``conv_id`` form one
conversation. Only the relative order of turn numbers matters. Texts are never truncated, other
columns are ignored, and empty input produces empty output.

A typical conversation is hashed within a single row. For very long conversations, the same rolling
hashes are computed across ranges of turns, with identical results. Retained text is shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.expressions import prefix_scan
from tablewright.operators.joins import lookup, union_all
from tablewright.operators.ordering import compute_range_bounds, with_earlier
from tablewright.operators.sieve import build_bitmap_predicate
from tablewright.session import is_broadcast
from tablewright.sources.scratch import materialize

# The rolling hash is four sums. Each turn adds a 32-bit hash of its content and position to each.
PREFIX_HASH_COLUMNS = ("hash_0", "hash_1", "hash_2", "hash_3")
# Conversations with more rows than this are hashed across multiple tasks.
TURNS_HASHED_AT_ONCE = 1024


@dataclass(frozen=True)
class Template:
    """Chat template for a turn, ChatML by default. ``opening`` has a ``%s`` for the role."""

    opening: str = "<|im_start|>%s\n"
    closing: str = "<|im_end|>\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"

    def defused(self, value: Column) -> Column:
        """Escape template markers by inserting a space, so the value cannot inject a new turn."""
        return reduce(
            lambda acc, marker: F.replace(
                acc, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
            ),
            self.markers,
            value,
        )


def _tidied(turns: DataFrame) -> DataFrame:
    """Fill nulls and add the sort key ``place``: the turn number plus a fractional content hash."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(-1)).cast(
        "decimal(19, 0)"
    )
    content_hash = F.pmod(F.xxhash64(role, text), F.lit(10**18)).cast("decimal(18, 0)")
    sort_key = (turn_number + content_hash * F.expr("1e-18BD")).alias("place")
    return turns.select("conv_id", sort_key, role.alias("role"), text.alias("text"))


def _turn_digest() -> Column:
    return F.unhex(F.md5(F.concat(F.md5("role"), "text"))).alias("digest")


def _rolling_hash_term(name: str, digest: Column, position: Column) -> Column:
    """Return a turn's contribution to one component of the rolling hash."""
    return F.shiftright(F.xxhash64(F.lit(name), position.cast("long"), digest), 32)


class _ShortChats:
    """Hashes conversations with a non-null id and few enough turns to fit one row and one part.

    ``wholes`` holds the full hash per ``conv_id``; ``prefixes`` holds all proper prefix hashes.
    """

    def __init__(self, turns: DataFrame):
        def hash_terms(name: str) -> Column:
            return F.transform(
                "digests", lambda digest, i: _rolling_hash_term(name, digest, i)
            )

        def sum_terms(name: str) -> Column:
            return F.aggregate(
                hash_terms(name), F.lit(0).cast("long"), lambda acc, term: acc + term
            )

        digests = F.sort_array(F.collect_set(F.struct("place", _turn_digest())))[
            "digest"
        ]
        conversations = turns.groupBy("conv_id").agg(digests.alias("digests"))
        prefix_hashes = F.arrays_zip(
            *(prefix_scan(hash_terms(name)).alias(name) for name in PREFIX_HASH_COLUMNS)
        )
        self._tidied = turns
        self.wholes = conversations.select(
            "conv_id", *(sum_terms(name).alias(name) for name in PREFIX_HASH_COLUMNS)
        )
        self.prefixes = conversations.select(
            F.inline(F.slice(prefix_hashes, 1, F.size("digests") - 1))
        )

    def turns_of(self, conversations: DataFrame) -> DataFrame:
        """Return the turns of the given conversations, with ``n_copies`` and ``part`` columns."""
        turns = self._tidied
        if not is_broadcast(conversations):
            turns = turns.filter(
                build_bitmap_predicate(conversations, F.col("conv_id"))
            )
        return turns.join(conversations, "conv_id").withColumn(
            "part", F.lit(0).cast("long")
        )


class _LongChats:
    """Like ``_ShortChats``, but range-partitions turns to handle conversations of any length."""

    def __init__(self, turns: DataFrame, trained_role: str, part_turns: int | None):
        is_answer = (F.col("role") == trained_role).alias("is_answer")
        digests = materialize(
            turns.select("conv_id", "place", _turn_digest(), is_answer).distinct()
        )
        range_bounds = compute_range_bounds(digests, F.col("place"))
        scan_preceding = partial(
            with_earlier, key="conv_id", order="place", cuts=range_bounds
        )
        count_exprs = {"position": F.lit(1)}
        lag_exprs = {"follows_answer": F.col("is_answer")}
        indexed_turns = materialize(
            scan_preceding(digests, sums=count_exprs, lasts=lag_exprs)
        )
        terms = {
            name: _rolling_hash_term(name, F.col("digest"), F.col("position"))
            for name in PREFIX_HASH_COLUMNS
        }
        hash_sums = (F.sum(term).alias(name) for name, term in terms.items())
        self.wholes = indexed_turns.groupBy("conv_id").agg(*hash_sums)
        self.prefixes = scan_preceding(indexed_turns, sums=terms, lasts={}).select(
            *terms
        )

        exchange_start = F.when(
            F.col("follows_answer") & ~F.col("is_answer"), F.col("position")
        )
        exchanges = scan_preceding(
            indexed_turns, sums={}, lasts={"opening": exchange_start}
        )
        self._exchanges = exchanges.withColumn(
            "opening", F.coalesce(exchange_start, "opening", F.lit(0))
        )
        self._tidied, self._part_turns = turns, part_turns

    def turns_of(self, conversations: DataFrame) -> DataFrame:
        if self._part_turns is None:
            return lookup(self._tidied, conversations, ["conv_id"]).withColumn(
                "part", F.lit(0).cast("long")
            )
        part = F.floor(F.col("opening") / self._part_turns).alias("part")
        parts = lookup(
            self._exchanges.select("conv_id", "place", part), conversations, ["conv_id"]
        )
        return lookup(self._tidied, parts, ["conv_id", "place"])


def _split_by_length(
    turns: DataFrame, trained_role: str, part_turns: int | None
) -> list[_ShortChats | _LongChats]:
    """Split conversations by length without shuffling turns. A few short ones may count as long."""
    max_rows = min(part_turns or TURNS_HASHED_AT_ONCE, TURNS_HASHED_AT_ONCE)
    row_counts = turns.groupBy("conv_id").count()
    long_ids = materialize(
        row_counts.filter((F.col("count") > max_rows) | F.isnull("conv_id"))
    )
    if long_ids.isEmpty():
        return [_ShortChats(turns)]
    is_long = build_bitmap_predicate(long_ids, F.col("conv_id"))
    long_chats = _LongChats(turns.filter(is_long), trained_role, part_turns)
    return [_ShortChats(turns.filter(~is_long)), long_chats]


def _find_maximal_conversations(
    full_hashes: DataFrame, prefix_hashes: DataFrame
) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` per distinct conversation that is not a proper prefix."""
    deduplicated = full_hashes.groupBy(*PREFIX_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return deduplicated.join(
        prefix_hashes.distinct(), list(PREFIX_HASH_COLUMNS), "left_anti"
    ).drop(*PREFIX_HASH_COLUMNS)


def format_chats(
    turns: DataFrame, template: Template = Template(), part_turns: int | None = None
) -> DataFrame:
    """Return ``n_copies``, ``n_turns``, ``text`` and ``loss_spans`` per maximal conversation.

    Loss spans are code point offsets covering the trained role's messages and closing markers.

    By default each conversation is one row with ``part`` 0, so it must fit in a single task. If
    ``part_turns`` is set, it is split into parts of roughly that many turns, only at exchange
    boundaries: a new part starts at the first turn after an answer, so an answer is never
    separated from its prompt.
    """
    groups = _split_by_length(_tidied(turns), template.trained_role, part_turns)
    full_hashes = union_all([chats.wholes for chats in groups])
    maximal_chats = materialize(
        _find_maximal_conversations(
            full_hashes, union_all([chats.prefixes for chats in groups])
        )
    )
    formatted_turn = F.struct(
        "place",
        F.format_string(template.opening, template.defused(F.col("role"))).alias(
            "head"
        ),
        F.concat(template.defused(F.col("text")), F.lit(template.closing)).alias(
            "body"
        ),
        (F.col("role") == template.trained_role).alias("trained"),
    )
    sorted_turns = F.sort_array(F.collect_set(formatted_turn)).alias("turns")
    group_keys = ("conv_id", "part", "n_copies")
    parts = union_all(
        [
            chats.turns_of(maximal_chats).groupBy(*group_keys).agg(sorted_turns)
            for chats in groups
        ]
    )

    def build_loss_span(turn: Column, end: Column) -> Column:
        start = end - F.length(turn["body"])
        return F.when(turn["trained"], F.struct(start.alias("start"), end.alias("end")))

    texts = F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"]))
    end_offsets = prefix_scan(F.transform(texts, lambda text: F.length(text)))
    return parts.select(
        "conv_id",
        "part",
        "n_copies",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(texts, "").alias("text"),
        F.array_compact(F.zip_with("turns", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )
