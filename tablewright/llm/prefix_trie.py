"""Build a prefix trie of conversation turns to measure the savings from prefix sharing.

Every prefix of every conversation gets a 128-bit digest, and a count-min sketch of all digests acts
as a prefilter. An estimate of one proves that a prefix, and so every extension of it, belongs to a
single conversation. These singleton tails are emitted without a further shuffle. Only candidate
shared prefixes are shuffled and grouped exactly, so the sketch saves work without changing results.

There is no level-by-level traversal. Each node is owned by its conversation with the lowest id. A
conversation's branch point is the first node it owns, and it owns all of its nodes below that. Its
contribution to any node's child count, leaf count and savings follows from that branch point, so
each metric is a sum over conversations. Sums are partially aggregated before the shuffle, so a hot
prefix causes no skew. Very long conversations are hashed in ranges of turns. No text is shuffled.

The input columns are an integer ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text
is treated as empty and a null turn sorts first. Rows with the same turn number, including exact
duplicates, are all kept and ordered by digest. Rows with a null ``conv_id`` form one conversation,
whose id sorts last. Texts are never truncated, other columns are ignored, and empty input produces
no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.llm import count_min
from tablewright.operators.joins import semi_join, anti_join, lookup, union_all
from tablewright.operators.ordering import (
    MAX_RANGES,
    compute_range_bounds,
    with_earlier,
)
from tablewright.operators.skew import salted_join
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# The rolling hash is four running sums. A turn adds a 32-bit hash of its digest and depth to each.
HASH_LANES = ("lane_0", "lane_1", "lane_2", "lane_3")
# Conversations with more turns than this are split across several tasks.
RANGE_TURNS = 4096
# Sentinel whose magnitude exceeds that of any turn number.
OUTERMOST = 10**19
# Ids that differ only in this many low bits are collected by the same task.
LISTED_ID_BITS = 16

LAST_TURN_COLUMNS = ("turn_digest", "n_bytes")
NODE_COLUMNS = ("node", "parent", "depth", *LAST_TURN_COLUMNS)
METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes", "n_ends")
COLUMNS = (*NODE_COLUMNS, "conv_id", "parent_conv_id", *METRIC_COLUMNS, "first_end")


class Trie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its final ``node``.

    Each node has its digest ``node``, its ``parent`` digest (null for the root), its ``depth``, and
    the ``turn_digest`` and UTF-8 ``n_bytes`` of its last turn. ``conv_id`` is the lowest id among
    its ``n_convs`` conversations, and ``parent_conv_id`` is the same for its parent. It has
    ``n_children`` children. Its subtree has ``n_leaves`` leaves and saves ``saved_bytes`` over
    storing each conversation separately. ``n_ends`` conversations end at the node, and
    ``first_end`` is the lowest of their ids.

    ``nodes`` is the union of ``tails``, which have one conversation each, and ``grouped``.
    """

    tails: DataFrame
    grouped: DataFrame
    ends: DataFrame

    @property
    def nodes(self) -> DataFrame:
        return self.tails.unionByName(self.grouped)


def _string_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _turn_digest() -> Column:
    return F.unhex(
        F.md5(F.concat(F.md5(_string_or_empty("role")), _string_or_empty("text")))
    ).alias("turn_digest")


def _conv_id() -> Column:
    return F.col("conv_id").cast("long").alias("conv_id")


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Replace texts with digests. ``place`` is the turn number plus a fractional hash tiebreaker."""
    turn_number = F.coalesce(F.col("turn").cast("long"), F.expr(f"-{OUTERMOST}BD"))
    n_bytes = F.octet_length(_string_or_empty("text")).cast("long").alias("n_bytes")
    hashed_turns = turns.select(
        _conv_id(), turn_number.alias("place"), _turn_digest(), n_bytes
    )
    tiebreaker = F.pmod(F.xxhash64("turn_digest"), F.lit(10**17)).cast("decimal(17, 0)")
    return hashed_turns.withColumn(
        "place", F.col("place") + tiebreaker * F.expr("1e-17BD")
    )


def _rolling_hash_term(lane: str, depth: Column) -> Column:
    return F.shiftright(F.xxhash64(F.lit(lane), depth, "turn_digest"), 32)


def _running_sum_terms() -> dict[str, Column]:
    """Return each running sum's term for a turn preceded by ``depth`` turns."""
    terms = {lane: _rolling_hash_term(lane, F.col("depth") + 1) for lane in HASH_LANES}
    return terms | {"total_bytes": F.col("n_bytes")}


def _prefix_sums_single_shuffle(turns: DataFrame) -> DataFrame:
    """Add the count (``depth``), sums and last turn of each row's preceding rows, in one shuffle."""

    def preceding_window(order_col: str) -> WindowSpec:
        window = Window.partitionBy("conv_id").orderBy(order_col)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    numbered = turns.withColumn(
        "depth", F.count("*").over(preceding_window("place"))
    ).drop("place")
    sums = {
        name: F.sum(value).over(preceding_window("depth"))
        for name, value in _running_sum_terms().items()
    }
    last_values = {
        name: F.last(name).over(preceding_window("depth")) for name in LAST_TURN_COLUMNS
    }
    return numbered.withColumns(sums | last_values).fillna(0, list(sums))


def _prefix_sums_by_range(turns: DataFrame, longest: int) -> DataFrame:
    """Like ``_prefix_sums_single_shuffle``, but split long conversations across several tasks."""
    place_bounds = compute_range_bounds(turns, F.col("place"))
    numbered = with_earlier(
        turns, "conv_id", "place", {"depth": F.lit(1)}, {}, place_bounds
    )
    numbered = materialize(numbered.drop("place"))
    stride = max(RANGE_TURNS, longest // MAX_RANGES)
    depth_bounds = [
        float(bound) for bound in range(stride, longest + stride + 1, stride)
    ]
    last_values = {name: F.col(name) for name in LAST_TURN_COLUMNS}
    return with_earlier(
        numbered, "conv_id", "depth", _running_sum_terms(), last_values, depth_bounds
    )


def _prefixes(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one row per conversation prefix, from the empty prefix to the full one (``is_end``).

    A sentinel row is appended to each conversation, and every row summarizes the turns before it.
    """
    hashed_turns = materialize(_hash_turns(turns))
    sources = [hashed_turns] if conv_ids is None else [hashed_turns, conv_ids]
    all_ids = union_all([df.select(_conv_id()) for df in sources])
    sizes, metrics = materialize_with_metrics(
        all_ids.groupBy("conv_id").count(), longest=F.max("count")
    )
    sentinels = sizes.select("conv_id", F.expr(f"{OUTERMOST}BD").alias("place"))
    all_turns = hashed_turns.unionByName(sentinels, allowMissingColumns=True)
    all_turns = all_turns.withColumn("is_end", F.isnull("turn_digest"))

    if (longest := metrics["longest"] or 0) > RANGE_TURNS:
        long_convs = materialize(sizes.filter(F.col("count") > RANGE_TURNS))
        prefix_sums = _prefix_sums_single_shuffle(
            anti_join(all_turns, long_convs, ["conv_id"])
        ).unionByName(
            _prefix_sums_by_range(
                materialize(semi_join(all_turns, long_convs, ["conv_id"])), longest
            )
        )
    else:
        prefix_sums = _prefix_sums_single_shuffle(all_turns)

    def hash_sums(sums: Iterator[Column]) -> Column:
        return F.unhex(F.md5(F.concat_ws(",", *sums)))

    depth = F.col("depth")
    parent = hash_sums(
        F.col(lane) - _rolling_hash_term(lane, depth) for lane in HASH_LANES
    )
    return prefix_sums.withColumns(
        {
            "node": hash_sums(map(F.col, HASH_LANES)),
            "parent": F.when(depth > 0, parent),
            "n_bytes": F.coalesce("n_bytes", F.lit(0)),
        }
    ).select("conv_id", *NODE_COLUMNS, "total_bytes", "is_end")


def _build_singleton_nodes(prefixes: DataFrame) -> DataFrame:
    """Build nodes for single-conversation prefixes that already have ``parent_conv_id`` set."""
    n_ends = F.col("is_end").cast("long")
    metrics = zip(METRIC_COLUMNS, (F.lit(1), 1 - n_ends, F.lit(1), F.lit(0), n_ends))
    nodes = prefixes.withColumns({name: value.cast("long") for name, value in metrics})
    return nodes.withColumn("first_end", F.when(n_ends == 1, F.col("conv_id"))).select(
        *COLUMNS
    )


def _group_candidate_prefixes(candidates: DataFrame) -> DataFrame:
    """Group potentially shared prefixes into nodes and count their conversations."""
    return candidates.groupBy(*NODE_COLUMNS, "total_bytes").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("is_end").alias("n_ends"),
        F.min(F.when(F.col("is_end"), F.col("conv_id"))).alias("first_end"),
    )


def _find_branch_points(
    candidates: DataFrame, groups: DataFrame, heads: DataFrame
) -> DataFrame:
    """Find the depth (``own_depth``) of the first node each conversation owns, if any.

    ``borrowed_bytes`` is the total size of its turns above that node, and ``has_leaf`` is true if
    it owns a leaf node.
    """
    ancestor_bytes_expr = "total_bytes - n_bytes AS borrowed_bytes"
    sources = [
        groups.selectExpr(
            "conv_id", "depth", ancestor_bytes_expr, "n_ends = n_convs AS has_leaf"
        ),
        heads.selectExpr("conv_id", "depth", ancestor_bytes_expr, "true AS has_leaf"),
        candidates.filter("is_end").selectExpr(
            "conv_id",
            "NULL AS depth",
            "total_bytes AS borrowed_bytes",
            "false AS has_leaf",
        ),
    ]
    by_conversation = union_all(sources).groupBy("conv_id")
    return by_conversation.agg(
        F.min("depth").alias("own_depth"),
        F.min("borrowed_bytes").alias("borrowed_bytes"),
        F.bool_or("has_leaf").alias("has_leaf"),
    )


def _subtree_sums(candidates: DataFrame, branch_points: DataFrame) -> DataFrame:
    """Sum per-conversation contributions to each node's child count, leaf count and saved bytes."""
    owns_child = ~F.col("is_end") & (F.col("own_depth") <= F.col("depth") + 1)
    saved_bytes = F.col("borrowed_bytes") - (F.col("total_bytes") - F.col("n_bytes"))
    by_node = lookup(candidates, branch_points, ["conv_id"]).groupBy("node")
    return by_node.agg(
        F.count_if(owns_child).alias("n_children"),
        F.count_if("has_leaf").alias("n_leaves"),
        F.sum(F.greatest(saved_bytes, F.lit(0))).alias("saved_bytes"),
    )


def _with_parent_owner(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Update ``parent_conv_id`` for shared parents, salting the join to handle high fan-out."""
    shared_parents = groups.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_owner"
    )
    owner = F.when(F.col("depth") > 0, F.coalesce("parent_owner", "conv_id"))
    return salted_join(nodes, shared_parents, ["parent"]).withColumn(
        "parent_conv_id", owner
    )


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, sketch_bytes: int = 2**27
) -> Trie:
    """Build a trie of the conversations in ``turns``, plus any in ``conv_ids`` that have no turns.

    Every task receives a summary of the sketch, capped at roughly ``sketch_bytes``. The default
    handles about 90 million distinct shared prefixes. Beyond that, more singleton prefixes reach
    the exact grouping as false positives.
    """
    prefixes = materialize_with_cleanup(
        turns.sparkSession, lambda: _prefixes(turns, conv_ids)
    )
    is_singleton = count_min.build_singleton_predicate(
        prefixes.select("node"), prefixes.count(), sketch_bytes
    )
    in_tail = (F.col("depth") > 0) & is_singleton(F.coalesce("parent", "node"))
    with_parent_id = prefixes.withColumn("parent_conv_id", F.col("conv_id"))

    # A head is the first node of a tail. It has one conversation, but another may own its parent.
    non_tail = with_parent_id.filter(~in_tail).withColumn(
        "is_head", is_singleton(F.col("node"))
    )
    non_tail = materialize(non_tail)
    heads = non_tail.filter("is_head")
    candidates = non_tail.filter("NOT is_head")
    groups = materialize(_group_candidate_prefixes(candidates))
    sums = _subtree_sums(candidates, _find_branch_points(candidates, groups, heads))
    candidate_nodes = groups.join(sums, "node").withColumn(
        "parent_conv_id", F.col("conv_id")
    )
    grouped = materialize(
        candidate_nodes.select(*COLUMNS).unionByName(_build_singleton_nodes(heads))
    )
    return Trie(
        tails=_build_singleton_nodes(with_parent_id.filter(in_tail)),
        grouped=_with_parent_owner(grouped, groups).select(*COLUMNS),
        ends=prefixes.filter("is_end").select("conv_id", "node"),
    )


def with_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, which are null for the root."""
    turn_texts = turns.select(
        _turn_digest(),
        *(_string_or_empty(name).alias(name) for name in ("role", "text")),
    )
    return lookup(
        nodes, turn_texts.dropDuplicates(["turn_digest"]), ["turn_digest"], "left"
    )


def _hash_id_lists(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    """Yield the SHA-256 of each node's comma-joined id chunks. The input must be sorted."""

    def hash_chunks(chunks: Iterator[tuple[bytes, str]]) -> str:
        hasher = sha256()
        for i, (_, joined_ids) in enumerate(chunks):
            hasher.update(f"{',' if i else ''}{joined_ids}".encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in tasks.iter_rows(batch))
    digests = (
        (node, hash_chunks(chunks))
        for node, chunks in groupby(rows, lambda row: row[0])
    )
    for output_batch in batched(digests, 10_000):
        yield list(zip(*output_batch))


def with_end_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256``, a hash of the sorted, comma-joined conversation ids ending at each node.

    Ids of a hot node are sorted and joined in chunks across tasks, so the full list is never built.
    """
    multi_end_nodes = trie.grouped.filter("n_ends > 1")
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    chunks = (
        trie.ends.filter("conv_id IS NOT NULL")
        .groupBy("node", F.shiftright("conv_id", LISTED_ID_BITS).alias("part"))
        .agg(joined_ids.alias("listed"))
        .join(multi_end_nodes, "node", "left_semi")
    )
    sorted_chunks = (
        chunks.repartition("node").sortWithinPartitions("node", "part").drop("part")
    )
    digests = tasks.map_partitions(
        sorted_chunks, _hash_id_lists, "node binary, ends_sha256 string"
    )
    single_end_digest = F.sha2(F.concat_ws(",", "first_end"), 256)
    grouped = trie.grouped.join(digests, "node", "left")
    return trie.tails.withColumn("ends_sha256", single_end_digest).unionByName(
        grouped.withColumn("ends_sha256", F.coalesce("ends_sha256", single_end_digest))
    )
