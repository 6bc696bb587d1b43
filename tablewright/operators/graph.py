"""Iterative algorithms on the co-membership graph, where members sharing a group are connected.

The input is a materialized table of distinct ``(group, member)`` links with integer member IDs. No
algorithm generates all member pairs of a large group. Each checkpoints its state to shared storage,
so losing an executor only requires recomputing the current step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.comembership import Peers, count_peers, find_peers
from tablewright.operators.joins import (
    semi_join,
    anti_join,
    lookup,
    union_all,
    with_group_totals,
)
from tablewright.operators.ranking import max_by_weight
from tablewright.operators.sieve import prefilter_by_keys
from tablewright.session import is_broadcast
from tablewright.sources.scratch import materialize, materialize_with_metrics

ITERATIONS_PER_WRITE = 5

# Approximate adjacency list size per row, so high-degree members are split across many rows.
PEERS_PER_ROW = 1024

# Above this fraction of changed labels, so much of the graph is affected that we recount all votes.
MAX_INCREMENTAL_CHANGE_RATIO = 0.2


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter("node != other").select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    unique_edges, metrics = materialize_with_metrics(
        canonical_edges.distinct(), edges=F.count("*")
    )
    return unique_edges, metrics["edges"]


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined_df = lookup(df, leaders.toDF(column, "_leader"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _select_leaders(edges: DataFrame) -> DataFrame:
    """Find each node's leader in two hops, each to the minimum-hash neighbour (self included)."""
    candidate = F.min_by("other", F.xxhash64("other"))
    leader = F.when(F.xxhash64(candidate) < F.xxhash64("node"), candidate).otherwise(
        F.col("node")
    )
    neighbours = edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
    first_hop = neighbours.groupBy("node").agg(leader.alias("leader"))
    return _relabel_nodes(first_hop, "leader", first_hop)


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in ``(node, other)`` edges to its component's ``leader``.

    Uses graph contraction: each node is merged into a nearby node with a lower hash until no edges
    remain. Hashing randomizes the node order, so even a long chain shrinks by a constant factor
    per iteration (see Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges, edge_count = _deduplicate_edges(edges)
    mappings = []
    while edge_count:
        mappings.append(materialize(_select_leaders(edges)))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
        )
        edges, edge_count = _deduplicate_edges(contracted)

    leaders = mappings.pop() if mappings else edges.toDF("node", "leader")
    while mappings:
        leaders = _relabel_nodes(mappings.pop(), "leader", leaders)
    return leaders


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``component``, identified by one of its member IDs.

    Each group is converted to a star graph around one member, so there are fewer edges than links.
    """
    hubs = links.groupBy("group").agg(
        F.min("member").alias("other"), F.count("*").alias("size")
    )
    edges = lookup(links, hubs.filter("size > 1"), ["group"]).withColumnRenamed(
        "member", "node"
    )
    members = links.select("member", F.col("member").alias("component")).distinct()
    return materialize(
        _relabel_nodes(members, "component", connected_components_from_edges(edges))
    )


def distances_from(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``member`` with its shortest ``distance``, in hops, from any source.

    Uses breadth-first search. A level's neighbours are in the same or an adjacent level, so each
    iteration only checks the last two levels instead of all visited members.
    """

    def materialize_level(members: DataFrame, distance: int) -> tuple[DataFrame, int]:
        level_df = members.select(
            "member", F.lit(distance).cast("long").alias("distance")
        )
        materialized_df, metrics = materialize_with_metrics(
            level_df, members=F.count("*")
        )
        return materialized_df, metrics["members"]

    frontier, frontier_size = materialize_level(sources, 0)
    levels = [frontier]
    while frontier_size:
        groups = semi_join(links, frontier, ["member"]).select("group").distinct()
        neighbours = semi_join(links, groups, ["group"]).select("member").distinct()
        unvisited = anti_join(neighbours, union_all(levels[-2:]), ["member"])
        frontier, frontier_size = materialize_level(unvisited, len(levels))
        levels.append(frontier)
    return union_all(levels)


def _build_adjacency_lists(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Build ``(member, degree, peers)`` adjacency lists, far cheaper to join than edges."""
    bucket = F.pmod(F.xxhash64("peer"), F.ceil(F.col("degree") / PEERS_PER_ROW)).alias(
        "row"
    )
    grouped = lookup(edges, degrees, ["member"]).groupBy("member", "degree", bucket)
    return grouped.agg(F.collect_list("peer").alias("peers")).drop("row")


def _contributions_via_cohorts(
    contribs: DataFrame, cohort_edges: DataFrame
) -> DataFrame:
    """Sum each member's contributions from cohorts it shares a large group with, minus its own."""
    outgoing = contribs.groupBy(F.col("cohort").alias("peer_cohort")).agg(
        F.sum("share").alias("given")
    )
    edge_contribs = lookup(cohort_edges, outgoing, ["peer_cohort"])
    incoming = edge_contribs.groupBy("cohort").agg(F.sum("given").alias("pooled"))
    return lookup(contribs, incoming, ["cohort"]).selectExpr(
        "member", "pooled - share AS share"
    )


def _build_pooled_adjacency(peers: Peers, degrees: DataFrame) -> DataFrame:
    """Build adjacency lists in which each large group is one node that pools contributions.

    Where ``is_pool`` is true, ``peers`` lists these pools. Rows with a negative ``degree`` cancel
    what the pools overcount: a member's own contribution and those of duplicate peers.
    """
    self_loops = peers.cohorts.selectExpr("member", "member AS peer")
    corrections = _build_adjacency_lists(
        self_loops.union(peers.repeats.select("member", "peer")), degrees
    )
    direct = _build_adjacency_lists(peers.direct, degrees).union(
        corrections.withColumn("degree", -F.col("degree"))
    )
    pools = _build_adjacency_lists(
        peers.cohorts.withColumnRenamed("cohort", "peer"), degrees
    )
    return direct.selectExpr("*", "false AS is_pool").union(
        pools.selectExpr("*", "true")
    )


def _build_pools(peers: Peers) -> DataFrame:
    """Build adjacency lists with each large group as ``member`` and its members as ``peers``."""
    sizes = peers.meetings.selectExpr("cohort AS member", "peers + 1 AS degree")
    adjacency = _build_adjacency_lists(
        peers.cohorts.selectExpr("cohort AS member", "member AS peer"), sizes
    )
    return adjacency.selectExpr("member", "true AS is_pool", "peers")


def _contributions_via_pools(contribs: DataFrame, pools: DataFrame) -> DataFrame:
    """Return the contributions each member receives, both directly and through its pools."""
    totals = contribs.groupBy("member", "is_pool").agg(F.sum("share").alias("share"))
    receivers = F.explode(F.coalesce("peers", F.array("member"))).alias("member")
    return totals.join(pools, ["member", "is_pool"], "left").select(receivers, "share")


def pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``member`` on the unweighted, undirected graph.

    Isolated members distribute their score evenly across all members. They all have the same
    score, so it is tracked as a scalar and they are excluded from the joins.
    """
    peers = find_peers(links).materialized()
    members = links.select("member").distinct()
    is_isolated = F.col("degree").isNull()
    degrees, counts = materialize_with_metrics(
        members.join(count_peers(peers).toDF("member", "degree"), "member", "left"),
        members=F.count("*"),
        loners=F.count_if(is_isolated),
    )
    has_pools = peers.repeats is not None
    has_cohort_edges = peers.cohorts is not None and not has_pools
    if has_pools:
        adjacency = materialize(_build_pooled_adjacency(peers, degrees))
        pools = materialize(_build_pools(peers))
    else:
        adjacency = materialize(_build_adjacency_lists(peers.direct, degrees))
    if has_cohort_edges:
        cohorts = materialize(peers.cohorts.join(degrees, "member"))

    num_members = max(counts["members"], 1)
    base_score = 1 / num_members
    scores = degrees.filter(~is_isolated).select(
        "member", F.lit(base_score).alias("score")
    )
    contrib = (F.col("score") / F.col("degree")).alias("share")
    for iteration in range(1, iterations + 1):
        base_score = (
            1 - damping + damping * counts["loners"] * base_score
        ) / num_members
        senders = lookup(adjacency, scores, ["member"])
        receivers = F.explode("peers").alias("member")
        if has_pools:
            incoming = _contributions_via_pools(
                senders.select(receivers, "is_pool", contrib), pools
            )
        else:
            incoming = senders.select(receivers, contrib)
        if has_cohort_edges:
            contribs = cohorts.join(scores, "member").select(
                "member", "cohort", contrib
            )
            incoming = incoming.unionByName(
                _contributions_via_cohorts(contribs, peers.meetings)
            )
        score = (base_score + damping * F.sum("share")).alias("score")
        scores = incoming.groupBy("member").agg(score)
        # Truncate the lineage: a plan that reads the scores more than once grows exponentially.
        if has_cohort_edges or iteration % ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores)

    isolated_scores = degrees.filter(is_isolated).select(
        "member", F.lit(base_score).alias("score")
    )
    return scores.unionByName(isolated_scores)


def _most_voted(votes: DataFrame, voter: str) -> DataFrame:
    """Return the top ``label`` by total ``weight`` per ``voter``, with its share as ``support``."""
    label_weights = votes.groupBy(voter, "label").agg(F.sum("weight").alias("weight"))
    return label_weights.groupBy(voter).agg(
        max_by_weight("label", "weight").alias("label"),
        (F.max("weight") / F.sum("weight")).alias("support"),
    )


def _build_votes(links: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(links, labels, ["member"]).withColumn("weight", F.lit(1))


def _group_labels(ballots: DataFrame) -> DataFrame:
    # Use integer weights so that sums do not depend on aggregation order.
    weight = F.ceil(F.col("support") * 1000).alias("weight")
    return _most_voted(ballots, "group").select("group", "label", weight)


def _member_labels(links: DataFrame, groups: DataFrame) -> DataFrame:
    return _most_voted(lookup(links, groups, ["group"]), "member").drop("support")


def next_labels(links: DataFrame, ballots: DataFrame) -> DataFrame:
    """Compute each ``member``'s ``label`` after one round of weighted voting per ``group``."""
    return _member_labels(links, _group_labels(ballots))


class _LabelState(NamedTuple):
    """Materialized labels of all members or groups. ``changed`` holds the last delta, if small."""

    voter: str
    rows: DataFrame
    size: int
    checksum: int | None
    changed: DataFrame | None = None

    @classmethod
    def store(cls, voter: str, df: DataFrame) -> _LabelState:
        checksum = F.bit_xor(F.xxhash64(voter, "label"))
        labels, metrics = materialize_with_metrics(
            df, size=F.count("*"), checksum=checksum
        )
        return cls(voter, labels, **metrics)


def _update_labels(
    links: DataFrame,
    state: _LabelState,
    other_state: _LabelState,
    count: Callable[[DataFrame, DataFrame], DataFrame],
) -> _LabelState:
    """Recompute labels with ``count`` for the nodes linked to a change in ``other_state``."""
    old_labels = state.rows
    if other_state.changed is not None:
        affected_nodes = materialize(
            prefilter_by_keys(links, other_state.changed, other_state.voter)
            .select(state.voter)
            .distinct()
        )
        links = materialize(prefilter_by_keys(links, affected_nodes, state.voter))
        old_labels = prefilter_by_keys(old_labels, affected_nodes, state.voter)
    changed, metrics = materialize_with_metrics(
        anti_join(count(links, other_state.rows), old_labels, old_labels.columns),
        size=F.count("*"),
    )
    if metrics["size"]:
        unchanged = anti_join(state.rows, changed, [state.voter])
        state = _LabelState.store(state.voter, unchanged.unionByName(changed))
    is_small_delta = metrics["size"] <= MAX_INCREMENTAL_CHANGE_RATIO * state.size
    return state._replace(changed=changed if is_small_delta else None)


def _propagate_labels(links: DataFrame, ballots: DataFrame) -> Iterator[_LabelState]:
    """Yield the member labels after each iteration, recounting all votes every time."""
    while True:
        members = _LabelState.store("member", next_labels(links, ballots))
        yield members
        ballots = _build_votes(links, members.rows)


def _propagate_labels_incrementally(
    links: DataFrame, ballots: DataFrame
) -> Iterator[_LabelState]:
    """Like ``_propagate_labels``, but use extra steps to shuffle only links near changed labels."""
    groups = _LabelState.store("group", _group_labels(ballots))
    members = _LabelState.store("member", _member_labels(links, groups.rows))
    while True:
        yield members
        groups = _update_labels(
            links, groups, members, lambda *args: _group_labels(_build_votes(*args))
        )
        members = _update_labels(links, members, groups, _member_labels)


def label_communities(links: DataFrame) -> DataFrame:
    """Assign each ``member`` a ``community`` using label propagation through the groups.

    Each group is initially labelled with its most active member. Members then adopt the label with
    the most support among their groups, and groups adopt their members' most frequent label. A
    group's vote is weighted by the fraction of members who agree, so large mixed groups count little.

    Iteration stops when a label assignment repeats, which almost always means convergence. If the
    labels oscillate instead, each member gets its minimum label within the cycle.
    """
    weighted_links = with_group_totals(links, ["member"], weight=F.count("*"))
    initial_votes = weighted_links.withColumn("label", F.col("member"))
    propagate = (
        _propagate_labels if is_broadcast(links) else _propagate_labels_incrementally
    )
    checksums, label_history = [], []
    for state in propagate(links, initial_votes):
        if state.checksum in checksums:
            break
        checksums.append(state.checksum)
        label_history.append(state.rows)
    cycle = union_all(label_history[checksums.index(state.checksum) :])
    return materialize(cycle.groupBy("member").agg(F.min("label").alias("community")))
