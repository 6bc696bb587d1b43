"""Resolve long dependency chains of batches without a Spark iteration per dependency.

Pending batches are split, in order, into blocks of bounded size. Blocks are evaluated in parallel,
each within one task. A block cannot know whether an earlier block inserts a key, so it represents
that as a boolean variable and expresses its final key state as conditions on those variables. A
chain of any length within a block therefore contracts to a single condition. Pointer jumping
resolves the conditions across blocks, and a second pass uses their values to resolve the batches.

A batch that exceeds the block size is skipped, and its dependents stay pending. So does any batch
that depends on more variables than a condition supports. The first block has no variables and is
always resolved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.operators import conditions
from tablewright.operators.conditions import choose
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import with_running_totals
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import materialize, materialize_with_metrics

# A key reference links a batch to a key: the batch inserts it (CLAIMS) or requires it (NEEDS),
# or the key is already stored (HOLDS). A module's own key has a null aid.
KEY_COLUMNS = ("number", "aid")
CLAIMS, NEEDS, HOLDS = "claims", "needs", "holds"

BLOCK_STAKES = 2**14

OUTCOME_SCHEMA = f"batch_id long, reason string, {conditions.NAMED_CONDITION_SCHEMA}"


def _assign_blocks(key_refs: DataFrame) -> DataFrame:
    """Assign each pending key reference a ``block``. An oversized batch gets its own odd block id."""
    key_refs = key_refs.withColumn(
        "batch_id", F.when(F.col("role") != HOLDS, F.col("batch_id"))
    )
    batch_sizes = materialize(
        key_refs.filter("batch_id IS NOT NULL").groupBy("batch_id").count()
    )
    size = F.col("count")
    offset = F.col("through") - F.col("count")
    block = 2 * F.floor(offset / BLOCK_STAKES) + (size > BLOCK_STAKES).cast("int")
    running_totals = with_running_totals(batch_sizes, "batch_id", {"through": size})
    return lookup(
        key_refs,
        running_totals.select("batch_id", block.alias("block")),
        ["batch_id"],
        "left",
    )


def _compute_block_boundaries(block_refs: DataFrame) -> DataFrame:
    """Name the "key is stored" variables at ``entry`` and ``exit`` for each block and key.

    A name identifies the set of batches that have tried to insert the key so far, so keys with the
    same set share a variable. It is null if the set is empty or, on exit, if no later block uses it.
    """
    role = F.col("role")
    inserting_batch = F.when(role == CLAIMS, F.col("batch_id"))
    fingerprints = {
        f"print_{seed}": F.xxhash64(F.lit(seed), "batch_id") for seed in (0, 1)
    }
    block_keys = block_refs.groupBy("block", *KEY_COLUMNS).agg(
        F.bool_or(role == HOLDS).alias("is_held"),
        F.max(inserting_batch).alias("claimant"),
        *(
            F.bit_xor(F.when(role == CLAIMS, batch_hash)).alias(name)
            for name, batch_hash in fingerprints.items()
        ),
    )

    def build_variable_name(frame: WindowSpec) -> Column:
        # Later batches get names that sort higher. They matter most, so conditions test them first.
        sort_prefix = F.lpad(
            F.hex(F.max("claimant").over(frame).bitwiseXOR(-(2**63))), 16, "0"
        )
        return F.concat(
            sort_prefix, *(F.hex(F.bit_xor(name).over(frame)) for name in fingerprints)
        )

    key_window = Window.partitionBy(*KEY_COLUMNS).orderBy("block")
    entry_frame, exit_frame = (
        key_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    is_stored = F.bool_or("is_held").over(exit_frame)
    is_used_later = (
        F.isnotnull("claimant")
        & F.lead("block").over(key_window).isNotNull()
        & ~is_stored
    )
    boundary_cols = {
        "entry": build_variable_name(entry_frame),
        "exit": F.when(is_used_later, build_variable_name(exit_frame)),
        "is_held": is_stored,
    }
    return block_keys.withColumns(boundary_cols).select(
        "block", *KEY_COLUMNS, *boundary_cols
    )


def _evaluate_block(rows: Iterable[dict]) -> Iterator[tuple]:
    """Yield a block's ``OUTCOME_SCHEMA`` rows. Expects boundary rows, then ordered key references."""
    is_stored, exit_variables = {}, {}
    for batch_id, batch_rows in groupby(rows, itemgetter("batch_id")):
        keyed_rows = [(itemgetter(*KEY_COLUMNS)(row), row) for row in batch_rows]
        if batch_id is None:
            is_stored = {
                key: conditions.from_json(row["entry"]) for key, row in keyed_rows
            }
            exit_variables = {
                row["exit"]: key for key, row in keyed_rows if row["exit"]
            }
            continue
        has_conflict = has_missing_key = False
        for key, row in keyed_rows:
            if row["role"] == CLAIMS:
                has_conflict = choose(is_stored[key], True, has_conflict)
            else:
                has_missing_key = choose(is_stored[key], has_missing_key, True)
        is_aborted = choose(has_conflict, True, has_missing_key)
        for key, row in keyed_rows:
            if row["role"] == CLAIMS:
                is_stored[key] = choose(is_aborted, is_stored[key], True)
        if isinstance(has_conflict, bool) and isinstance(is_aborted, bool):
            reason = (
                "stored_key"
                if has_conflict
                else "unknown_module" if is_aborted else None
            )
            yield batch_id, reason, None, None, None
    for name, key in exit_variables.items():
        yield None, None, *conditions.as_row(name, is_stored[key])


def _evaluate_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block_rows in groupby(rows, itemgetter("block")):
        yield list(zip(*_evaluate_block(block_rows)))


def _evaluate_blocks(
    block_refs: DataFrame, boundaries: DataFrame, entry_state: Column, num_blocks: int
) -> DataFrame:
    """Evaluate all blocks, using ``entry_state`` for whether an earlier block inserted a key."""
    condition = F.when(F.col("is_held"), "true").when(F.isnull("entry"), "false")
    boundary_rows = boundaries.select(
        "block", *KEY_COLUMNS, "exit", condition.otherwise(entry_state).alias("entry")
    )
    combined = block_refs.unionByName(boundary_rows, allowMissingColumns=True).filter(
        "block % 2 = 0"
    )
    partitioned = combined.repartition(
        min(num_blocks, shuffle_partitions(combined.sparkSession)), "block"
    )
    sorted_df = partitioned.sortWithinPartitions("block", "batch_id")
    return tasks.map_partitions(sorted_df, _evaluate_partition, OUTCOME_SCHEMA)


def _defer_out_of_order_batches(
    resolved: DataFrame, block_refs: DataFrame
) -> DataFrame:
    """Defer batches that insert a key which an earlier pending batch requires and must not yet see."""
    pending_deps = block_refs.filter(F.col("role") == NEEDS).join(
        resolved, "batch_id", "left_anti"
    )
    required_keys = pending_deps.groupBy(*KEY_COLUMNS).agg(
        F.min("batch_id").alias("needed_by")
    )
    out_of_order = lookup(
        block_refs.filter(F.col("role") == CLAIMS), required_keys, KEY_COLUMNS
    ).filter("needed_by < batch_id")
    accepted = resolved.filter("reason IS NULL").join(
        out_of_order, "batch_id", "left_anti"
    )
    return accepted.union(resolved.filter("reason IS NOT NULL"))


def resolve_dependency_chains(key_refs: DataFrame, num_pending_refs: int) -> DataFrame:
    """Return the pending batches that chain contraction resolves, with a ``reason`` if they abort."""
    block_refs = materialize(_assign_blocks(key_refs))
    num_blocks = num_pending_refs // BLOCK_STAKES + 1
    boundaries = materialize(_compute_block_boundaries(block_refs))
    symbolic_state = F.format_string('["%s", false, true]', "entry")
    outcomes, metrics = materialize_with_metrics(
        _evaluate_blocks(block_refs, boundaries, symbolic_state, num_blocks),
        conditions=F.count("name"),
    )
    if metrics["conditions"]:
        exit_conditions = outcomes.filter("name IS NOT NULL").drop("batch_id", "reason")
        entry_values = conditions.settled(exit_conditions).selectExpr(
            "name AS entry", "condition AS value"
        )
        resolved_boundaries = boundaries.join(entry_values, "entry", "left")
        outcomes = materialize(
            _evaluate_blocks(
                block_refs, resolved_boundaries, F.col("value"), num_blocks
            )
        )
    return _defer_out_of_order_batches(
        outcomes.filter("batch_id IS NOT NULL").select("batch_id", "reason"), block_refs
    )
