"""Determine which batches of modules and their authors commit when applied atomically, in order.

A batch claims keys (its module numbers and author-module pairs) and may reference modules from
earlier batches. An aborted batch releases its claims, so one outcome can depend on another.
Two steps alternate, each reading only pending batches. Joins resolve batches of any size that
depend on no unresolved batch. ``chains`` then contracts the remaining dependency graph, in a
number of steps logarithmic in the length of the longest chain.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import parse_integer
from tablewright.operators.constraints import any_null, first_failure
from tablewright.operators.joins import (
    anti_join,
    lookup,
    find_matching_stored_rows,
    union_all,
)
from tablewright.plans.courses.chains import (
    CLAIMS,
    HOLDS,
    KEY_COLUMNS,
    NEEDS,
    resolve_dependency_chains,
)
from tablewright.plans.courses.schema import AUTHOR_MODULE, AUTHORS, MODULES
from tablewright.sources.database import Snapshot
from tablewright.sources.scratch import materialize, materialize_with_metrics


def _build_key_dependencies(df: DataFrame, role: str) -> DataFrame:
    """Link batches to keys by ``role``. Stored keys have a null batch, and modules a null author."""
    column_exprs = (
        name if name in df.columns else "NULL" for name in ("batch_id", "aid")
    )
    batch_id, aid = (F.expr(expr).cast("long") for expr in column_exprs)
    return df.select(batch_id, "number", aid, F.lit(role)).toDF(
        "batch_id", *KEY_COLUMNS, "role"
    )


def _find_invalid_batches(
    modules: DataFrame, author_modules: DataFrame, claims: DataFrame, authors: DataFrame
) -> DataFrame:
    """Return the batches that abort regardless of earlier batches, each with a ``reason``."""
    module_error = first_failure(
        {
            "missing_value": any_null(["number", "title", "length_in_min"]),
            "bad_length": parse_integer(F.col("length_in_min")).isNull(),
        }
    )
    pair_error = first_failure(
        {"missing_value": any_null(KEY_COLUMNS), "unknown_author": F.isnull("affid")}
    )
    joined_pairs = lookup(
        author_modules,
        find_matching_stored_rows(authors, author_modules, ["aid"]),
        ["aid"],
        "left",
    )
    duplicate_keys = (
        claims.groupBy("batch_id", *KEY_COLUMNS).count().filter("count > 1")
    )
    checks = (
        (modules, module_error),
        (joined_pairs, pair_error),
        (duplicate_keys, F.lit("repeated_key")),
    )
    errors = union_all(
        [df.select("batch_id", error.alias("reason")) for df, error in checks]
    )
    return errors.dropna().groupBy("batch_id").agg(F.min("reason").alias("reason"))


def _resolve_ready_batches(dependencies: DataFrame) -> DataFrame:
    """Return the pending batches that can be resolved now, with a ``reason`` if they abort."""
    role, batch_id = F.col("role"), F.col("batch_id")
    key_states = dependencies.groupBy(*KEY_COLUMNS).agg(
        F.bool_or(role == HOLDS).alias("is_held"),
        F.min(F.when(role == CLAIMS, batch_id)).alias("claimant"),
    )
    is_held = F.col("is_held")
    claimed_earlier = F.coalesce(F.col("claimant") < batch_id, F.lit(False))
    batch_flags = (
        lookup(dependencies.filter(role != HOLDS), key_states, KEY_COLUMNS)
        .groupBy("batch_id")
        .agg(
            F.bool_or((role == CLAIMS) & is_held).alias("stored_key"),
            F.bool_or((role == NEEDS) & ~is_held & ~claimed_earlier).alias(
                "unknown_module"
            ),
            F.bool_or(~is_held & claimed_earlier).alias("waits"),
        )
    )
    reason = first_failure(
        {name: F.col(name) for name in ("stored_key", "unknown_module")}
    )
    resolved = batch_flags.withColumn("reason", reason).filter(
        "reason IS NOT NULL OR NOT waits"
    )
    return resolved.select("batch_id", "reason")


def _get_pending_dependencies(
    dependencies: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return the dependencies of pending batches and the held keys they reference."""
    joined = lookup(
        dependencies,
        resolved.withColumn("goes_in", F.isnull("reason")),
        ["batch_id"],
        "left",
    )
    role = F.when(F.col("goes_in").isNull(), F.col("role"))
    role = role.when(F.col("goes_in") & (F.col("role") == CLAIMS), HOLDS)
    remaining = (
        joined.withColumn("role", role)
        .select(*dependencies.columns)
        .filter("role IS NOT NULL")
    )
    return find_matching_stored_rows(
        remaining, remaining.filter(F.col("role") != HOLDS), KEY_COLUMNS
    )


def resolve_batches(
    modules: DataFrame, author_modules: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return each ``batch_id`` in either input with its abort ``reason``, or null if it commits."""
    module_claims = _build_key_dependencies(
        modules.select("batch_id", "number"), CLAIMS
    )
    claims = module_claims.union(_build_key_dependencies(author_modules, CLAIMS))
    module_refs = _build_key_dependencies(
        author_modules.select("batch_id", "number"), NEEDS
    )
    external_refs = anti_join(module_refs, module_claims, ["batch_id", "number"])
    existing_keys = (
        find_matching_stored_rows(
            _build_key_dependencies(snapshot.read(table).drop("batch_id"), HOLDS),
            claims,
            ["number"],
        )
        for table in (MODULES, AUTHOR_MODULE)
    )
    dependencies = materialize(union_all([claims, external_refs, *existing_keys]))
    outcomes = [
        materialize(
            _find_invalid_batches(
                modules, author_modules, claims, snapshot.read(AUTHORS)
            )
        )
    ]
    for should_contract_chains in cycle([False, True]):
        dependencies, metrics = materialize_with_metrics(
            _get_pending_dependencies(dependencies, outcomes[-1]),
            open=F.count_if(F.col("role") != HOLDS),
        )
        if not metrics["open"]:
            return materialize(union_all(outcomes).hint("rebalance"))
        if should_contract_chains:
            outcomes.append(resolve_dependency_chains(dependencies, metrics["open"]))
        else:
            outcomes.append(materialize(_resolve_ready_batches(dependencies)))
