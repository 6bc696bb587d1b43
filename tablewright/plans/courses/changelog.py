"""Replay an ordered log of inserts, updates and deletes using set-based operations.

The result can be computed without running the statements serially. An insert's validity depends
only on its own row, so new ids are a running count. Ids are never reused, so a statement's target
exists if and only if that id has already been assigned and has not been deleted since. A column's
value at any point is the most recent one supplied before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import is_email
from tablewright.operators.constraints import any_null, first_failure
from tablewright.operators.joins import lookup, find_matching_stored_rows
from tablewright.operators.ordering import (
    RangeBounds,
    compute_range_bounds,
    with_earlier,
    with_running_totals,
)
from tablewright.operators.ranking import keep_first
from tablewright.plans.courses.schema import (
    AFFILIATION_NAMES,
    AUTHOR_VALUES,
    DELETE,
    FAILED_CHANGES,
    INSERT,
    UPDATE,
)


def _is_dml_type(*dml_types: str) -> Column:
    return F.col("dml_type").isin(*dml_types)


def value_rejection_reason() -> Column:
    """Return why a statement's own values are invalid, or null. Email is checked only on insert."""
    return first_failure(
        {
            "bad_type": ~_is_dml_type(INSERT, UPDATE, DELETE),
            "invalid_email": _is_dml_type(INSERT) & ~is_email(F.col("email")),
            "missing_value": _is_dml_type(INSERT) & any_null(AUTHOR_VALUES),
            "unknown_affiliation": ~_is_dml_type(DELETE)
            & ~F.col("affiliation").isin(*AFFILIATION_NAMES),
        }
    )


def _build_author_struct(get_column: Callable[[str], Column]) -> Column:
    return F.struct(*(get_column(name).alias(name) for name in AUTHOR_VALUES))


def validate_changes(changes: DataFrame, credits: DataFrame | None = None) -> DataFrame:
    """Deduplicate statements by ``seq`` and add the ``reason`` each would fail even if its target exists.

    An author whose ``aid`` is referenced in ``credits`` cannot be deleted.
    """
    statements = changes.dropDuplicates(["seq"]).withColumn(
        "reason", value_rejection_reason()
    )
    if credits is None:
        return statements
    referenced_authors = find_matching_stored_rows(credits, changes, ["aid"]).select(
        "aid", F.lit(DELETE).alias("barred")
    )
    reason = F.when(F.col("dml_type") == F.col("barred"), "has_modules").otherwise(
        F.col("reason")
    )
    joined = lookup(statements, referenced_authors.distinct(), ["aid"], "left")
    return joined.withColumn("reason", reason).drop("barred")


def replay_changes(
    statements: DataFrame, authors: DataFrame, last_aid: int, cuts: RangeBounds = None
) -> DataFrame:
    """Annotate validated, materialized statements with their failure ``reason`` or their effect.

    The effect is the ``target`` id and the author's values before (``old``) and after (``new``).
    ``version`` counts the author's versions so far, the latest of which began at ``earlier_seq``.
    Valid inserts get the ids after ``last_aid``, the highest id ever assigned.
    """
    cuts = cuts or compute_range_bounds(statements, F.col("seq"))
    is_valid = F.col("reason").isNull()
    is_valid_insert = _is_dml_type(INSERT) & is_valid
    is_update_or_delete = _is_dml_type(UPDATE, DELETE)

    with_insert_counts = with_running_totals(
        statements, "seq", {"inserted": is_valid_insert.cast("long")}, cuts
    )
    aid = F.col("aid")
    max_aid = last_aid + F.col("inserted")
    target = F.when(is_valid_insert, max_aid).when(
        is_update_or_delete & (aid <= max_aid), aid
    )
    with_prior_state = with_earlier(
        with_insert_counts.withColumn("target", target),
        key="target",
        order="seq",
        sums={
            "version": is_valid.cast("long"),
            "deletes": (_is_dml_type(DELETE) & is_valid).cast("long"),
        },
        lasts={
            f"earlier_{c}": F.when(is_valid, F.col(c)) for c in ("seq", *AUTHOR_VALUES)
        },
        cuts=cuts,
    )

    stored_authors = find_matching_stored_rows(authors, statements, ["aid"]).select(
        "aid", _build_author_struct(F.col)
    )
    was_stored = F.col("stored").isNotNull()
    target_exists = (was_stored | (F.col("target") > last_aid)) & (
        F.col("deletes") == 0
    )
    old = _build_author_struct(
        lambda name: F.coalesce(f"earlier_{name}", f"stored.{name}")
    )
    new = _build_author_struct(
        lambda name: F.coalesce(name, f"earlier_{name}", f"stored.{name}")
    )
    return with_prior_state.join(
        stored_authors.toDF("target", "stored"), "target", "left"
    ).select(
        *statements.drop("reason").columns,
        F.when(target_exists | ~is_update_or_delete, F.col("reason"))
        .otherwise("no_match")
        .alias("reason"),
        "target",
        F.when(~_is_dml_type(INSERT), old).alias("old"),
        F.when(~_is_dml_type(DELETE), new).alias("new"),
        (F.col("version") + was_stored.cast("long")).alias("version"),
        "earlier_seq",
    )


def get_failed_changes(replayed: DataFrame) -> DataFrame:
    """Return the failed statements as submitted, with their ``reason``."""
    return FAILED_CHANGES.own_columns(replayed.filter("reason IS NOT NULL"))


def get_applied_changes(replayed: DataFrame) -> DataFrame:
    """Return the successful statements, with ``aid`` set to the affected author."""
    return replayed.filter("reason IS NULL").withColumn("aid", F.col("target"))


def get_latest_changes(applied: DataFrame) -> DataFrame:
    """Return the latest applied statement per author. ``new`` is null if the author was deleted."""
    return keep_first(applied, ["aid"], [F.desc("seq")])


def build_author_history(applied: DataFrame, authors: DataFrame) -> DataFrame:
    """Return every version of each author, valid from statement ``from_seq`` until ``to_seq``."""
    expired = applied.filter("old IS NOT NULL").selectExpr(
        "aid", "version", "old.*", "earlier_seq AS from_seq", "seq AS to_seq"
    )
    latest_changes = get_latest_changes(applied)
    current = latest_changes.filter("new IS NOT NULL").selectExpr(
        "aid", "version + 1 AS version", "new.*", "seq AS from_seq"
    )
    unchanged = authors.join(latest_changes, "aid", "left_anti").withColumn(
        "version", F.lit(1)
    )
    versions = expired.unionByName(current, allowMissingColumns=True)
    return versions.unionByName(unchanged, allowMissingColumns=True)


def get_authors_as_of(versions: DataFrame, seq: int | None) -> DataFrame:
    """Return the versions current just after statement ``seq``, or the initial ones if it is None."""
    is_initial = F.col("from_seq").isNull()
    is_current = F.col("to_seq").isNull()
    if seq is None:
        return versions.filter(is_initial)
    return versions.filter(is_initial | (F.col("from_seq") <= seq)).filter(
        is_current | (F.col("to_seq") > seq)
    )


def validate_insert_batches(inserts: DataFrame) -> DataFrame:
    """Return one row per ``batch_id``, with the ``failed_seq`` and ``reason`` of its first error, if any."""
    reason = value_rejection_reason()
    first_error = F.min(
        F.when(reason.isNotNull(), F.struct("seq", reason.alias("reason")))
    )
    return inserts.groupBy("batch_id").agg(
        F.min("seq").alias("first_seq"),
        F.count("*").alias("num_rows"),
        first_error["seq"].alias("failed_seq"),
        first_error["reason"].alias("reason"),
    )


def assign_author_ids(
    inserts: DataFrame, batches: DataFrame, last_aid: int
) -> DataFrame:
    """Return the rows of valid batches with sequential ids after ``last_aid``, in batch order."""
    valid_batches = batches.filter("reason IS NULL")
    running_totals = with_running_totals(
        valid_batches, "first_seq", {"through": F.col("num_rows")}
    )
    offsets = running_totals.select(
        "batch_id", (F.col("through") - F.col("num_rows")).alias("before")
    )
    aid = last_aid + F.col("before") + F.col("earlier_rows") + 1
    numbered_inserts = with_earlier(
        inserts, "batch_id", "seq", sums={"earlier_rows": F.lit(1)}, lasts={}
    )
    return (
        numbered_inserts.join(offsets, "batch_id")
        .withColumn("aid", aid)
        .drop("before", "earlier_rows")
    )
