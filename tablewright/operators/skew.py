"""Salted joins for keys that are skewed on either side.

Adaptive query execution splits a skewed partition only when that cannot drop or duplicate rows,
which rules out the right side of a left join. Instead, skewed keys are detected up front, using
exact counts that are partially aggregated before the shuffle. The rows of a skewed key are spread
across salt buckets, and the other side's matching rows are replicated to every bucket. A key that
is skewed on both sides uses the cross product of its left and right buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.constraints import any_null
from tablewright.operators.joins import lookup
from tablewright.session import shuffle_partitions, run_concurrently
from tablewright.sources.scratch import materialize, materialize_with_metrics

LEFT_LANE = "_left_lane"
RIGHT_LANE = "_right_lane"

# Size each bucket at a fraction of an average partition, so a task can take several without skew.
SALT_BUCKETS_PER_PARTITION = 4
MIN_ROWS_PER_SALT_BUCKET = 64


def find_skewed_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that exceed one salt bucket, with the required bucket count in ``lanes``.

    Regardless of table size, there are fewer than ``SALT_BUCKETS_PER_PARTITION`` such keys per
    shuffle partition.
    """
    num_buckets = SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    rows_per_bucket = max(df.count() / num_buckets, MIN_ROWS_PER_SALT_BUCKET)
    skewed_keys = (
        df.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > rows_per_bucket)
    )
    return skewed_keys.select(
        *key, F.ceil(F.col("_rows") / rows_per_bucket).alias("lanes")
    )


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the left and right salt bucket counts for each key that is skewed on either side."""
    left_skewed = find_skewed_keys(left, key).toDF(*key, LEFT_LANE)
    right_skewed = find_skewed_keys(right, key).toDF(*key, RIGHT_LANE)
    counts = (
        F.coalesce(F.max(salt_col), F.lit(1)).alias(salt_col)
        for salt_col in (LEFT_LANE, RIGHT_LANE)
    )
    return (
        left_skewed.unionByName(right_skewed, allowMissingColumns=True)
        .groupBy(*key)
        .agg(*counts)
    )


def _salt_and_replicate(
    df: DataFrame,
    salt_counts: DataFrame,
    key: Sequence[str],
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Assign each row a salt in ``salt_col`` and replicate it for every ``other_salt_col`` value."""
    with_counts = lookup(df, F.broadcast(salt_counts), key, "left").fillna(
        1, [salt_col, other_salt_col]
    )
    # Salt by row position so that identical rows are spread out too. Materialize the result to
    # keep the salts stable across task retries.
    position_hash = F.xxhash64(F.monotonically_increasing_id())
    salted = materialize(
        with_counts.filter(F.col(salt_col) > 1).withColumn(
            salt_col, F.pmod(position_hash, salt_col)
        )
    )
    combined = (
        with_counts.filter(F.col(salt_col) == 1)
        .withColumn(salt_col, F.lit(0))
        .unionByName(salted)
    )
    other_salts = F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1))
    return combined.withColumn("_is_copy", F.col(other_salt_col) > 1).withColumn(
        other_salt_col, other_salts
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Return the rows of ``left.join(right, key, how)``, spreading skewed keys across tasks.

    ``how`` must be 'left' or 'inner'. Null join keys never match. Both sides are read more than
    once, so materialize any input that is expensive to compute.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a split join is 'left' or 'inner', not {how!r}")
    right = right.filter(~any_null(key))
    salt_counts, metrics = materialize_with_metrics(
        _compute_salt_counts(left, right, key), keys=F.count("*")
    )
    if not metrics["keys"]:
        return left.join(right, list(key), how)
    left, right = run_concurrently(
        left.sparkSession,
        lambda: _salt_and_replicate(left, salt_counts, key, LEFT_LANE, RIGHT_LANE),
        lambda: _salt_and_replicate(right, salt_counts, key, RIGHT_LANE, LEFT_LANE),
    )
    right = right.withColumnRenamed("_is_copy", "_matched")
    joined = left.join(right, [*key, LEFT_LANE, RIGHT_LANE], how)
    # A replicated left row always matches in some bucket, so drop its unmatched replicas.
    filtered = joined.filter(~F.col("_is_copy") | F.col("_matched").isNotNull())
    return filtered.drop(LEFT_LANE, RIGHT_LANE, "_is_copy", "_matched")
