"""Row numbers and running aggregates that avoid sending a whole table or key to one task.

The order column is split into ranges of roughly equal size. A window is applied within each range
and combined with aggregates of the preceding ranges. The range bounds are literals in the query
plan, so a retried task sees the same rows and produces the same results.

Each operator scans its input three times (twice for only a few columns), so materialize inputs that
are expensive to compute. Operations on the same order can share range bounds via ``cuts`` to save
one scan. Any bounds give correct results; well-chosen ones balance the tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.functions.numbers import number_array
from tablewright.session import estimated_bytes, shuffle_partitions

RangeBounds = Sequence[float] | None

RANGE_COLUMN = "_range"

# Ranges are hash-partitioned, so using several per partition reduces skew from collisions.
RANGES_PER_PARTITION = 4
MAX_RANGES = 100_000

# A single task merges all quantile summaries, so inputs above this size are sampled, as in Spark's
# own range partitioning. Sampling only affects the range bounds; no rows are dropped.
LARGEST_UNSAMPLED_BYTES = 1024**3
SAMPLES_PER_RANGE = 50


def compute_range_bounds(
    rows: DataFrame, order: Column, num_ranges: int | None = None
) -> list[float]:
    """Return ascending bounds that split a numeric order into up to ``num_ranges`` balanced ranges."""
    if num_ranges is None:
        num_ranges = min(
            RANGES_PER_PARTITION * shuffle_partitions(rows.sparkSession), MAX_RANGES
        )
    values_df = rows.select(order.cast("double").alias("position"))
    if estimated_bytes(rows) > LARGEST_UNSAMPLED_BYTES:
        sample_size = SAMPLES_PER_RANGE * num_ranges
        values_df = values_df.sample(
            sample_size / max(values_df.count(), sample_size), seed=1
        )
    probabilities = number_array(
        (i / num_ranges for i in range(1, num_ranges)), "double"
    )
    quantiles = F.percentile_approx(
        "position", probabilities, max(1000, 2 * num_ranges)
    )
    return sorted(set(values_df.agg(quantiles).first()[0] or [0.0]))


def _with_range_id(rows: DataFrame, order: str, cuts: RangeBounds) -> DataFrame:
    splits = [-inf, *(cuts or compute_range_bounds(rows, F.col(order))), inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order, outputCol=RANGE_COLUMN
    ).transform(rows)
    return bucketed_df.withColumn(RANGE_COLUMN, F.col(RANGE_COLUMN).cast("int"))


def with_running_totals(
    rows: DataFrame, order: str, weights: Mapping[str, Column], cuts: RangeBounds = None
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer weight.

    ``order`` must be a unique, non-null numeric column. One row of totals per range is collected
    to the driver; their number scales with the session's shuffle partitions, not the data size.
    """
    bucketed_df = _with_range_id(rows, order, cuts)
    sums = [F.sum(weight).alias(name) for name, weight in weights.items()]
    totals = {
        row[RANGE_COLUMN]: row
        for row in bucketed_df.groupBy(RANGE_COLUMN).agg(*sums).collect()
    }
    window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def get_offset(name: str) -> Column:
        range_sums = (
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        )
        return F.get(
            number_array(accumulate(range_sums, initial=0), "long"), RANGE_COLUMN
        )

    return bucketed_df.withColumns(
        {
            name: get_offset(name) + F.sum(weight).over(window)
            for name, weight in weights.items()
        }
    ).drop(RANGE_COLUMN)


def with_ordinal(
    rows: DataFrame, order: str, name: str, after: int = 0, cuts: RangeBounds = None
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1``, ordered by a unique numeric column."""
    numbered_df = with_running_totals(rows, order, {name: F.lit(1)}, cuts)
    return numbered_df.withColumn(name, F.col(name) + after)


def with_earlier(
    rows: DataFrame,
    key: str,
    order: str,
    sums: Mapping[str, Column],
    lasts: Mapping[str, Column],
    cuts: RangeBounds = None,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, excluding the current row.

    Each name in ``sums`` gets the sum of its expression over those rows, and each name in ``lasts``
    gets the last non-null value. A hot key is spread across ranges in proportion to its share of
    the rows.
    """

    def agg_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        totals = {
            name: F.coalesce(F.sum(name).over(preceding), F.lit(0)) for name in sums
        }
        return totals | {
            name: F.last(name, ignorenulls=True).over(preceding) for name in lasts
        }

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order))).alias(name)

    bucketed_df = _with_range_id(rows, order, cuts).withColumns({**sums, **lasts})
    summary_df = bucketed_df.groupBy(key, RANGE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in sums), *map(last_non_null, lasts)
    )
    # Seed each of a key's ranges after the first with one row aggregating its preceding ranges.
    range_window = Window.partitionBy(key).orderBy(RANGE_COLUMN)
    seed_df = (
        summary_df.withColumns(
            {**agg_preceding(range_window), "_place": F.row_number().over(range_window)}
        )
        .filter("_place > 1")
        .drop("_place")
    )
    return (
        bucketed_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            agg_preceding(
                Window.partitionBy(key, RANGE_COLUMN).orderBy(F.asc_nulls_first(order))
            )
        )
        .filter(F.col(order).isNotNull())
        .drop(RANGE_COLUMN)
    )
