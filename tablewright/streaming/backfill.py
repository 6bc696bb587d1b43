"""Backfill a streaming job by replaying an existing table in sequential batches."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.ordering import compute_range_bounds
from tablewright.sources.scratch import scratch_folder
from tablewright.streaming.sink import publish_to_inbox, write_parquet


def backfill(
    df: DataFrame,
    order: Column,
    start_job: Callable[[str], StreamingQuery],
    write: Callable[[DataFrame, str], None] = write_parquet,
    num_batches: int = 3,
) -> None:
    """Publish all rows to a new inbox in ascending ranges of the numeric ``order``, nulls first.

    After each range is published, ``start_job(inbox)`` resumes from its checkpoint and runs to
    completion, so each range is processed as one micro-batch regardless of its size.
    """
    inbox = scratch_folder(df.sparkSession, "inbox")
    bounds = compute_range_bounds(df, order, num_batches)
    range_key = F.coalesce(order.cast("double"), F.lit(bounds[0]))
    for batch_index, (lower, upper) in enumerate(pairwise([-inf, *bounds, inf])):
        batch_df = df.filter((range_key > lower) & (range_key <= upper))
        publish_to_inbox(batch_df, inbox, f"delivery-{batch_index:04d}", write)
        start_job(inbox).awaitTermination()
