"""Job that deletes workers without orphaning their title or bonus rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tablewright.operators.mutations import delete_unreferenced_where
from tablewright.session import run_concurrently
from tablewright.sources.database import Database, Table

WORKERS = Table("workers", key=("worker_id",))
DELETE_DECISIONS = Table(
    "delete_decisions",
    "worker_id bigint not null, num_titles bigint, num_bonuses bigint, deleted boolean",
    key=("worker_id",),
)


def delete_workers(
    database: Database, condition: Column, titles: DataFrame, bonuses: DataFrame
) -> DataFrame:
    """Delete workers matching ``condition`` unless a title or bonus still references them.

    Record the outcome for each matching worker in the same transaction and return those records.
    """
    child_refs = {
        "num_titles": titles.select("worker_ref_id"),
        "num_bonuses": bonuses.select("worker_ref_id"),
    }
    with database.transaction() as transaction:
        workers = transaction.read(WORKERS)
        delete_result = delete_unreferenced_where(
            workers, "worker_id", condition, child_refs
        )
        run_concurrently(
            database.spark,
            lambda: transaction.replace(WORKERS, delete_result.table),
            lambda: transaction.replace(DELETE_DECISIONS, delete_result.decisions),
        )
    return transaction.read(DELETE_DECISIONS)
