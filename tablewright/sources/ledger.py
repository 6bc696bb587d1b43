"""Detect already processed rows at a cost that scales with the batch rather than the full history.

Keys such as statement numbers mostly increase. A key above the maximum stored key is new, so it
needs no lookup. The rest are looked up only within the key ranges that contain them: Spark uses
those ranges to prune the partitions of a ``Ledger`` and to skip row groups in any table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import number_array
from tablewright.operators.joins import anti_join, find_matching_stored_rows
from tablewright.sources.database import Snapshot, Table, Transaction
from tablewright.sources.tables import empty_table

# Keys that differ only in this many low bits are grouped into the same range.
MIN_KEY_RANGE_BITS = 16
# Maximum number of key ranges per batch, for writes and for lookups.
MAX_WRITE_RANGES = 16
MAX_READ_RANGES = 128

KEY_BOUND_COLUMNS = ("least_key", "greatest_key")


def _compute_key_ranges(
    df: DataFrame, key: str, max_ranges: int
) -> tuple[int, list[tuple[int, int]]]:
    """Bucket the keys into at most ``max_ranges`` ranges; return the bit shift and the ranges."""
    shift_bits = MIN_KEY_RANGE_BITS
    keys_df = df.select(key).dropna()
    while True:
        bounds_df = keys_df.groupBy(F.shiftright(key, shift_bits)).agg(
            F.min(key), F.max(key)
        )
        key_ranges = [
            (min_key, max_key)
            for _, min_key, max_key in bounds_df.limit(max_ranges + 1).collect()
        ]
        if len(key_ranges) <= max_ranges:
            return shift_bits, key_ranges
        shift_bits += 4


def _overlaps_ranges(
    key_ranges: list[tuple[int, int]], min_column: str, max_column: str
) -> Column:
    """Build a predicate testing whether ``[min_column, max_column]`` overlaps any key range."""
    predicates = (
        f"{min_column} <= {end} AND {max_column} >= {start}"
        for start, end in key_ranges
    )
    return F.expr(" OR ".join(predicates))


class Ledger(Table):
    """A table of processed integer keys, partitioned by key range."""

    @classmethod
    def of(cls, name: str, key: str) -> Ledger:
        columns = ", ".join(
            [
                f"{key} bigint not null",
                *(f"{bound} bigint" for bound in KEY_BOUND_COLUMNS),
            ]
        )
        return cls(name, columns, key=(key,), partition_by=KEY_BOUND_COLUMNS)

    def record(self, transaction: Transaction, df: DataFrame) -> int:
        """Append the keys in ``df`` to the ledger and return the number written."""
        (key,) = self.key
        shift_bits, key_ranges = _compute_key_ranges(df, key, MAX_WRITE_RANGES)
        if not key_ranges:
            return 0
        range_ids = number_array(
            (min_key >> shift_bits for min_key, _ in key_ranges), "long"
        )
        bounds = {
            bound: F.map_from_arrays(range_ids, number_array(values, "long"))[
                F.shiftright(key, shift_bits)
            ]
            for bound, values in zip(KEY_BOUND_COLUMNS, zip(*key_ranges))
        }
        return transaction.append(self, df.select(key).withColumns(bounds))

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Widen the key ranges so that adjacent batches are compacted into one partition."""
        (min_key, max_key), low_bits_mask = (
            map(F.col, KEY_BOUND_COLUMNS),
            2**MIN_KEY_RANGE_BITS - 1,
        )
        aligned_bounds = min_key.bitwiseAND(~low_bits_mask), max_key.bitwiseOR(
            low_bits_mask
        )
        return super().regrouped(
            df.withColumns(dict(zip(KEY_BOUND_COLUMNS, aligned_bounds)))
        )


def get_existing_rows(
    snapshot: Snapshot, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Return the stored rows whose key is in ``incoming_df``. Requires a single integer key."""
    (key,) = table.key
    candidates_df = incoming_df.filter(F.col(key) <= snapshot.greatest_key(table))
    key_ranges = (
        []
        if snapshot.is_unwritten(table)
        else _compute_key_ranges(candidates_df, key, MAX_READ_RANGES)[1]
    )
    if not key_ranges:
        return empty_table(snapshot.spark, table.schema)
    pruned_df = snapshot.read(table).filter(_overlaps_ranges(key_ranges, key, key))
    if isinstance(table, Ledger):
        pruned_df = pruned_df.filter(_overlaps_ranges(key_ranges, *KEY_BOUND_COLUMNS))
    return find_matching_stored_rows(pruned_df, candidates_df, table.key)


def get_unprocessed_rows(
    snapshot: Snapshot, ledger: Ledger, incoming_df: DataFrame
) -> DataFrame:
    """Return the incoming rows whose key is not in the ledger."""
    return anti_join(
        incoming_df, get_existing_rows(snapshot, ledger, incoming_df), ledger.key
    )
