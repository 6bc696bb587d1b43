"""Prefilter a wide table to select a few rows without shuffling the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import semi_join
from tablewright.operators.ranking import Order, keep_first
from tablewright.session import is_broadcast
from tablewright.sources.scratch import materialize

BITS_PER_KEY = 256
MAX_BITMAP_WORDS = 2**21


def build_bitmap_predicate(keys_df: DataFrame, key: Column) -> Column:
    """Build a predicate matching all keys in materialized ``keys_df``, with few false positives.

    The bitmap is capped at 16 MiB. With more keys than bits it is ineffective, so all rows pass.
    """
    num_keys = keys_df.count()
    if num_keys > 64 * MAX_BITMAP_WORDS:
        return F.lit(True)
    num_words = min(num_keys * BITS_PER_KEY // 64 + 1, MAX_BITMAP_WORDS)
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * num_words)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_offset = bit_index % 64
    zeros_df = keys_df.sparkSession.range(num_words).select(
        F.col("id").alias("word"), F.lit(0).alias("bits")
    )
    masks_df = keys_df.select(
        word_index, F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    )
    words_df = (
        zeros_df.union(masks_df).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    bitmap_df = words_df.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    )
    return F.getbit(bitmap_df.scalar()[word_index], bit_offset) == 1


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in the materialized ``keys_df`` without a shuffle.

    A few false-positive keys may also pass. Any key that passes keeps all of its rows.
    """
    if is_broadcast(keys_df):
        return semi_join(df, keys_df, [key])
    return df.filter(build_bitmap_predicate(keys_df, F.col(key)))


def fetch_rows_by_id(wide: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Join ``ids_df`` to ``wide`` on the integer column ``id_col``.

    If Spark will not broadcast ``ids_df``, ``wide`` is prefiltered with a bitmap during the scan.
    False positives increase beyond roughly ten million IDs, but the join result is always exact.
    """
    ids_df = materialize(ids_df)
    if not is_broadcast(ids_df):
        wide = wide.filter(build_bitmap_predicate(ids_df, F.col(id_col).cast("long")))
    return ids_df.join(wide, id_col)


def keep_first_in_place(wide: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate a materialized table like ``keep_first``, scanning it three times.

    Keys are counted separately, so a full row is only shuffled if its key may be a duplicate.
    """
    if is_broadcast(wide):
        return keep_first(wide, key, order)
    counts_df = wide.groupBy(*key).agg(F.count("*").alias("_rows"))
    maybe_duplicate = build_bitmap_predicate(
        materialize(counts_df.filter("_rows > 1")), F.xxhash64(*key)
    )
    return wide.filter(~maybe_duplicate).unionByName(
        keep_first(wide.filter(maybe_duplicate), key, order)
    )
