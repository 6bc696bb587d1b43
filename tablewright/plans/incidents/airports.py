"""The airport dimension.

The natural key is name and state, compared in lowercase or using a Spark ``collation`` if given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import match_key
from tablewright.operators.dimensions import build_new_members, map_to_survivor_ids
from tablewright.operators.similarity import find_near_duplicates

JOIN_KEYS = ["airport_key", "state_key"]


def _with_join_keys(
    df: DataFrame, name_col: str, state_col: str, collation: str | None
) -> DataFrame:
    key_exprs = (match_key(column, collation) for column in (name_col, state_col))
    return df.withColumns(dict(zip(JOIN_KEYS, key_exprs)))


def get_airport_keys(airports: DataFrame, collation: str | None = None) -> DataFrame:
    """Return each ``airport_id`` with its join keys, ``airport_key`` and ``state_key``."""
    return _with_join_keys(airports, "airport_name", "state", collation).select(
        "airport_id", *JOIN_KEYS
    )


def build_new_airports(
    df: DataFrame,
    order: str,
    airports: DataFrame,
    last_id: int,
    collation: str | None = None,
) -> DataFrame:
    """Build dimension rows for the ``airport`` and ``origin`` pairs missing from ``airports``.

    Each row uses the spelling of its first occurrence by ``order``. Surrogate keys are assigned
    in the same order, starting after ``last_id``.
    """
    spellings = df.groupBy("airport", "origin").agg(F.min(order).alias("first_seen"))
    candidates = _with_join_keys(spellings, "airport", "origin", collation)
    existing_keys = get_airport_keys(airports, collation)
    new_airports = build_new_members(
        candidates, existing_keys, JOIN_KEYS, "first_seen", "airport_id", last_id
    )
    return new_airports.selectExpr(
        "airport_id", "airport AS airport_name", "origin AS state"
    )


def with_airport_id(
    df: DataFrame, airports: DataFrame, collation: str | None = None
) -> DataFrame:
    """Replace ``airport`` and ``origin`` with ``airport_id``, which is null for unmatched rows."""
    keyed_df = _with_join_keys(df, "airport", "origin", collation).drop(
        "airport", "origin"
    )
    return keyed_df.join(get_airport_keys(airports, collation), JOIN_KEYS, "left").drop(
        *JOIN_KEYS
    )


def map_airports_to_survivors(airports: DataFrame, collation: str | None) -> DataFrame:
    """Map each ``airport_id`` to its ``survivor``, the lowest ID with the same join keys."""
    return map_to_survivor_ids(
        get_airport_keys(airports, collation), JOIN_KEYS, "airport_id"
    )


def find_name_variants(airports: DataFrame) -> DataFrame:
    """Find likely misspellings: airport names in the same state with an edit distance of 1 or 2."""
    pairs = find_near_duplicates(get_airport_keys(airports).toDF("id", "text", "block"))
    names = airports.select("airport_id", "airport_name")
    return (
        pairs.withColumnRenamed("id", "airport_id")
        .join(names, "airport_id")
        .join(names.toDF("other_id", "other_name"), "other_id")
        .select("airport_id", "other_id", "airport_name", "other_name", "distance")
    )
