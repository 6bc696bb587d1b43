"""An exact edit-distance self-join that avoids comparing all pairs.

If two strings are within two edits of each other, their substrings at the same window of positions
can be made equal by deleting at most two characters from each. Every string is indexed by the
deletion variants of all its windows, and probes the index with the variants of a single window.
Any window finds all matches, so the most selective one is used. This keeps common phrases, such as
"regional airport", from inflating the number of candidate pairs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import semi_join, lookup
from tablewright.sources.scratch import materialize

MAX_EDITS = 2
WINDOW_SIZE = 10


def _generate_signatures(df: DataFrame) -> DataFrame:
    """Return one ``signature`` per deletion variant of each window, with its ``id`` and ``start``."""
    # Deleting a position past the window is a no-op, which yields the variants with fewer deletions.
    deletions = combinations(range(1, WINDOW_SIZE + MAX_EDITS + 1), MAX_EDITS)
    deletion_positions = F.expr(
        f"array({', '.join(f'array{positions}' for positions in deletions)})"
    )

    def hash_variant(positions):
        variant = F.overlay(
            F.overlay("piece", F.lit(""), positions[1], 1), F.lit(""), positions[0], 1
        )
        return F.xxhash64("block", "start", variant)

    # A longer match may probe with a window that starts past the end of this string.
    window_starts = F.sequence(
        F.lit(1), F.length("text") + MAX_EDITS, F.lit(WINDOW_SIZE)
    )
    return (
        df.withColumn("start", F.explode(window_starts))
        .withColumn("piece", F.substring("text", F.col("start"), F.lit(WINDOW_SIZE)))
        .select(
            "id",
            "start",
            ((F.col("piece") != "") | (F.col("start") == 1)).alias("usable"),
            F.explode(
                F.array_distinct(F.transform(deletion_positions, hash_variant))
            ).alias("signature"),
        )
    )


def find_near_duplicates(df: DataFrame) -> DataFrame:
    """Return all pairs within a ``block`` whose ``text`` differs by at most two edits.

    ``df`` must be materialized and have a unique ``id``. The result has ``id``, the greater
    ``other_id`` and the Levenshtein ``distance`` between the full strings.
    """
    df = df.dropna(subset=["block", "text"])
    signatures = materialize(_generate_signatures(df))
    collision_counts = (
        signatures.groupBy("signature")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    shared_signatures = materialize(lookup(signatures, collision_counts, ["signature"]))

    # A string cannot have a match if any of its windows shares no signature with another string.
    window_counts = df.select(
        "id", F.greatest(F.ceil(F.length("text") / WINDOW_SIZE), F.lit(1)).alias("n")
    )
    window_collisions = (
        shared_signatures.filter("usable")
        .groupBy("id", "start")
        .agg(F.sum("others").alias("others"))
    )
    probe_windows = window_collisions.groupBy("id").agg(
        F.min(F.struct("others", "start"))["start"].alias("start"),
        F.count("*").alias("n"),
    )
    probes = semi_join(
        shared_signatures,
        probe_windows.join(window_counts, ["id", "n"]),
        ["id", "start"],
    )
    candidates = (
        probes.join(
            shared_signatures.select("signature", F.col("id").alias("other_id")),
            "signature",
        )
        .filter("id < other_id")
        .select("id", "other_id")
        .distinct()
    )
    other_df = df.select(
        F.col("id").alias("other_id"), F.col("text").alias("other_text")
    )
    distance = F.levenshtein("text", "other_text", MAX_EDITS).cast("long")
    return (
        candidates.join(df, "id")
        .join(other_df, "other_id")
        .select("id", "other_id", distance.alias("distance"))
        .filter("distance >= 0")
    )
