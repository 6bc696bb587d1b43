"""Build dimension members for new natural keys and identify duplicate members.

Keys are matched using Spark's column comparison, so collated keys follow their collation rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import anti_join, with_group_totals
from tablewright.operators.ordering import with_ordinal
from tablewright.operators.ranking import keep_first
from tablewright.sources.scratch import materialize


def build_new_members(
    df: DataFrame,
    dim_df: DataFrame,
    key: Sequence[str],
    order: str,
    id_col: str,
    last_id: int,
) -> DataFrame:
    """Return the first row per key missing from the dimension, with a surrogate ID in ``id_col``.

    IDs are consecutive from ``last_id + 1``, in the ``order`` in which the keys first appear. Once
    these rows are appended, a ``lookup`` on the key finds an ID for every row of ``df``.
    """
    new_members_df = anti_join(keep_first(df, key, [order]), dim_df, key)
    return with_ordinal(materialize(new_members_df), order, id_col, last_id)


def map_to_survivor_ids(
    dim_df: DataFrame, key: Sequence[str], id_col: str
) -> DataFrame:
    """Map each ID to its ``survivor``, the minimum ID among members with the same key."""
    return with_group_totals(dim_df, key, survivor=F.min(id_col)).select(
        id_col, "survivor"
    )
