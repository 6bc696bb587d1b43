"""Build audit log entries for author changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import recode, format_row_image
from tablewright.operators.ordering import RangeBounds, with_ordinal
from tablewright.plans.courses.schema import AFFILIATION_NAMES, AUDIT_LOG


def format_author_image(author: Column) -> Column:
    """Format an author struct as text. Return null for a null author or an unknown affiliation."""
    affiliation = recode(author["affiliation"], AFFILIATION_NAMES)
    return format_row_image(
        {"Name": author["name"], "Email": author["email"], "Affiliation": affiliation}
    )


def build_audit_entries(
    changes: DataFrame, order: str, last_audit_id: int = 0, cuts: RangeBounds = None
) -> DataFrame:
    """Build audit log rows from the ``old`` and ``new`` structs, with ids after ``last_audit_id``."""
    row_images = {
        f"{side}_row_data": format_author_image(F.col(side)) for side in ("old", "new")
    }
    entries = changes.withColumns(row_images).withColumnRenamed(
        "changed_at", "dml_timestamp"
    )
    return with_ordinal(
        AUDIT_LOG.own_columns(entries), order, "audit_id", last_audit_id, cuts
    )
