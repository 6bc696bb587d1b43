"""Corpus column expressions and helpers for joining findings back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.operators.sieve import build_bitmap_predicate
from tablewright.session import is_broadcast


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def utf8() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text().cast("binary").alias("utf8")


def row_key() -> Column:
    """Return a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64(text()).alias("digest")).alias("row_key")


ROW_KEY = "row_key struct<doc_id: long, digest: long>"


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join materialized findings on ``row_key``, nesting each row in a ``document`` struct.

    Most rows have no finding, so a bitmap prefilter lets them bypass the shuffle.
    """
    keyed = docs.select(row_key(), F.struct("*").alias("document"))
    if is_broadcast(findings):
        return keyed.join(findings, "row_key", "left")
    is_candidate = build_bitmap_predicate(findings, F.col("row_key"))
    candidates = keyed.filter(is_candidate).join(findings, "row_key", "left")
    return candidates.unionByName(keyed.filter(~is_candidate), allowMissingColumns=True)


def update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists and has an integral type.

    Counts that overflow the type become null. A non-integral ``n_chars`` column is left unchanged.
    """
    data_type = docs.schema["n_chars"].dataType if "n_chars" in docs.columns else None
    if not isinstance(data_type, IntegralType):
        return docs
    return docs.withColumn("n_chars", F.length("text").try_cast(data_type))
