"""Normalize articles into journals, authors and an article-author bridge table.

Each surrogate key is the position of the entity's first occurrence in the input. Keys therefore
have gaps, and do not depend on how the input is split into files or partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup
from tablewright.operators.ordering import with_running_totals
from tablewright.operators.ranking import keep_first
from tablewright.plans.publications.schema import AUTHOR_KEY, ISSUE_KEY, JOURNALS


def number_articles(articles: DataFrame) -> DataFrame:
    """Add ``article_no`` and, if authors are included, the running mention count ``last_mention``.

    A running total of author counts per article avoids a separate sort of the mentions.
    """
    increments = {"article_no": F.lit(1)}
    if "authors" in articles.columns:
        increments["last_mention"] = F.col("num_authors")
    return with_running_totals(articles, "record_no", increments)


def author_mentions(numbered: DataFrame) -> DataFrame:
    """Explode author lists into one row per mention, with ``list_position`` and ``mention_no``."""
    offset = (F.col("last_mention") - F.col("num_authors")).alias("before")
    mentions = numbered.select(
        "pmid", offset, F.posexplode("authors").alias("at", "author")
    )
    position = (F.col("at") + 1).cast("long")
    return mentions.select(
        (F.col("before") + position).alias("mention_no"),
        "pmid",
        position.alias("list_position"),
        "author.*",
    )


def distinct_authors(numbered: DataFrame, id_offset: int = 0) -> DataFrame:
    """Deduplicate authors. ``author_id`` is the first ``mention_no`` plus ``id_offset``."""
    author_id = (F.min("mention_no") + id_offset).alias("author_id")
    authors = author_mentions(numbered).groupBy(*AUTHOR_KEY).agg(author_id)
    return authors.select("author_id", *AUTHOR_KEY)


def distinct_journals(numbered: DataFrame, id_offset: int = 0) -> DataFrame:
    """Keep the first row per journal issue. ``journal_id`` is ``article_no`` plus ``id_offset``."""
    issues = numbered.withColumn("journal_id", F.col("article_no") + id_offset).select(
        *JOURNALS.names
    )
    return keep_first(issues, ISSUE_KEY, ["journal_id"])


def with_journal_id(articles: DataFrame, journals: DataFrame) -> DataFrame:
    """Add the ``journal_id`` of each article's issue."""
    return lookup(
        articles, journals.select("journal_id", *ISSUE_KEY), ISSUE_KEY, "left"
    )


def build_author_bridge(
    articles: DataFrame, authors: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return distinct ``pmid`` and ``author_id`` pairs, with ``extra_cols`` from the articles."""
    mentions = articles.select("pmid", *extra_cols, F.inline("authors"))
    resolved = lookup(mentions, authors, AUTHOR_KEY, "left")
    return resolved.select("pmid", "author_id", *extra_cols).distinct()
