"""Ad-hoc views of the XML records, for inspecting a batch before or after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import publication_date, quarter_number
from tablewright.plans.publications import facts, normalize
from tablewright.plans.publications.queries import (
    ISSUE_COLUMNS,
    extract_xml_paths,
    loaded_articles,
    materialize_articles,
    xml_records,
)
from tablewright.plans.publications.records import with_article_fields
from tablewright.plans.publications.schema import JOURNAL_KEY


def _read_article_fields(
    spark: SparkSession, data_dir: str, with_authors: bool = False
) -> DataFrame:
    return with_article_fields(xml_records(spark, data_dir), with_authors)


def _count_records(df: DataFrame, *group_cols) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count("*").alias("num_records"))


def record_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's raw PMID attribute, ISSN, title and first author."""
    paths = {
        "pmid": "@PMID",
        "issn": "(PubDetails/Journal)[1]//ISSN",
        "article_title": "PubDetails/ArticleTitle",
        "first_author": "(PubDetails/AuthorList/Author)[1]/*[1]",
    }
    return extract_xml_paths(spark, data_dir, paths).drop("well_formed")


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that have both a journal and a title element, even if empty."""
    complete = _read_article_fields(spark, data_dir).filter(
        "has_journal AND article_title IS NOT NULL"
    )
    return complete.select("record_no", "article_title")


def author_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the author list of every well-formed record, loaded or not, with list positions."""
    exploded_authors = F.posexplode("authors").alias("at", "author")
    mentions = _read_article_fields(spark, data_dir, with_authors=True).select(
        "record_no", exploded_authors
    )
    return mentions.selectExpr("record_no", "at + 1L AS list_position", "author.*")


def date_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per combination of raw date fields and add the normalized date."""
    date_cols = ("year", "month", "free_text_date")
    date_counts = _count_records(_read_article_fields(spark, data_dir), *date_cols)
    date_parts = publication_date(*map(F.col, date_cols))
    return date_counts.withColumns(
        {f"stored_{name}": value for name, value in date_parts.items()}
    )


def free_text_date_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per free-text date and add its year and month substrings."""
    date_counts = _count_records(
        _read_article_fields(spark, data_dir), "free_text_date"
    ).dropna()
    return date_counts.withColumns(
        {
            "year": F.substring("free_text_date", 1, 4),
            "month": F.substring("free_text_date", 6, 3),
        }
    )


def month_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per raw month value and add its quarter, or null if unrecognized."""
    month_counts = _count_records(_read_article_fields(spark, data_dir), "month")
    return month_counts.withColumn("quarter", quarter_number(F.col("month")))


def journal_of_each_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each article to its journal issue, even when the ISSN or date is missing."""
    articles = materialize_articles(spark, data_dir, *ISSUE_COLUMNS)
    journals = normalize.distinct_journals(normalize.number_articles(articles))
    return normalize.with_journal_id(articles, journals).select("pmid", "journal_id")


def journal_peak_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal's maximum yearly article count."""
    articles = loaded_articles(spark, data_dir, with_authors=False)
    yearly_counts = articles.groupBy(*JOURNAL_KEY, "year").count()
    dated_counts = yearly_counts.filter("year IS NOT NULL")
    return dated_counts.groupBy(*JOURNAL_KEY).agg(F.max("count").alias("peak_articles"))


def credited_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated author names for each article."""
    return (
        loaded_articles(spark, data_dir).select("pmid", F.inline("authors")).distinct()
    )


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's name parts and warehouse display name."""
    authors = loaded_articles(spark, data_dir).select(F.inline("authors")).distinct()
    return authors.withColumn("author_name", facts.display_name())
