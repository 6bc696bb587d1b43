"""Query entry points for the ``article_xml`` table in ``data_dir``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import utc_time
from tablewright.operators.joins import lookup
from tablewright.operators.sieve import fetch_rows_by_id
from tablewright.operators.xml_paths import extract_paths
from tablewright.plans.publications import (
    facts,
    identities,
    normalize,
    schema,
)
from tablewright.plans.publications.records import (
    first_records,
    parse_records,
    with_status,
)
from tablewright.plans.publications.schema import (
    ARTICLE_AUTHOR,
    ARTICLES,
    AUTHOR_FACTS,
    AUTHOR_KEY,
    AUTHORS,
    JOURNAL_FACTS,
    JOURNAL_KEY,
    JOURNALS,
)
from tablewright.sources.database import Database, Table
from tablewright.sources.scratch import materialize, scratch_folder
from tablewright.sources.tables import read_table, repartition_if_needed
from tablewright.sources.xml_files import read_numbered_xml, write_numbered_xml

# Records received before this time belong to the first batch, and the rest to the second.
SECOND_BATCH_START = datetime(2024, 10, 1)

ISSUE_COLUMNS = (*schema.ISSUE_KEY, "year", "month", "quarter")

# XPath expressions by output column. The standard load omits most of these fields.
DEFAULT_XML_PATHS = {
    "pmid": "@PMID",
    "article_title": "PubDetails/ArticleTitle",
    "issn_type": ".//ISSN/@IssnType",
    "print_issn": './/ISSN[@IssnType="Print"]',
    "volume": ".//JournalIssue//Volume",
    "affiliation": ".//Affiliation",
    "second_author": "PubDetails/AuthorList/Author[2]/*[1]",
}


def xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records, repartitioning if needed so that parsing uses all cores."""
    records = read_table(spark, data_dir, "article_xml")
    return repartition_if_needed(
        records.select("record_no", "received_at", "record_xml"), "record_no"
    )


def loaded_articles(
    spark: SparkSession, data_dir: str, with_authors: bool = True
) -> DataFrame:
    """Return the parsed articles that a load would store, without writing them."""
    return first_records(parse_records(xml_records(spark, data_dir), with_authors))


def materialize_articles(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize selected columns of the loaded articles for steps that read them repeatedly."""
    with_authors = "authors" in columns
    articles = loaded_articles(spark, data_dir, with_authors)
    count_cols = ["num_authors"] if with_authors else []
    return materialize(articles.select("record_no", "pmid", *count_cols, *columns))


def _build_authors(articles: DataFrame) -> DataFrame:
    return normalize.distinct_authors(normalize.number_articles(articles))


def _build_journals(articles: DataFrame) -> DataFrame:
    return normalize.distinct_journals(normalize.number_articles(articles))


def _build_author_bridge(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    articles = materialize_articles(spark, data_dir, "authors", *extra_cols)
    return normalize.build_author_bridge(
        articles, _build_authors(articles), *extra_cols
    )


def _materialize_author_bridge(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return materialize(_build_author_bridge(spark, data_dir, *extra_cols))


def _create_author_tables(spark: SparkSession, data_dir: str) -> Database:
    database = Database.temporary(spark, "publications")
    articles = materialize_articles(spark, data_dir, "authors")
    authors = database.store(AUTHORS, _build_authors(articles))
    database.store(ARTICLE_AUTHOR, normalize.build_author_bridge(articles, authors))
    return database


def _create_journal_tables(spark: SparkSession, data_dir: str) -> Database:
    database = Database.temporary(spark, "publications")
    articles = materialize_articles(spark, data_dir, "article_title", *ISSUE_COLUMNS)
    journals = database.store(JOURNALS, _build_journals(articles))
    database.store(
        ARTICLES, ARTICLES.own_columns(normalize.with_journal_id(articles, journals))
    )
    return database


def _export_xml(spark: SparkSession, data_dir: str) -> str:
    output_dir = scratch_folder(spark, "article-xml")
    write_numbered_xml(xml_records(spark, data_dir), output_dir, schema.ROOT_TAG)
    return output_dir


def _split_record_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = xml_records(spark, data_dir)
    is_first_batch = F.col("received_at") < utc_time(SECOND_BATCH_START)
    return records.filter(is_first_batch), records.filter(~is_first_batch)


def xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip records through XML files, quarantine rejects and return each record's status."""
    records = read_numbered_xml(spark, _export_xml(spark, data_dir))
    dtypes = {"pmid": "long", "article_title": "string", "num_authors": "long"}
    parsed = parse_records(records).select("record_no", "reason", *dtypes)
    scanned = with_status(materialize(parsed))
    rejected = scanned.filter("status != 'loaded'").selectExpr(
        "record_no", "status AS reason"
    )
    quarantine = Database.temporary(spark, "publications")
    quarantine.store(
        schema.REJECTED_RECORDS, fetch_rows_by_id(records, rejected, "record_no")
    )
    is_valid = F.col("reason").isNull()
    return scanned.select(
        "record_no",
        "status",
        *(
            F.when(is_valid, F.col(name)).cast(dtype).alias(name)
            for name, dtype in dtypes.items()
        ),
    )


def extract_xml_paths(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = DEFAULT_XML_PATHS
) -> DataFrame:
    """Extract one column per named XPath from every record, including invalid records."""
    return extract_paths(
        xml_records(spark, data_dir).drop("received_at"), paths, schema.RECORD_TAG
    )


def extract_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's journal and normalized publication date."""
    return loaded_articles(spark, data_dir, with_authors=False).select(
        "pmid", *ISSUE_COLUMNS
    )


def extract_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every author mention, numbered in input order."""
    articles = materialize_articles(spark, data_dir, "authors")
    return normalize.author_mentions(normalize.number_articles(articles))


def journal_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the distinct journal issues."""
    journals = _build_journals(materialize_articles(spark, data_dir, *ISSUE_COLUMNS))
    return Database.temporary(spark, "publications").store(JOURNALS, journals)


def author_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the distinct authors."""
    authors = _build_authors(materialize_articles(spark, data_dir, "authors"))
    return Database.temporary(spark, "publications").store(AUTHORS, authors)


def _union_facts(authors: DataFrame, journals: DataFrame) -> DataFrame:
    """Union author and journal facts, tagged by ``kind``, filling missing columns with nulls."""
    journals = journals.withColumnRenamed("numsum", "num_articles")
    return authors.withColumn("kind", F.lit("author")).unionByName(
        journals.withColumn("kind", F.lit("journal")), allowMissingColumns=True
    )


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten authors by article count, without building the other facts."""
    mentions_by_author = extract_authors(spark, data_dir).groupBy(*AUTHOR_KEY)
    article_counts = mentions_by_author.agg(
        F.min("mention_no").alias("author_id"),
        F.count_distinct("pmid").alias("num_articles"),
    )
    return facts.top_authors(
        article_counts.withColumn("author_name", facts.display_name())
    )


def top_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal with the most articles per year."""
    articles = loaded_articles(spark, data_dir, with_authors=False)
    return facts.top_journal(
        facts.journal_facts(articles.withColumn("num_articles", F.lit(1)))
    )


def top_authors_per_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal's top three authors by article count."""
    return facts.top_authors_per_journal(
        _build_author_bridge(spark, data_dir, *JOURNAL_KEY)
    )


def journal_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each journal's article counts by month, quarter, year and overall."""
    period_counts = facts.journal_periods(
        loaded_articles(spark, data_dir, with_authors=False)
    )
    return Database.temporary(spark, "warehouse").store(
        schema.JOURNAL_PERIODS, period_counts
    )


def author_yearly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each author's article and co-author counts by year."""
    yearly_facts = facts.author_yearly_facts(
        _materialize_author_bridge(spark, data_dir, "year")
    )
    return Database.temporary(spark, "warehouse").store(
        schema.AUTHOR_YEARLY_FACTS, yearly_facts
    )


def approx_coauthor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each author's number of distinct co-authors from HLL sketches."""
    return facts.approximate_coauthors(_materialize_author_bridge(spark, data_dir))


def approx_journal_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HLL sketches per journal and year, and use them to estimate distinct authors."""
    sketches = facts.journal_author_sketches(loaded_articles(spark, data_dir))
    stored = Database.temporary(spark, "warehouse").store(
        schema.JOURNAL_AUTHOR_SKETCHES, sketches
    )
    return facts.estimate_journal_authors(stored)


def resolve_author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve mentions to people, merging name variants and separating authors who share a name."""
    articles = materialize_articles(spark, data_dir, "authors", *JOURNAL_KEY, "year")
    return identities.resolve_identities(normalize.number_articles(articles))
