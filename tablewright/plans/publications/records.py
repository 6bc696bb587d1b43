"""Parse raw XML records into typed rows, then validate and deduplicate them for loading."""

from __future__ import annotations

from collections.abc import Callable
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewright.functions.dates import publication_date
from tablewright.functions.numbers import parse_integer
from tablewright.operators.constraints import first_failure
from tablewright.operators.joins import lookup
from tablewright.operators.ranking import keep_first
from tablewright.operators.sieve import fetch_rows_by_id
from tablewright.plans.publications.schema import RECORD_TAG

DUPLICATE_PMID_REASON = "repeated_pmid"

# Default value for a missing forename or initials.
MISSING_NAME_PLACEHOLDER = " "

# Schema of the fields parsed from each record. A missing element is null and an empty one is ''.
ARTICLE_FIELDS = """
    pmid string, article_title string, has_journal boolean, issn string, journal_title string,
    year string, month string, free_text_date string,
    authors array<struct<last_name: string, fore_name: string, initials: string>>
"""


def _article_fields(record_xml: Column | str, with_authors: bool) -> Column:
    """Parse XML into an ``ARTICLE_FIELDS`` struct; null unless it is one well-formed article.

    ``from_xml`` cannot extract these fields: it cannot select a child by position, and it mixes
    inline markup with decoded entities, making ``&lt;i&gt;`` and ``<i>`` indistinguishable. This
    step therefore runs as a Python Arrow UDF. The helpers are nested so that they are serialized
    with the UDF, and executors do not need this package installed.
    """
    schema = StructType.fromDDL(ARTICLE_FIELDS)
    arrow_type = to_arrow_type(schema)

    def get_text(element):
        if element is None:
            return None
        return "".join(element.itertext()) if len(element) else element.text or ""

    def find_children(parents, tag):
        return [child for parent in parents for child in parent.findall(tag)]

    def find_descendant(element, tag):
        return None if element is None else next(element.iter(tag), None)

    def get_name_part(author, tag):
        element = author.find(tag)
        return MISSING_NAME_PLACEHOLDER if element is None else get_text(element)

    def parse_article(record):
        try:
            article = ElementTree.fromstring(record or "")
        except ElementTree.ParseError:
            return None
        if article.tag != RECORD_TAG:
            return None
        details = article.findall("PubDetails")
        journal = next(iter(find_children(details, "Journal")), None)
        issue = find_descendant(journal, "JournalIssue")
        author_lists = find_children(details, "AuthorList") if with_authors else []
        return (
            article.get("PMID"),
            get_text(next(iter(find_children(details, "ArticleTitle")), None)),
            journal is not None,
            get_text(find_descendant(journal, "ISSN")),
            get_text(find_descendant(journal, "Title")),
            get_text(find_descendant(issue, "Year")),
            get_text(find_descendant(issue, "Month")),
            get_text(find_descendant(issue, "MedlineDate")),
            [
                (
                    get_text(next(iter(a), None)),
                    get_name_part(a, "ForeName"),
                    get_name_part(a, "Initials"),
                )
                for a in find_children(author_lists, "Author")
            ],
        )

    @F.arrow_udf(schema)
    def read_articles(records: pa.Array) -> pa.Array:
        return pa.array(
            [parse_article(record) for record in records.to_pylist()], arrow_type
        )

    return read_articles(record_xml)


def with_article_fields(records: DataFrame, with_authors: bool = True) -> DataFrame:
    """Replace ``record_xml`` with the ``ARTICLE_FIELDS``, all null for a malformed record.

    Parsing authors costs as much as all other fields combined; ``with_authors=False`` skips it.
    """
    # The generator blocks predicate pushdown, so each record is parsed only once.
    fields = F.inline(F.array(_article_fields("record_xml", with_authors)))
    parsed = records.select("*", fields).drop("record_xml")
    return parsed if with_authors else parsed.drop("authors")


def parse_records(records: DataFrame, with_authors: bool = True) -> DataFrame:
    """Replace ``record_xml`` with the article's fields and a rejection ``reason`` if invalid."""
    pmid = parse_integer(F.col("pmid"))
    reason = first_failure(
        {
            "malformed": F.col("has_journal").isNull(),
            "incomplete": ~F.col("has_journal") | F.col("article_title").isNull(),
            "bad_pmid": pmid.isNull(),
        }
    )
    date_cols = publication_date(F.col("year"), F.col("month"), F.col("free_text_date"))
    count_cols = {"num_authors": F.size("authors")} if with_authors else {}
    return (
        with_article_fields(records, with_authors)
        .withColumns({"pmid": pmid, "reason": reason, **count_cols, **date_cols})
        .drop("has_journal", "free_text_date")
    )


def usable(parsed: DataFrame) -> DataFrame:
    """Filter to well-formed records that have an integer PMID, a journal and a title."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def first_records(parsed: DataFrame, deduplicate: Callable = keep_first) -> DataFrame:
    """Return the articles to load: the first valid record for each PMID."""
    return deduplicate(usable(parsed), ["pmid"], ["record_no"])


def latest_records(parsed: DataFrame) -> DataFrame:
    """Return the most recently received valid record for each PMID."""
    return keep_first(
        usable(parsed), ["pmid"], [F.desc("received_at"), F.desc("record_no")]
    )


def with_status(parsed: DataFrame) -> DataFrame:
    """Add each record's ``status``: 'loaded' or its rejection reason."""
    duplicate_pmids = (
        usable(parsed)
        .groupBy("pmid")
        .agg(F.min("record_no").alias("_first"), F.count("*").alias("_records"))
        .where("_records > 1")
    )
    dedup_status = F.when(
        F.col("record_no") > F.col("_first"), DUPLICATE_PMID_REASON
    ).otherwise("loaded")
    return (
        lookup(parsed, duplicate_pmids, ["pmid"], "left")
        .withColumn("status", F.coalesce("reason", dedup_status))
        .drop("_first", "_records")
    )


def rejected_records(
    records: DataFrame, parsed: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return ``record_no``, ``reason`` and raw XML for parsed records not in ``accepted``."""
    reason = F.coalesce("reason", F.lit(DUPLICATE_PMID_REASON)).alias("reason")
    rejected = parsed.select("record_no", reason).join(
        accepted, "record_no", "left_anti"
    )
    return fetch_rows_by_id(
        records.select("record_no", "record_xml"), rejected, "record_no"
    )
