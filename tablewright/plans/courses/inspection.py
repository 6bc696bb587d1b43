"""Ad-hoc queries on course authors, and dry runs of routine changes against a temporary copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import is_email
from tablewright.operators.ordering import with_ordinal
from tablewright.plans.courses import jobs, schema
from tablewright.plans.courses.audit import format_author_image
from tablewright.plans.courses.changelog import value_rejection_reason
from tablewright.plans.courses.queries import (
    RUN_TIME,
    create_temp_audited_database,
    author_changes,
    course_authors,
    create_temp_course_database,
)
from tablewright.sources.catalog import CatalogDatabase
from tablewright.sources.database import Database, Table

# Pending authors who have not been assigned an id yet.
APPLICATIONS = Table(
    "applications",
    "seq bigint not null, applied_on date not null, aid bigint, name string, email string",
    key=("seq",),
)


def _get_affiliation_names(spark: SparkSession) -> DataFrame:
    return jobs.affiliations(spark).selectExpr(
        "CAST(affid AS string) AS affiliation", "affname"
    )


def _read_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        author_changes(spark, data_dir)
        .filter(F.col("dml_type") == schema.INSERT)
        .distinct()
    )


def course_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the course database into typed catalog tables and count their rows with Spark SQL."""
    source_db = create_temp_course_database(spark, data_dir)
    catalog_db = CatalogDatabase.temporary(spark, "courses")
    count_queries = []
    for table in (*schema.COURSE_TABLES, schema.AUTHOR_REJECTS):
        catalog_db.drop(table.name)
        catalog_db.create(table.name, table.schema)
        catalog_db.append(table.name, source_db.read(table))
        count_queries.append(
            f"SELECT '{table.name}', count(*) FROM {catalog_db.qualified(table.name)}"
        )
    return spark.sql(" UNION ALL ".join(count_queries)).toDF("table_name", "row_count")


def affiliated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors with a known affiliation, including the affiliation name."""
    authors = course_authors(spark, data_dir).join(
        _get_affiliation_names(spark), "affiliation"
    )
    return authors.select("aid", "name", "affname")


def requested_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's affiliation name, or null if the affiliation is missing or unknown."""
    requested = author_changes(spark, data_dir).select("affiliation", "seq").distinct()
    return requested.join(_get_affiliation_names(spark), "affiliation", "left")


def author_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author formatted as an audit log row image."""
    row_image = format_author_image(F.struct(*schema.AUTHOR_VALUES)).alias("row_data")
    return course_authors(spark, data_dir).select("aid", row_image)


def next_author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id that each valid insert in the change log will be assigned."""
    last_aid = course_authors(spark, data_dir).agg(F.max("aid")).first()[0] or 0
    valid_inserts = _read_inserts(spark, data_dir).filter(
        value_rejection_reason().isNull()
    )
    return with_ordinal(valid_inserts.select("seq"), "seq", "aid", last_aid)


def stored_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert pending authors into ``APPLICATIONS``, casting timestamps to dates and leaving ids null."""
    applied_on = F.col("changed_at").alias("applied_on")
    applications = _read_inserts(spark, data_dir).select(
        "email", "name", applied_on, "seq"
    )
    database = Database.temporary(spark, "courses")
    with database.transaction() as transaction:
        transaction.create(APPLICATIONS)
    jobs.insert_rows(database, APPLICATIONS, applications)
    return database.read(APPLICATIONS)


def trail_of_batch_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries from inserting the author batches in which every row is valid."""
    database = create_temp_audited_database(spark, data_dir)
    jobs.insert_atomically(database, author_changes(spark, data_dir))
    return database.read(schema.AUDIT_LOG).drop("seq")


def trail_of_email_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries from trimming and lowercasing email addresses."""
    database = create_temp_audited_database(spark, data_dir)
    normalized_email = F.lower(F.trim("email"))
    jobs.update_authors(
        database,
        F.col("email") != normalized_email,
        {"email": normalized_email},
        RUN_TIME,
    )
    return database.read(schema.AUDIT_LOG).drop("seq")


def trail_of_unreachable_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries from deleting authors with a malformed email address."""
    database = create_temp_audited_database(spark, data_dir)
    jobs.delete_authors(database, ~is_email(F.col("email")), RUN_TIME)
    return database.read(schema.AUDIT_LOG).drop("seq")
