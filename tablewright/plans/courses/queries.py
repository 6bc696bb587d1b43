"""Query entry points for the course authors, author changes and modules in ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import utc_time
from tablewright.plans.courses import changelog, jobs, schema
from tablewright.plans.courses.schema import AUDIT_LOG, AUDITED_AUTHORS, AUTHOR_VALUES
from tablewright.sources.database import Database
from tablewright.sources.scratch import materialize, scratch_folder
from tablewright.sources.tables import read_table

RUN_TIME = datetime(2025, 1, 1)
MIDYEAR = datetime(2024, 7, 1)


def course_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full author table, before any changes are applied."""
    return read_table(spark, data_dir, "course_authors")


def author_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated change log, including redelivered statements."""
    return read_table(spark, data_dir, "author_changes")


def create_temp_course_database(spark: SparkSession, data_dir: str) -> Database:
    """Create a temporary course database containing the valid authors."""
    database = Database.temporary(spark, "courses")
    jobs.build_course_database(database, course_authors(spark, data_dir))
    return database


def create_temp_audited_database(spark: SparkSession, data_dir: str) -> Database:
    """Create a temporary database containing all authors and an empty audit log."""
    database = Database.temporary(spark, "audited-authors")
    jobs.start_auditing(database, course_authors(spark, data_dir))
    return database


def _replay_author_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    authors = course_authors(spark, data_dir)
    last_aid = authors.agg(F.max("aid")).first()[0] or 0
    statements = materialize(
        changelog.validate_changes(author_changes(spark, data_dir))
    )
    return materialize(changelog.replay_changes(statements, authors, last_aid))


def _create_database_with_modules(spark: SparkSession, data_dir: str) -> Database:
    database = create_temp_course_database(spark, data_dir)
    batches = (
        read_table(spark, data_dir, name)
        for name in ("course_modules", "module_authors")
    )
    jobs.insert_module_batches(database, *batches)
    return database


def course_database_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the course job end to end and return the row count of each output table."""
    return jobs.run_course_database(spark, data_dir, scratch_folder(spark, "courses"))


def insert_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the module batches with no key violations and return the modules with their authors."""
    snapshot = _create_database_with_modules(spark, data_dir).snapshot()
    modules_with_authors = snapshot.read(schema.MODULES).join(
        snapshot.read(schema.AUTHOR_MODULE), "number", "left"
    )
    return modules_with_authors.select(
        "number", "aid", "title", "length_in_min", "batch_id"
    )


def change_authors_under_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try two updates and two deletes with foreign keys enforced; report on each matched author."""
    database = _create_database_with_modules(spark, data_dir)
    affiliation = F.col("affiliation").cast("long")
    script = [
        jobs.Statement(F.lit(True), {"affiliation": affiliation + 1}),
        jobs.Statement(affiliation == 1, {"affiliation": F.lit(2)}),
        jobs.Statement(affiliation == 3),
        jobs.Statement((affiliation == 3) & ~F.col("has_modules")),
    ]
    report = jobs.run_script(database, script, RUN_TIME)
    is_applied = F.col("audit_id").isNotNull().alias("applied")
    return report.join(database.read(AUDIT_LOG), ["aid", "audit_id"], "left").select(
        "statement_no", "aid", "violation", is_applied, "old_row_data", "new_row_data"
    )


def build_author_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the course database and return its authors with their affiliation names."""
    snapshot = create_temp_course_database(spark, data_dir).snapshot()
    authors = snapshot.read(schema.AUTHORS).join(
        snapshot.read(schema.AFFILIATIONS), "affid"
    )
    return authors.select("aid", "name", "email", "affid", "affname")


def author_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's outcome: 'applied' with the author ID, or the failure reason."""
    replayed = _replay_author_changes(spark, data_dir)
    quarantine = Database.temporary(spark, "audited-authors")
    quarantine.store(schema.FAILED_CHANGES, changelog.get_failed_changes(replayed))
    return replayed.select(
        "seq",
        F.coalesce("reason", F.lit("applied")).alias("outcome"),
        F.when(F.col("reason").isNull(), F.col("target")).alias("aid"),
    )


def apply_author_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log and return each author with the ``seq`` of their latest change."""
    database = create_temp_audited_database(spark, data_dir)
    jobs.apply_changes(database, author_changes(spark, data_dir))
    last_seq_by_author = (
        database.read(AUDIT_LOG).groupBy("aid").agg(F.max("seq").alias("last_seq"))
    )
    return database.read(AUDITED_AUTHORS).join(last_seq_by_author, "aid", "left")


def author_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log and return the resulting audit log."""
    database = create_temp_audited_database(spark, data_dir)
    jobs.apply_changes(database, author_changes(spark, data_dir))
    return database.read(AUDIT_LOG)


def author_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author version history (SCD type 2) from the change log, store it and return it."""
    applied = changelog.get_applied_changes(_replay_author_changes(spark, data_dir))
    versions = changelog.build_author_history(applied, course_authors(spark, data_dir))
    return Database.temporary(spark, "audited-authors").store(
        schema.AUTHOR_HISTORY, versions
    )


def authors_as_of(
    spark: SparkSession, data_dir: str, as_of_seq: int | None = None
) -> DataFrame:
    """Return the author versions just after a statement, by default the last before midyear."""
    if as_of_seq is None:
        earlier_changes = author_changes(spark, data_dir).filter(
            F.col("changed_at") < utc_time(MIDYEAR)
        )
        as_of_seq = earlier_changes.agg(F.max("seq")).first()[0]
    return changelog.get_authors_as_of(author_history(spark, data_dir), as_of_seq)


def insert_authors_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the fully valid batches and return the new authors with their audit after-images."""
    database = create_temp_audited_database(spark, data_dir)
    new_authors = jobs.insert_atomically(database, author_changes(spark, data_dir))
    after_images = database.read(AUDIT_LOG).select("aid", "new_row_data")
    return new_authors.select("aid", "batch_id", "seq", *AUTHOR_VALUES).join(
        after_images, "aid"
    )


def update_authors_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make non-contractors full-time, lowercase their emails and return before/after images."""
    database = create_temp_audited_database(spark, data_dir)
    assignments = {"affiliation": F.lit("2"), "email": F.lower("email")}
    jobs.update_authors(database, F.col("affiliation") != "3", assignments, RUN_TIME)
    is_matched = F.col("audit_id").isNotNull().alias("matched")
    return (
        database.read(AUDITED_AUTHORS)
        .join(database.read(AUDIT_LOG), "aid", "left")
        .select("aid", *AUTHOR_VALUES, is_matched, "old_row_data", "new_row_data")
    )


def delete_authors_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the authors who are neither part-time nor full-time, and return the audit log."""
    database = create_temp_audited_database(spark, data_dir)
    jobs.delete_authors(database, ~F.col("affiliation").isin("1", "2"), RUN_TIME)
    return database.read(AUDIT_LOG).drop("seq")
