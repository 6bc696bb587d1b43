"""Query entry points for the ``report_files`` table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.documents import jobs, naming
from tablewright.plans.documents.uploads import read_delivery, write_delivery
from tablewright.sources.database import Database
from tablewright.sources.scratch import scratch_folder
from tablewright.sources.tables import read_table, repartition_if_needed


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploads, including their content."""
    return read_table(spark, data_dir, "report_files")


def store_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the uploads as files, ingest them and return metadata for the stored reports."""
    staging_dir = scratch_folder(spark, "uploads")
    write_delivery(
        repartition_if_needed(report_files(spark, data_dir), "upload_id"), staging_dir
    )
    store = Database.temporary(spark, "reports")
    jobs.ingest_uploads(store, read_delivery(spark, staging_dir), staging_dir)
    return jobs.describe_reports(store)


def fetch_reports(
    spark: SparkSession, data_dir: str, year: str = "2021", quarter: str = "Q2"
) -> DataFrame:
    """Ingest the uploads and return each customer's latest report for the given quarter."""
    store = Database.temporary(spark, "reports")
    jobs.ingest_uploads(store, report_files(spark, data_dir))
    return jobs.fetch_quarter(store, year, quarter)


def export_report_tree(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the uploads, export the reports by year, quarter and customer, and list the files."""
    store = Database.temporary(spark, "reports")
    root = root or scratch_folder(spark, "tree")
    jobs.ingest_uploads(store, report_files(spark, data_dir))
    jobs.export_folder_tree(store, root)
    return jobs.describe_folder_tree(spark, root)


def report_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's file name and target folder, or nulls if its key is invalid."""
    return naming.build_target_paths(report_files(spark, data_dir))


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing quarters between each customer's first and last report."""
    valid_uploads = report_files(spark, data_dir).filter(
        naming.rejection_reason().isNull()
    )
    return naming.find_missing_quarters(valid_uploads)
