"""Ad-hoc views of the uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.documents import naming
from tablewright.plans.documents.queries import report_files


def uploads_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uploads that target each report path."""
    valid_uploads = report_files(spark, data_dir).filter(naming.has_valid_key())
    return valid_uploads.groupBy(naming.path().alias("path")).agg(
        F.count("*").alias("num_uploads")
    )
