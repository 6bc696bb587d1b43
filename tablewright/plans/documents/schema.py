"""Table definitions for the report store."""

from tablewright.sources.database import Table

REPORT_ROOT = "docDB/reports"
REPORT_KEY = ("customer", "report_year", "report_quarter")
QUARTERS = ("Q1", "Q2", "Q3", "Q4")

UPLOAD_METADATA_SCHEMA = """
    upload_id bigint, uploaded_at timestamp_ntz, customer string, report_year string,
    report_quarter string
"""
UPLOAD_SCHEMA = f"{UPLOAD_METADATA_SCHEMA}, content binary"

# Latest report per key, partitioned by year and quarter and sorted by customer within files.
# Partitioning by customer as well would create one small file per report.
REPORTS = Table(
    "reports",
    f"{UPLOAD_SCHEMA}, year string, quarter string",
    key=REPORT_KEY,
    partition_by=("year", "quarter"),
)
# Metadata for all valid uploads, including superseded ones.
UPLOAD_LOG = Table("upload_log", UPLOAD_METADATA_SCHEMA, key=("upload_id",))
UPLOAD_REJECTS = Table(
    "upload_rejects", f"{UPLOAD_SCHEMA}, reason string", key=("upload_id",)
)
STORE_TABLES = (REPORTS, UPLOAD_LOG, UPLOAD_REJECTS)

# Reports skipped by the last export because of invalid file names.
UNEXPORTED_REPORTS = Table(
    "unexported_reports", f"{UPLOAD_METADATA_SCHEMA}, reason string", key=REPORT_KEY
)

# Inbox files whose names cannot be parsed into a report key, each with its latest content.
INBOX_REJECTS = Table(
    "inbox_rejects",
    "file_name string not null, sha256 string, content binary, reason string",
    key=("file_name",),
)
