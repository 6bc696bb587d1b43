"""The command line: one command per job, for ``python -m tablewright`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tablewright.entry_points import discover_entry_points
from tablewright.functions.text import ACCENT_INSENSITIVE_COLLATION
from tablewright.operators.xml_paths import extract_paths
from tablewright.plans.courses import jobs as course_jobs
from tablewright.plans.courses.schema import AUDIT_LOG
from tablewright.plans.documents import jobs as document_jobs
from tablewright.plans.documents.inbox import reconcile_inbox
from tablewright.plans.documents.uploads import read_named_reports
from tablewright.plans.incidents import jobs as incident_jobs
from tablewright.plans.loads import jobs as load_jobs
from tablewright.plans.media.jobs import run_media_store
from tablewright.plans.publications import jobs as publication_jobs
from tablewright.plans.publications.transfer import KeyedWarehouse
from tablewright.session import build_session
from tablewright.sources.csv_splits import CsvFormat
from tablewright.sources.database import Database
from tablewright.sources.jdbc import Connection
from tablewright.sources.xml_files import read_xml
from tablewright.streaming import courses, documents, incidents, publications

STREAMS = {
    "strike-files": incidents.load_strike_files,
    "unnumbered-strike-files": partial(incidents.load_strike_files, numbered=False),
    "incident-requests": incidents.add_requested_incidents,
    "request-outcomes": incidents.count_request_outcomes,
    "author-changes": courses.audit_changes,
    "journal-facts": publications.update_journal_facts,
    "publication-files": publications.load_publication_files,
    "report-uploads": documents.file_uploads,
}

# The rows of a stored description that are printed.
MAX_DISPLAY_ROWS = 200


def _build_csv_format(args: argparse.Namespace) -> CsvFormat:
    return CsvFormat(args.delimiter, args.encoding)


def profile_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile every column of a CSV file of any size, before it is loaded."""
    profile = load_jobs.profile_csv(
        Database(spark, args.output), args.csv, _build_csv_format(args)
    )
    profile.orderBy("position").show(MAX_DISPLAY_ROWS, truncate=False)


def list_xml_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """List every element and attribute path that the records of XML documents have."""
    inventory = load_jobs.build_xml_path_inventory(
        Database(spark, args.output), args.xml
    )
    inventory.orderBy("path").show(MAX_DISPLAY_ROWS, truncate=False)


def extract_xml(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the records of XML documents to a new Parquet folder, with columns given by XPath."""
    records = read_xml(spark, args.xml, args.record_tag, at_any_depth=args.at_any_depth)
    extract_paths(records, dict(args.column), args.record_tag).write.parquet(
        args.output
    )


def load_incidents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the incident database and its reports from CSV files."""
    paths = args.strikes, args.requests, args.output
    options = args.numbered, args.collation, _build_csv_format(args)
    incident_jobs.run_incident_database(spark, *paths, *options).show(truncate=False)


def add_incidents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the incidents that a Parquet table of requests asks for."""
    database = Database(spark, args.database)
    requests = spark.read.parquet(args.requests)
    print(
        f"{incident_jobs.add_requested_incidents(database, requests)} incidents added"
    )


def merge_airports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the airports that differ only in case or accents, or that a collation finds equal."""
    mapping = incident_jobs.merge_airports(
        Database(spark, args.database), args.collation
    )
    print(f"{mapping.filter('airport_id != survivor').count()} airports merged")


def load_publications(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the publication database and its warehouse from XML files."""
    counts = publication_jobs.run_publication_warehouse(
        spark, args.xml, args.output, args.numbered
    )
    counts.show(truncate=False)


def add_publications(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a numbered, later delivery of XML files into the publications and their warehouse."""
    arguments = args.xml, args.output, args.delivery, args.revise
    publication_jobs.run_delivery(spark, *arguments).show(truncate=False)


def publish_facts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the rows of two existing, keyed database tables by a warehouse folder's facts."""
    target = KeyedWarehouse(Connection(args.url), args.author_table, args.journal_table)
    target.publish(Database(spark, args.warehouse))


def load_media_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the media store as named tables, with its reports and discounted invoice prices."""
    run_media_store(spark, args.tables, args.name, args.location).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def load_courses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the course database from a folder of Parquet tables, and apply the author changes."""
    course_jobs.run_course_database(spark, args.tables, args.output).show(
        truncate=False
    )


def change_authors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply and audit a Parquet change log; a new database starts from the given authors."""
    database = Database(spark, args.database)
    if not database.snapshot().exists(AUDIT_LOG):
        course_jobs.start_auditing(database, spark.read.parquet(args.authors))
    applied = course_jobs.apply_changes(database, spark.read.parquet(args.changes))
    print(f"{applied} statements applied")


def replace_authors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the audited authors by a full Parquet delivery, and log how they differ."""
    database = Database(spark, args.database)
    snapshot = spark.read.parquet(args.authors)
    print(f"{course_jobs.replace_authors(database, snapshot).count()} changes logged")


def reconcile_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """File the reports of a flat inbox whose content the store lacks, and count the outcomes."""
    reconcile_inbox(spark, args.inbox, args.store).groupBy("action").count().sort(
        "action"
    ).show()


def file_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """File the <customer>.<year>.<quarter>.pdf files of a folder in the report store."""
    store = Database(spark, args.store)
    uploads = read_named_reports(spark, args.folder)
    print(f"{document_jobs.ingest_uploads(store, uploads, args.folder)} reports filed")


def export_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored reports as files, in folders by year, quarter and customer."""
    written = document_jobs.export_folder_tree(Database(spark, args.store), args.folder)
    print(f"{written} reports written")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrive in a folder."""
    STREAMS[args.job](
        Database(spark, args.database), args.inbox, args.every
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an entry point, such as hr.managers, on a folder of Parquet tables."""
    result = args.name(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _entry_point(name: str):
    if name not in discover_entry_points():
        raise argparse.ArgumentTypeError(
            f"there is no entry point {name}; --help lists them"
        )
    return discover_entry_points()[name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    numbered = {"action": "store_true", "help": "the files carry their own row numbers"}
    load = command(load_incidents, "strikes", "output")
    load.add_argument(
        "--requests", help="a Parquet table of requests to add after the reports"
    )
    load.add_argument("--numbered", **numbered)
    load.add_argument(
        "--collation",
        help=f"compare names by this, such as {ACCENT_INSENSITIVE_COLLATION}",
    )
    command(add_incidents, "requests", "database")
    command(merge_airports, "database").add_argument(
        "--collation", default=ACCENT_INSENSITIVE_COLLATION
    )
    for reading in (load, command(profile_csv, "csv", "output")):
        reading.add_argument(
            "--delimiter", default=CsvFormat.delimiter, help="such as ; or a tab"
        )
        reading.add_argument(
            "--encoding", default=CsvFormat.encoding, help="such as cp1252"
        )
    command(list_xml_paths, "xml", "output")
    column = {
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("NAME", "PATH"),
    }
    extracting = command(extract_xml, "xml", "record_tag", "output")
    extracting.add_argument("--column", **column)
    extracting.add_argument(
        "--at-any-depth", action="store_true", help="not only below the root"
    )
    command(load_publications, "xml", "output").add_argument("--numbered", **numbered)
    later = command(add_publications, "xml", "output")
    later.add_argument("delivery", type=int)
    later.add_argument(
        "--revise", action="store_true", help="let records replace stored articles"
    )
    publishing = command(publish_facts, "warehouse", "url")
    for name, default in KeyedWarehouse._field_defaults.items():
        publishing.add_argument(f"--{name.replace('_', '-')}", default=default)
    command(load_media_store, "tables", "name", "location")
    command(load_courses, "tables", "output")
    command(change_authors, "authors", "changes", "database")
    command(replace_authors, "authors", "database")
    command(reconcile_reports, "inbox", "store")
    command(file_reports, "folder", "store")
    command(export_reports, "store", "folder")

    streaming = command(stream)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("inbox")
    streaming.add_argument("database")
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    asking = command(query)
    asking.formatter_class = argparse.RawDescriptionHelpFormatter
    asking.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in discover_entry_points().items()
    )
    asking.add_argument("name", type=_entry_point)
    asking.add_argument("data_dir")
    asking.add_argument("--output", help="write all rows to this new Parquet folder")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
