"""Jobs that load and modify the course database.

Each job commits the table, audit log and quarantine in one transaction to keep them consistent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import utc_time
from tablewright.functions.numbers import parse_integer
from tablewright.operators import mutations
from tablewright.operators.constraints import (
    IntegrityError,
    any_null,
    first_failure,
    key_counts,
)
from tablewright.operators.joins import semi_join, lookup, find_new_rows
from tablewright.operators.ordering import RangeBounds, compute_range_bounds
from tablewright.operators.snapshots import diff_snapshots
from tablewright.plans.courses import changelog, schema
from tablewright.plans.courses.audit import build_audit_entries
from tablewright.plans.courses.modules import resolve_batches
from tablewright.plans.courses.schema import (
    AUDIT_LOG,
    AUDITED_AUTHORS,
    AUTHOR_MODULE,
    AUTHOR_VALUES,
    AUTHORS,
    BATCH_REJECTS,
    FAILED_CHANGES,
    HANDLED_CHANGES,
    MODULES,
    STORED_BATCHES,
)
from tablewright.session import run_concurrently
from tablewright.sources.database import Database, Snapshot, Table, Transaction
from tablewright.sources.ledger import get_unprocessed_rows
from tablewright.sources.scratch import materialize, materialize_with_metrics
from tablewright.sources.tables import literal_table, read_table

# High-water marks: the highest author ID ever assigned and the last statement processed.
LAST_AID = "last_aid"
LAST_SEQ = "last_seq"


def affiliations(spark: SparkSession) -> DataFrame:
    """Return the affiliations lookup table."""
    return literal_table(
        spark, schema.AFFILIATION_NAMES.items(), schema.AFFILIATIONS.columns
    )


def get_audited_table(snapshot: Snapshot) -> Table:
    """Return the unvalidated author table if it exists, otherwise the one with key constraints."""
    return AUDITED_AUTHORS if snapshot.exists(AUDITED_AUTHORS) else AUTHORS


def _read_authors(snapshot: Snapshot) -> DataFrame:
    """Read the authors, casting the affiliation to a string to match the change log."""
    authors = snapshot.read(get_audited_table(snapshot)).toDF(*AUDITED_AUTHORS.names)
    return mutations.conform_to_schema(authors, AUDITED_AUTHORS.schema)


def _write_authors(transaction: Transaction, authors: DataFrame) -> int:
    table = get_audited_table(transaction)
    return transaction.upsert(
        table, authors.select(*AUDITED_AUTHORS.names).toDF(*table.names)
    )


def _read_author_modules(snapshot: Snapshot) -> DataFrame | None:
    return snapshot.read(AUTHOR_MODULE) if snapshot.exists(AUTHOR_MODULE) else None


def _init_logs(transaction: Transaction) -> None:
    log_tables = (AUDIT_LOG, FAILED_CHANGES, HANDLED_CHANGES, schema.ABORTED_BATCHES)
    transaction.drop(*log_tables)
    transaction.create(*log_tables)
    transaction.marks[LAST_AID] = transaction.greatest_key(
        get_audited_table(transaction)
    )
    transaction.marks.pop(LAST_SEQ, None)


def build_course_database(database: Database, authors: DataFrame) -> int:
    """Recreate the course tables, insert the authors and return the inserted row count.

    Rows with a missing value, duplicate ID or unknown affiliation are quarantined. Subsequent
    changes to the authors are audited.
    """
    duplicate_keys = key_counts(authors, ["aid"]).filter("row_count > 1")
    reason = first_failure(
        {
            "missing_value": any_null(["aid", *AUTHOR_VALUES]),
            "repeated_key": F.col("row_count").isNotNull(),
            "unknown_affiliation": ~F.col("affiliation").isin(
                *schema.AFFILIATION_NAMES
            ),
        }
    )
    validated = lookup(authors, duplicate_keys, ["aid"], "left").withColumn(
        "reason", reason
    )
    valid = validated.filter("reason IS NULL").withColumnRenamed("affiliation", "affid")
    rejects = schema.AUTHOR_REJECTS.own_columns(validated.filter("reason IS NOT NULL"))
    with database.transaction() as transaction:
        transaction.drop(
            *schema.COURSE_TABLES, STORED_BATCHES, BATCH_REJECTS, AUDITED_AUTHORS
        )
        transaction.create(*schema.COURSE_TABLES, STORED_BATCHES, BATCH_REJECTS)
        inserted_count, _, _ = run_concurrently(
            database.spark,
            lambda: transaction.append(AUTHORS, AUTHORS.own_columns(valid)),
            lambda: transaction.append(
                schema.AFFILIATIONS, affiliations(database.spark)
            ),
            lambda: transaction.replace(schema.AUTHOR_REJECTS, rejects),
        )
        transaction.check_keys(*schema.COURSE_TABLES)
        _init_logs(transaction)
    return inserted_count


def insert_rows(database: Database, table: Table, df: DataFrame) -> int:
    """Insert rows, such as modules or author-module pairs, and return the inserted row count.

    A key violation or missing required value raises ``IntegrityError``, and nothing is inserted.
    """
    with database.transaction() as transaction:
        inserted_count = transaction.append(table, df)
        transaction.check_keys(table)
    return inserted_count


def insert_module_batches(
    database: Database, modules: DataFrame, author_modules: DataFrame
) -> int:
    """Insert modules and author-module pairs atomically per ``batch_id``; return the module count.

    Aborted batches are recorded with a reason. Previously processed batches are skipped.
    """
    with database.transaction() as transaction:
        aborted_batches = transaction.read(BATCH_REJECTS).drop("reason")
        processed_batches = transaction.read(STORED_BATCHES).union(aborted_batches)
        modules, author_modules = (
            find_new_rows(df, processed_batches, ["batch_id"])
            for df in (modules, author_modules)
        )
        outcomes = resolve_batches(modules, author_modules, transaction)
        valid_batches = outcomes.filter("reason IS NULL").drop("reason")

        def append_valid_rows(table: Table, df: DataFrame) -> int:
            valid_rows = semi_join(df, valid_batches, ["batch_id"])
            return transaction.append(table, table.own_columns(valid_rows))

        minutes = parse_integer(F.col("length_in_min"))
        inserted_count, *_ = run_concurrently(
            database.spark,
            lambda: append_valid_rows(
                MODULES, modules.withColumn("length_in_min", minutes)
            ),
            lambda: append_valid_rows(AUTHOR_MODULE, author_modules),
            lambda: transaction.append(STORED_BATCHES, valid_batches),
            lambda: transaction.append(
                BATCH_REJECTS, outcomes.filter("reason IS NOT NULL")
            ),
        )
    return inserted_count


def start_auditing(database: Database, authors: DataFrame) -> int:
    """Store the authors as is, initialize an empty audit log and return the author count."""
    with database.transaction() as transaction:
        author_count = transaction.replace(AUDITED_AUTHORS, authors)
        _init_logs(transaction)
    return author_count


def _append_audit_log(
    transaction: Transaction, changes: DataFrame, order: str, cuts: RangeBounds = None
) -> int:
    entries = build_audit_entries(
        changes, order, transaction.greatest_key(AUDIT_LOG), cuts
    )
    return transaction.append(AUDIT_LOG, entries)


def merge_changes(transaction: Transaction, changes: DataFrame) -> int:
    """Apply and audit unprocessed statements, quarantining those that fail.

    A new statement that arrives after later ones were applied is rejected as 'out_of_order'.
    """
    unprocessed = get_unprocessed_rows(transaction, HANDLED_CHANGES, changes)
    statements = materialize(
        changelog.validate_changes(unprocessed, _read_author_modules(transaction)),
        transaction.spark,
    )
    applied_count, _ = run_concurrently(
        transaction.spark,
        lambda: _apply_statements(transaction, statements),
        lambda: HANDLED_CHANGES.record(transaction, statements),
    )
    return applied_count


def _apply_statements(transaction: Transaction, statements: DataFrame) -> int:
    is_late = (F.col("seq") <= F.lit(transaction.marks.get(LAST_SEQ))).eqNullSafe(True)
    late = statements.filter(is_late).withColumn("reason", F.lit("out_of_order"))
    range_bounds = compute_range_bounds(statements, F.col("seq"))
    authors = _read_authors(transaction)
    replayed, metrics = materialize_with_metrics(
        changelog.replay_changes(
            statements.filter(~is_late),
            authors,
            transaction.marks[LAST_AID],
            range_bounds,
        ),
        last_seq=F.max("seq"),
        inserted=F.count_if(
            F.col("reason").isNull() & (F.col("dml_type") == schema.INSERT)
        ),
    )
    applied = changelog.get_applied_changes(replayed)
    failed = changelog.get_failed_changes(replayed)

    def write_author_changes() -> None:
        upserts = changelog.get_latest_changes(applied).filter("new IS NOT NULL")
        _write_authors(transaction, upserts.select("aid", "new.*"))
        transaction.delete(
            get_audited_table(transaction), applied.filter("new IS NULL").select("aid")
        )

    applied_count, *_ = run_concurrently(
        transaction.spark,
        lambda: _append_audit_log(transaction, applied, "seq", range_bounds),
        lambda: transaction.append(
            FAILED_CHANGES, failed.unionByName(late[failed.columns])
        ),
        write_author_changes,
    )
    transaction.marks[LAST_AID] += metrics["inserted"]
    if metrics["last_seq"] is not None:
        transaction.marks[LAST_SEQ] = metrics["last_seq"]
    return applied_count


def apply_changes(database: Database, changes: DataFrame) -> int:
    """Apply a change log in ``seq`` order, and return the number of statements applied.

    Each applied statement is audited, and each failed one is quarantined with its reason.
    """
    with database.transaction() as transaction:
        return merge_changes(transaction, changes)


def insert_atomically(database: Database, changes: DataFrame) -> DataFrame:
    """Apply inserts atomically per ``batch_id`` and return the inserted rows.

    A batch with any invalid row consumes no IDs and writes no audit entries. It is recorded with
    its first error, and its rows are quarantined.
    """
    with database.transaction() as transaction:
        inserts = changes.filter(F.col("dml_type") == schema.INSERT)
        inserts = get_unprocessed_rows(transaction, HANDLED_CHANGES, inserts)
        inserts = materialize(inserts.dropDuplicates(["seq"]))
        batches = materialize(changelog.validate_insert_batches(inserts))
        new_authors = materialize(
            changelog.assign_author_ids(inserts, batches, transaction.marks[LAST_AID])
        )
        aborted_batches = batches.filter("reason IS NOT NULL").drop("first_seq")
        rejects = inserts.join(aborted_batches, "batch_id", "left_semi").withColumn(
            "reason",
            F.coalesce(changelog.value_rejection_reason(), F.lit("batch_aborted")),
        )
        null_author = F.lit(None).cast(AUDITED_AUTHORS.schema)
        audit_changes = new_authors.withColumns(
            {"old": null_author, "new": F.struct(*AUTHOR_VALUES)}
        )
        inserted_count, *_ = run_concurrently(
            database.spark,
            lambda: _write_authors(transaction, new_authors),
            lambda: _append_audit_log(transaction, audit_changes, "aid"),
            lambda: transaction.upsert(schema.ABORTED_BATCHES, aborted_batches),
            lambda: transaction.append(FAILED_CHANGES, rejects),
            lambda: HANDLED_CHANGES.record(transaction, inserts),
        )
        transaction.marks[LAST_AID] += inserted_count
    return new_authors


def replace_authors(
    database: Database, snapshot: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Overwrite the audited authors with a full snapshot and log the differences as DML changes.

    Returns the ``diff_snapshots`` result. Idempotent: reloading the same snapshot logs nothing.
    Values are not validated, but a key violation raises ``IntegrityError``.
    """
    with database.transaction() as transaction:
        table = get_audited_table(transaction)
        previous_authors = _read_authors(transaction)
        transaction.replace(
            table, snapshot.select(*AUDITED_AUTHORS.names).toDF(*table.names)
        )
        transaction.check_keys(
            *filter(transaction.exists, [table, AUTHOR_MODULE]), all_rows=True
        )
        changes, metrics = materialize_with_metrics(
            diff_snapshots(previous_authors, _read_authors(transaction), table.key),
            authors=F.count("*"),
        )
        if metrics["authors"]:
            transaction.replace(schema.PREVIOUS_AUTHORS, previous_authors)
            _append_audit_log(
                transaction, changes.withColumn("changed_at", utc_time(run_time)), "aid"
            )
        marks = transaction.marks
        marks[LAST_AID] = max(marks[LAST_AID], transaction.greatest_key(table))
    return changes


class Statement(NamedTuple):
    """An UPDATE of the authors matching a condition, or a DELETE if ``assignments`` is None.

    The condition can reference the author columns and the boolean ``has_modules``.
    """

    condition: Column
    assignments: Mapping[str, Column] | None = None


def _plan_changes(snapshot: Snapshot, statement: Statement) -> DataFrame:
    """Return the change a statement would make to each matching author, with any ``violation``."""
    authors = _read_authors(snapshot)
    author_modules = _read_author_modules(snapshot)
    if author_modules is None:
        authors = authors.withColumn("has_modules", F.lit(False))
    else:
        authors_with_modules = author_modules.select(
            "aid", F.lit(True).alias("has_modules")
        ).distinct()
        authors = authors.join(authors_with_modules, "aid", "left").fillna(
            False, ["has_modules"]
        )
    if statement.assignments is None:
        dml_type = schema.DELETE
        mutation = mutations.delete_where(authors, statement.condition)
        violation = F.when(F.col("old.has_modules"), "has_modules")
    elif set(statement.assignments) <= set(AUTHOR_VALUES):
        dml_type = schema.UPDATE
        mutation = mutations.update_where(authors, *statement)
        is_unknown = ~F.col("new.affiliation").isin(*schema.AFFILIATION_NAMES)
        is_assigned = "affiliation" in statement.assignments
        violation = F.when(is_unknown & is_assigned, "unknown_affiliation")
    else:
        raise ValueError(f"only {', '.join(AUTHOR_VALUES)} can be assigned")
    metadata_columns = {
        "aid": F.col("old.aid"),
        "dml_type": F.lit(dml_type),
        "violation": violation,
    }
    return mutation.changes.withColumns(metadata_columns)


def _execute_statement(
    transaction: Transaction, statement: Statement, run_time: datetime | None
) -> tuple[DataFrame, dict]:
    """Apply and audit a statement unless it violates a key. Count ``matched`` and ``violations``."""
    changes, counts = materialize_with_metrics(
        _plan_changes(transaction, statement).withColumn(
            "changed_at", utc_time(run_time)
        ),
        matched=F.count("*"),
        violations=F.count("violation"),
    )

    def write_author_changes() -> int:
        if statement.assignments is None:
            return transaction.delete(
                get_audited_table(transaction), changes.select("aid")
            )
        return _write_authors(transaction, changes.select("new.*"))

    if not counts["violations"]:
        run_concurrently(
            transaction.spark,
            lambda: _append_audit_log(transaction, changes, "aid"),
            write_author_changes,
        )
    return changes, counts


def _execute_in_transaction(
    database: Database, statement: Statement, run_time: datetime | None
) -> int:
    with database.transaction() as transaction:
        _, counts = _execute_statement(transaction, statement, run_time)
    if counts["violations"]:
        raise IntegrityError(
            f"the change to {counts['violations']} authors breaks a foreign key"
        )
    return counts["matched"]


def update_authors(
    database: Database,
    condition: Column,
    assignments: Mapping[str, Column],
    run_time: datetime | None = None,
) -> int:
    """Update and audit every matching author, even if unchanged, and return the match count.

    Assigning an unknown affiliation to any author raises ``IntegrityError`` and changes nothing.
    """
    return _execute_in_transaction(
        database, Statement(condition, assignments), run_time
    )


def delete_authors(
    database: Database, condition: Column, run_time: datetime | None = None
) -> int:
    """Delete and audit every matching author, and return the count. Their IDs are never reused.

    If any matching author has a module, ``IntegrityError`` is raised and nothing is deleted.
    """
    return _execute_in_transaction(database, Statement(condition), run_time)


def run_script(
    database: Database,
    statements: Sequence[Statement],
    run_time: datetime | None = None,
) -> DataFrame:
    """Run statements in order, skipping those that would violate a key, and return the report."""
    with database.transaction() as transaction:
        transaction.drop(schema.STATEMENT_REPORT)
        transaction.create(schema.STATEMENT_REPORT)
        for statement_no, statement in enumerate(statements, 1):
            is_new_entry = F.col("audit_id") > transaction.greatest_key(AUDIT_LOG)
            changes, _ = _execute_statement(transaction, statement, run_time)
            entries = (
                transaction.read(AUDIT_LOG)
                .filter(is_new_entry)
                .select("aid", "audit_id")
            )
            matched = changes.select(
                F.lit(statement_no).alias("statement_no"), "aid", "violation"
            )
            transaction.append(
                schema.STATEMENT_REPORT, matched.join(entries, "aid", "left")
            )
    return transaction.read(schema.STATEMENT_REPORT)


def run_course_database(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load authors and modules from a directory of Parquet tables, then apply the author changes.

    The load recreates the tables, so rerunning after an interruption produces the same result.
    Returns the row count of each table.
    """
    table_names = (
        "course_authors",
        "course_modules",
        "module_authors",
        "author_changes",
    )
    authors, modules, author_modules, changes = (
        read_table(spark, input_dir, name) for name in table_names
    )
    database = Database(spark, output_dir)
    build_course_database(database, authors)
    insert_module_batches(database, modules, author_modules)
    with database.transaction() as transaction:
        merge_changes(transaction, changes)
        transaction.check_keys(*schema.COURSE_TABLES, all_rows=True)
    log_tables = (AUDIT_LOG, schema.AUTHOR_REJECTS, BATCH_REJECTS, FAILED_CHANGES)
    return database.row_counts(*schema.COURSE_TABLES, *log_tables)
