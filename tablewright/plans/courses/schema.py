"""Input schemas, lookup codes and table definitions for the course database."""

from tablewright.sources.database import Table
from tablewright.sources.ledger import Ledger

# Maps affiliation codes, as they appear in the inputs, to their names.
AFFILIATION_NAMES = {"1": "PT", "2": "FT", "3": "Contract"}

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

AUTHOR_VALUES = ("name", "email", "affiliation")
CHANGE_SCHEMA = """
    seq bigint, batch_id bigint, changed_at timestamp_ntz, dml_type string, aid bigint,
    name string, email string, affiliation string
"""

AFFILIATIONS = Table(
    "affiliations", "affid bigint not null, affname string not null", key=("affid",)
)
AUTHORS = Table(
    "authors",
    "aid bigint not null, name string not null, email string not null, affid bigint not null",
    key=("aid",),
    foreign_keys=(("affid", AFFILIATIONS),),
)
# batch_id identifies the batch that inserted the module; null if inserted outside a batch.
MODULES = Table(
    "modules",
    "number string not null, title string not null, length_in_min bigint not null, batch_id bigint",
    key=("number",),
)
AUTHOR_MODULE = Table(
    "author_module",
    "aid bigint not null, number string not null",
    key=("aid", "number"),
    foreign_keys=(("aid", AUTHORS), ("number", MODULES)),
)
AUTHOR_REJECTS = Table(
    "author_rejects",
    "aid bigint, name string, email string, affiliation string, reason string",
)
COURSE_TABLES = (AFFILIATIONS, AUTHORS, MODULES, AUTHOR_MODULE)
# Committed and aborted module batches.
STORED_BATCHES = Table("stored_batches", "batch_id bigint not null", key=("batch_id",))
BATCH_REJECTS = Table(
    "batch_rejects",
    "batch_id bigint not null, reason string not null",
    key=("batch_id",),
)

# Authors loaded as is for auditing. There are no foreign keys, so affiliation stays a string.
AUDITED_AUTHORS = Table(
    "course_authors",
    "aid bigint not null, name string not null, email string not null, affiliation string not null",
    key=("aid",),
)
# seq is null for predicate-based changes, which do not come from the change log.
AUDIT_LOG = Table(
    "audit_log",
    """audit_id bigint not null, seq bigint, aid bigint not null,
    dml_timestamp timestamp_ntz not null, dml_type string not null, old_row_data string,
    new_row_data string""",
    key=("audit_id",),
)
FAILED_CHANGES = Table(
    "change_rejects", f"{CHANGE_SCHEMA}, reason string not null", key=("seq",)
)
# Every statement that was applied or quarantined.
HANDLED_CHANGES = Ledger.of("handled_changes", "seq")
# The author table before the most recent snapshot load that changed it.
PREVIOUS_AUTHORS = Table("previous_authors", AUDITED_AUTHORS.columns, key=("aid",))
ABORTED_BATCHES = Table(
    "aborted_batches",
    "batch_id bigint not null, failed_seq bigint, reason string, num_rows bigint",
    key=("batch_id",),
)
# The authors matched by each script statement, with the audit entry ID if it was applied.
STATEMENT_REPORT = Table(
    "statement_report",
    "statement_no bigint not null, aid bigint not null, violation string, audit_id bigint",
    key=("statement_no", "aid"),
)
AUTHOR_HISTORY = Table(
    "author_history",
    """aid bigint not null, version bigint not null, name string, email string, affiliation string,
    from_seq bigint, to_seq bigint""",
    key=("aid", "version"),
)
