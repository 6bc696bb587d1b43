from hashlib import sha256

import pytest

from tablewright.plans.documents import jobs
from tablewright.plans.documents.inbox import reconcile_inbox
from tablewright.plans.documents.schema import INBOX_REJECTS, REPORTS, UPLOAD_SCHEMA
from tablewright.sources import listing
from tests.comparison import assert_rows, recorded_writes, find_shuffles
from tests.samples import NOON, mount_as_hadoop_uri, stopped_at_commit, make_upload

# Maps each customer to its file content and expected reconciliation action.
REPORT_FILES = {
    "Acme": (b"pdf", "unchanged"),
    "Zed": (b"", "replaced"),
    "ACME": (b"pdf", "added"),
    ".NET é: 5%": (b"\0", "added"),
    "_X": (b"", "added"),
}
BAD_NAMES = [".2021.Q2.pdf", "...2021.Q2.pdf", "Acme..Q2.pdf", "notes.txt"]


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    (inbox_dir / "sub").mkdir(parents=True)
    (inbox_dir / "sub" / "Nested.2021.Q2.pdf").write_bytes(b"")
    for customer, (content, _) in REPORT_FILES.items():
        (inbox_dir / f"{customer}.2021.Q2.pdf").write_bytes(content)
    for name in BAD_NAMES:
        (inbox_dir / name).write_bytes(b"?")
    return inbox_dir


def test_new_and_changed_files_are_ingested_once(
    spark, table, database, inbox, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    existing_uploads = [
        make_upload(1, 9),
        make_upload(2, 9, "Zed"),
        make_upload(3, 9, "Other"),
    ]
    jobs.ingest_uploads(database, table(existing_uploads, UPLOAD_SCHEMA))
    with stopped_at_commit():
        reconcile_inbox(spark, str(inbox), database.root)
    assert database.read(REPORTS).count() == 3

    expected = [(name, "bad_name", *[None] * 5) for name in BAD_NAMES]
    for customer, (content, action) in REPORT_FILES.items():
        metadata = customer, "2021", "Q2", len(content), sha256(content).hexdigest()
        expected.append((f"{customer}.2021.Q2.pdf", action, *metadata))
    with recorded_writes() as writes:
        assert_rows(
            reconcile_inbox(
                spark, mount_as_hadoop_uri(spark, inbox), database.root, NOON
            ),
            expected,
        )
    assert not find_shuffles("content", writes)

    version = database.version()
    rerun_counts_df = (
        reconcile_inbox(spark, str(inbox), database.root).groupBy("action").count()
    )
    assert_rows(rerun_counts_df, [("unchanged", 5), ("bad_name", 4)])
    assert database.version() == version and len(list(inbox.iterdir())) == 10

    jobs.ingest_uploads(
        database, table([make_upload(4, 11, "Zed", content=b"older")], UPLOAD_SCHEMA)
    )
    reports = [(customer, content) for customer, (content, _) in REPORT_FILES.items()]
    assert_rows(
        database.read(REPORTS)["customer", "content"], [*reports, ("Other", b"pdf")]
    )
    assert_rows(
        database.read(INBOX_REJECTS)["file_name", "content"], zip(BAD_NAMES, [b"?"] * 4)
    )


def test_hadoop_directory_listing_is_paginated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "PAGE_ENTRIES", 40)
    sizes = {f"{'._x'[i % 3]}é {i}": i % 2 for i in range(99)}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    (tmp_path / "folder").mkdir()
    entries_df, subdir_count = listing.list_in_pages(
        spark, mount_as_hadoop_uri(spark, tmp_path)
    )
    files_df = entries_df.filter("NOT is_folder").drop("is_folder")
    assert subdir_count == 1
    assert_rows(files_df.drop("modified_at"), sizes.items())
    assert_rows(
        entries_df.groupBy("_metadata.file_name").count().select("count"),
        zip([40, 40, 20]),
    )
    local_files_df = listing.list_files(spark, str(tmp_path))
    projection = ("path", "size_bytes", "date_trunc('second', modified_at)")
    assert_rows(
        local_files_df.selectExpr(*projection),
        files_df.selectExpr(*projection).collect(),
    )


def test_missing_inbox_raises_and_empty_inbox_returns_no_rows(
    spark, database, tmp_path
):
    with pytest.raises(FileNotFoundError):
        reconcile_inbox(spark, str(tmp_path / "inbox"), database.root)
    (tmp_path / "inbox").mkdir()
    assert reconcile_inbox(spark, str(tmp_path / "inbox"), database.root).isEmpty()
