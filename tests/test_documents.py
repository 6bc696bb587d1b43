from tablewright.plans.documents import jobs, naming
from tablewright.plans.documents.schema import (
    REPORTS,
    UNEXPORTED_REPORTS,
    UPLOAD_SCHEMA,
    UPLOAD_LOG,
    UPLOAD_REJECTS,
)
from tablewright.plans.documents.uploads import read_delivery, write_delivery
from tablewright.sources.binary_files import with_content
from tests.comparison import assert_rows, snapshot_tables
from tests.samples import stopped_at_commit, make_upload


def test_delivery_distinguishes_empty_from_missing_content(spark, table, tmp_path):
    rows = [
        make_upload(1, 1, content=b"\0\xff"),
        make_upload(-2, 1, content=b""),
        make_upload(3, 1, content=None),
    ]
    write_delivery(table([*rows, make_upload(4, 1)], UPLOAD_SCHEMA), str(tmp_path))
    next(tmp_path.glob("files/*/4.pdf")).write_bytes(b"pd")
    df = with_content(read_delivery(spark, str(tmp_path)), str(tmp_path)).drop("path")
    assert_rows(df, [*rows, make_upload(4, 1, content=None)])


def test_ingest_upserts_latest_upload_and_preserves_other_keys(database, table):
    first_batch = [
        make_upload(1, 9),
        make_upload(2, 9, content=b"tie"),
        make_upload(3, 9, "ACME"),
        make_upload(4, 9, "Zed"),
    ]
    assert jobs.ingest_uploads(database, table(first_batch, UPLOAD_SCHEMA)) == 3
    second_batch = [
        make_upload(5, 8),
        make_upload(6, 10, "Zed", content=b""),
        make_upload(7, 11, "Zed", content=None),
    ]
    second_batch = table([*second_batch, make_upload(8, 1, "..")], UPLOAD_SCHEMA)
    with stopped_at_commit():
        jobs.ingest_uploads(database, second_batch)
    assert jobs.ingest_uploads(database, second_batch) == 1
    assert_rows(
        jobs.fetch_quarter(database, "2021", "Q2").drop("file_name"),
        [("Acme", b"tie"), ("ACME", b"pdf"), ("Zed", b"")],
    )
    rejects = database.read(UPLOAD_REJECTS).select("upload_id", "reason")
    assert_rows(rejects, [(7, "no_content"), (8, "bad_key")])
    before = snapshot_tables(database, REPORTS, UPLOAD_LOG, UPLOAD_REJECTS)
    assert jobs.ingest_uploads(database, second_batch) == 0
    assert snapshot_tables(database, REPORTS, UPLOAD_LOG, UPLOAD_REJECTS) == before


def test_fetch_quarter_accepts_any_period_and_prunes_other_partitions(
    database, table, tmp_path
):
    periods = [
        ("2021", "Q2"),
        ("0021", "q2"),
        ("é%:=" * 90, "__HIVE_DEFAULT_PARTITION__"),
    ]
    for hour in (1, 2):
        rows = [
            make_upload(10 * hour + i, hour, "A: 1%", *period, content=bytes([hour]))
            for i, period in enumerate([*periods, ("2021", "Q3")])
        ]
        jobs.ingest_uploads(database, table(rows, UPLOAD_SCHEMA))
    q3_files = list(tmp_path.glob("**/quarter=Q3/*.parquet"))
    assert len(q3_files) == 2
    for part_file in q3_files:
        part_file.write_bytes(b"deliberately corrupted for the test")
    for year, quarter in periods:
        expected = [("A: 1%", f"A: 1%.{year}.{quarter}.pdf", b"\2")]
        assert_rows(jobs.fetch_quarter(database, year, quarter), expected)


def test_missing_quarters_span_years_and_ignore_malformed_periods(table):
    periods = [
        ("2020", "Q3"),
        ("2020", "Q3"),
        ("2021", "Q2"),
        ("2021", "q1"),
        ("FY19", "Q1"),
    ]
    rows = [make_upload(i, 1, "Acme", *period) for i, period in enumerate(periods)]
    missing_quarters = naming.find_missing_quarters(
        table([*rows, make_upload(9, 1, "Once")], UPLOAD_SCHEMA)
    )
    assert_rows(missing_quarters, [("Acme", 2020, 4), ("Acme", 2021, 1)])


def test_exported_folder_tree_contains_only_reports(spark, database, table, tmp_path):
    valid_names = [".NET", "_X", "A: 1% é", "x" * 243]
    invalid_names = ["x" * 244, "é" * 122, "a\0b"]
    rows = [
        make_upload(i, 1, name, content=b"old")
        for i, name in enumerate(valid_names + invalid_names)
    ]
    root = tmp_path / "new" / "root"
    for uploads in (rows, [make_upload(9, 2, ".NET", content=b"")]):
        jobs.ingest_uploads(database, table(uploads, UPLOAD_SCHEMA))
        assert jobs.export_folder_tree(database, str(root)) == len(valid_names)
    expected_sizes = {
        f"docDB/reports/2021/Q2/{n}/{n}.2021.Q2.pdf": 3 * (n != ".NET")
        for n in valid_names
    }
    files = (file for file in root.rglob("*") if file.is_file())
    assert {
        str(file.relative_to(root)): file.stat().st_size for file in files
    } == expected_sizes
    file_listing = jobs.describe_folder_tree(spark, str(root))
    assert_rows(file_listing.select("path", "size_bytes"), expected_sizes.items())
    assert_rows(
        database.read(UNEXPORTED_REPORTS).select("customer"), zip(invalid_names)
    )
