import pytest

from tablewright.cli import main
from tablewright.plans.documents.schema import REPORTS, UPLOAD_SCHEMA, UPLOAD_REJECTS
from tablewright.plans.publications.schema import AUTHOR_FACTS
from tablewright.sources.database import Database
from tests.comparison import assert_rows
from tests.samples import make_article, make_upload

pytestmark = pytest.mark.usefixtures("spark")


def test_reports_are_ingested_by_filename_and_exported_to_directory_tree(
    spark, tmp_path, capsys
):
    reports = {"Acme & Co. 5%": b"\0pdf", "Empty": b"", "_X": b"x", ".NET Co": b"net"}
    (tmp_path / "in" / "_more").mkdir(parents=True)
    for customer, content in reports.items():
        (tmp_path / "in" / f"{customer}.2021.Q2.pdf").write_bytes(content)
    (tmp_path / "in" / "_more" / "unnamed.pdf").write_bytes(b"?")
    for _ in range(2):
        main(["file-reports", str(tmp_path / "in"), str(tmp_path / "store")])
    main(["export-reports", str(tmp_path / "store"), str(tmp_path / "out")])
    assert (
        capsys.readouterr().out
        == "4 reports filed\n0 reports filed\n4 reports written\n"
    )
    for customer, content in reports.items():
        exported_path = (
            tmp_path / f"out/docDB/reports/2021/Q2/{customer}/{customer}.2021.Q2.pdf"
        )
        assert exported_path.read_bytes() == content
    rejects_df = Database(spark, str(tmp_path / "store")).read(UPLOAD_REJECTS)
    assert_rows(rejects_df.select("content", "reason"), [(b"?", "bad_key")])


def test_incremental_loads_insert_or_upsert_articles(spark, tmp_path):
    xml_by_filename = {
        "first": make_article(1, "A"),
        "second": make_article(1, "B") + make_article(2, "A"),
    }
    for filename, xml in xml_by_filename.items():
        (tmp_path / filename).write_text(f"<Publications>{xml}</Publications>")
    output_dir = str(tmp_path / "output")
    warehouse = Database(spark, f"{output_dir}/warehouse")
    main(["load-publications", str(tmp_path / "first"), output_dir])
    main(["add-publications", str(tmp_path / "second"), output_dir, "1"])
    assert_rows(warehouse.read(AUTHOR_FACTS), [(1, "A,    ", 2, 0)])
    main(["add-publications", str(tmp_path / "second"), output_dir, "2", "--revise"])
    assert_rows(
        warehouse.read(AUTHOR_FACTS), [(1, "A,    ", 1, 0), (2, "B,    ", 1, 0)]
    )


def test_source_file_profiling_and_extraction_commands(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("weight\n12\nNA\n")
    (tmp_path / "a.xml").write_text(
        f"<Publications>{make_article(1, 'A', 'B')}</Publications>"
    )
    main(["profile-csv", f"{tmp_path}/a.csv", f"{tmp_path}/findings"])
    main(["list-xml-paths", f"{tmp_path}/a.xml", f"{tmp_path}/findings"])
    stdout = capsys.readouterr().out
    assert (
        "|integer" in stdout
        and "|Article/PubDetails/AuthorList/Author/LastName" in stdout
    )
    column_args = ["--column", "last_author", ".//Author[last()]"]
    main(
        [
            "extract-xml",
            f"{tmp_path}/a.xml",
            "Article",
            f"{tmp_path}/fields",
            *column_args,
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/fields").first().last_author == "B"


def test_stream_terminates_after_processing_available_input(table, database, tmp_path):
    table([make_upload(1, 1)], UPLOAD_SCHEMA).write.parquet(str(tmp_path / "inbox"))
    main(["stream", "report-uploads", str(tmp_path / "inbox"), database.root])
    assert database.read(REPORTS).count() == 1


def test_query_prints_or_writes_results(spark, small_data, tmp_path, capsys):
    main(["query", "media.tracks_per_type", small_data])
    assert "Tape transfer" in capsys.readouterr().out
    output_dir = str(tmp_path / "result")
    main(["query", "media.tracks_per_type", small_data, "--output", output_dir])
    assert spark.read.parquet(output_dir).count() == 6


def test_invalid_inputs_fail_without_writing_output(small_data, tmp_path):
    invalid_csv = tmp_path / "wrong.csv"
    output_dir = tmp_path / "output"
    invalid_csv.write_text("rid,name\n1,x\n")
    with pytest.raises(ValueError, match="lacks aircraft, airport"):
        main(["load-incidents", str(invalid_csv), str(output_dir)])
    with pytest.raises(ValueError, match="no Article element"):
        main(["load-publications", str(invalid_csv), str(output_dir)])
    with pytest.raises(LookupError, match="no table incidents"):
        main(
            [
                "add-incidents",
                f"{small_data}/incident_requests.parquet",
                str(output_dir),
            ]
        )
    assert not output_dir.exists()


def test_unknown_query_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["query", "media.nothing", "anywhere"])
    assert "there is no entry point" in capsys.readouterr().err
