"""Tests for split CSV reads. All values are synthetic, and many are deliberate edge cases."""

import csv
import gzip
import io
from random import Random

import pytest

from tablewright.operators.profiling import profile_columns
from tablewright.sources.csv_files import read_csv, read_unnumbered_csv
from tablewright.sources.csv_splits import CsvFormat
from tests.comparison import assert_rows, recorded_writes

CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\\",
    "\n",
    "\n\n",
    "\r",
    "\r\n",
    " ",
    "#",
    "\0",
    "\uffff",
    "é😀",
    "x",
]


def make_edge_case_rows(count: int) -> list[tuple]:
    rng = Random(count)
    cells = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 6))) for _ in range(count)
    ]
    cells[count // 2] = 'a line\nthat looks like,"a row"\n' * 60
    return [(str(i), cell, cells[-i]) for i, cell in enumerate(cells)]


def as_csv(rows, line_end: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([("n", "a", "b"), *rows])
    return buffer.getvalue().encode()


def numbered(rows) -> list[tuple]:
    return [
        (row_number, *(cell or None for cell in row))
        for row_number, row in enumerate(rows, 1)
    ]


@pytest.fixture
def split_into(settings):
    def set_split_size(split_bytes: int) -> None:
        settings(
            {
                "spark.sql.files.maxPartitionBytes": str(split_bytes),
                "spark.sql.files.maxPartitionNum": "8",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            }
        )

    return set_split_size


@pytest.mark.parametrize("split_bytes", [13, 1000, 10**6])
def test_rows_and_row_numbers_are_independent_of_split_size(
    spark, tmp_path, split_into, split_bytes
):
    rows = make_edge_case_rows(300)
    (tmp_path / "1.csv").write_bytes(as_csv(rows[:250]))
    (tmp_path / "2.csv").write_bytes(as_csv([]))
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(as_csv(rows[250:280])))
    (tmp_path / "4.csv").write_bytes(
        b"\xef\xbb\xbf" + as_csv(rows[280:]).removesuffix(b"\r\n")
    )
    split_into(split_bytes)
    assert_rows(read_unnumbered_csv(spark, str(tmp_path), "line"), numbered(rows))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_split_across_partitions_with_same_types(
    spark, tmp_path, split_into, line_end
):
    rows = make_edge_case_rows(2000)
    schema = "n bigint, a string, b string"
    (tmp_path / "all.csv").write_bytes(
        as_csv([*rows, ("no number", "a", "b")], line_end)
    )
    expected = [*((int(n), a or None, b or None) for n, a, b in rows), (None, "a", "b")]
    assert_rows(read_csv(spark, str(tmp_path), schema), expected)
    split_into(4000)
    with recorded_writes() as written:
        assert_rows(read_csv(spark, str(tmp_path), schema), expected)
    assert written[0].rdd.getNumPartitions() >= 4


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_unescaped_quotes_blank_lines_and_short_rows_drop_no_records(
    spark, tmp_path, split_into, line_end
):
    lines = [
        'size,"the.name"',
        '5" pipe,a',
        "",
        f'"two{line_end}lines",b',
        "short",
        "1,2,3",
        "",
    ]
    (tmp_path / "parts.csv").write_text(line_end.join(lines), newline="")
    split_into(5)
    df = read_unnumbered_csv(spark, str(tmp_path), "line")
    expected = [
        ('5" pipe', "a"),
        (f"two{line_end}lines", "b"),
        ("short", None),
        ("1", "2"),
    ]
    assert df.columns == ["line", "size", "the.name"]
    assert_rows(df, numbered(expected))


@pytest.mark.parametrize(
    "delimiter, encoding", [(";", "cp1252"), ("\t", "utf8"), ("|", "latin9")]
)
def test_custom_delimiters_and_encodings(
    spark, tmp_path, split_into, delimiter, encoding
):
    rng = Random(0)
    fragments = ['"', ",", ";", "\t", "|", "\n", " ", "é€", "x"]
    cells = ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(400)]
    rows = [*zip(cells[::2], cells[1::2])]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(
        [("é", "in €"), *rows]
    )
    (tmp_path / "all.csv").write_bytes(buffer.getvalue().encode(encoding))
    csv_format = CsvFormat(delimiter, encoding)
    typed_df = read_csv(spark, str(tmp_path), "`é` string, `in €` string", csv_format)
    assert_rows(typed_df, [row[1:] for row in numbered(rows)])
    split_into(50)
    df = read_unnumbered_csv(spark, str(tmp_path), "line", csv_format=csv_format)
    assert df.columns == ["line", "é", "in €"]
    assert_rows(df, numbered(rows))


@pytest.mark.parametrize(
    "given", [('"',), ("",), (";;",), ("§",), (",", "utf-16"), (",", "sjis")]
)
def test_rejects_formats_that_cannot_be_split_by_bytes(given):
    with pytest.raises(ValueError):
        CsvFormat(*given)


@pytest.mark.parametrize("split_bytes", [4, 10**6])
def test_invalid_utf8_is_replaced_at_any_split_size(
    spark, tmp_path, split_into, split_bytes
):
    (tmp_path / "all.csv").write_bytes(b"a,b\ncaf\xe9,1\nplain,2\n")
    split_into(split_bytes)
    df = read_csv(spark, str(tmp_path), "a string, b int").selectExpr(
        "*", "is_valid_utf8(a)"
    )
    assert_rows(df, [("caf�", 1, True), ("plain", 2, True)])


def test_rejects_unclosed_quote(spark, tmp_path, split_into):
    (tmp_path / "1.csv").write_text(
        'a,b\n1,"two\nlines"\n2,"left open\n' + "3,more\n" * 50
    )
    split_into(40)
    with pytest.raises(ValueError, match=r"row 2 of .*1\.csv is never closed"):
        read_unnumbered_csv(spark, str(tmp_path), "line")


def test_reads_multiline_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text('"two\nlines",b\n1,2\n')
    df = read_unnumbered_csv(spark, str(tmp_path), "line")
    assert df.columns == ["line", "two\nlines", "b"]
    assert_rows(df, [(1, "1", "2")])


def test_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="header"):
        read_unnumbered_csv(spark, str(tmp_path), "line", header=["b", "a"])
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match="header"):
        read_unnumbered_csv(spark, str(tmp_path), "line")


def test_profile_distinguishes_blank_missing_integer_and_text_values(table):
    long_text = "é" * 40
    rows = [
        (4, " +07 ", "NA", long_text),
        (2, "7", None, "1"),
        (3, "", "", f"{long_text[1:]}x"),
    ]
    rows += [(5, "7", "NA", long_text), (6, "NA", "NA", "9" * 19)]
    df = table(rows, "row long, id string, `un.used` string, note string")
    expected = [
        ("id", 1, 5, 1, 1, 2, 3, None, "integer", 5, 4),
        ("un.used", 2, 5, 2, 3, 0, 0, None, "empty", None, None),
        ("note", 3, 5, 0, 0, 4, 1, 3, "text", 40, 3),
    ]
    assert_rows(profile_columns(df, "row"), expected)
    expected_empty = [
        (*row[:2], 0, 0, 0, 0, 0, None, "empty", None, None) for row in expected
    ]
    assert_rows(profile_columns(df.limit(0), "row"), expected_empty)
