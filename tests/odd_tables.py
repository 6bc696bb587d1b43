"""Copy the sample tables and add synthetic, deliberately corrupted edge-case rows."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import make_article

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "..",
    "a/b",
    "-07",
    " 1",
    'say "é", \\\n',
    "😀" * 255,
    "x" * 256,
]
EDGE_CASE_NUMBERS = [None, 0, -1, 31]

# For each table, the columns after the first that must not be replaced with edge-case values.
REQUIRED_COLUMNS = {
    "strike_records": (),
    "incident_requests": ("requested_at",),
    "article_xml": ("file_name", "received_at", "record_xml"),
    "course_authors": ("name", "email", "affiliation"),
    "author_changes": ("batch_id", "changed_at", "dml_type"),
    "report_files": ("uploaded_at",),
    **dict.fromkeys(
        ["workers", "artists", "albums", "tracks", "customer", "part", "orders"], ()
    ),
    **dict.fromkeys(["worker_titles", "worker_bonuses", "lineitem"], ()),
}
TABLES_WITHOUT_ID = ("worker_titles", "worker_bonuses", "lineitem")
TABLES_WITH_DUPLICATES = ("incident_requests", "author_changes", *TABLES_WITHOUT_ID)


def _make_edge_case_article(rng: random.Random) -> str:
    names = [
        "<Author/>",
        "O'Neil",
        "O'Neil/ / ",
        "O'Neil//",
        "o'neil",
        " /A",
        "Ünal/B/B",
    ]
    dates = [
        "",
        "<Month>Jan</Month>",
        "<Year>0999</Year><Month/>",
        "<MedlineDate>20</MedlineDate>",
    ]
    return make_article(
        rng.choice([*range(-5, 25), " +007 ", "9" * 18, "9" * 19, ""]),
        *rng.choices(names, k=rng.randint(0, 4)),
        title=rng.choice(["", " <i>a</i>&amp;lt; "]),
        journal=rng.choice([None, "", "Alpha", "ALPHA", "Alpha "]),
        issn=rng.choice([None, "", "1"]),
        date=rng.choice(dates),
    )


def _make_edge_case_rows(
    table_name: str, table: pa.Table, rng: random.Random
) -> list[dict]:
    id_field, *fields = table.schema
    rows = [dict(row) for row in rng.choices(table.to_pylist(), k=80)]
    for i, row in enumerate(rows, 1):
        if table_name not in TABLES_WITHOUT_ID:
            row[id_field.name] = rng.choice([-i, 2**60 + i])
        for field in fields:
            if field.name not in REQUIRED_COLUMNS[
                table_name
            ] and rng.random() < 1.5 / len(table.schema):
                if pa.types.is_string(field.type):
                    row[field.name] = rng.choice(EDGE_CASE_TEXTS)
                elif pa.types.is_integer(field.type) or pa.types.is_floating(
                    field.type
                ):
                    row[field.name] = rng.choice(EDGE_CASE_NUMBERS)
                else:
                    row[field.name] = None
        if table_name == "article_xml":
            row["record_xml"] = _make_edge_case_article(rng)
    return rows + rows[:20] if table_name in TABLES_WITH_DUPLICATES else rows


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy each table from ``source_dir`` to ``target_dir``, adding nulls, blanks, extreme IDs and duplicates."""
    rng = random.Random(11)
    for table_name in (*REQUIRED_COLUMNS, "nation", "region"):
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        if table_name in REQUIRED_COLUMNS:
            edge_cases = pa.Table.from_pylist(
                _make_edge_case_rows(table_name, table, rng), table.schema
            )
            table = pa.concat_tables([edge_cases, table])
        pq.write_table(table, target_dir / f"{table_name}.parquet")
