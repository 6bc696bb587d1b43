"""Test XPath extraction and path profiling on synthetic records, some deliberately malformed."""

import pytest

from tablewright.operators.xml_paths import extract_paths, from_document, path_inventory
from tests.comparison import assert_rows, plan_of

RECORD_SCHEMA = "id long, record_xml string"
BOOK = """<Book id="7" xmlns:m="urn:m"><Title> A <i>b</i><!-- c --><![CDATA[<d>]]>&amp;😀 </Title>
<Part n="1"><Note/></Part><Part n="2"><Note>true</Note><m:x>false</m:x></Part></Book>"""
EXPECTED_BY_XPATH = {
    "@id": "7",
    "Title": " A b<d>&😀 ",
    "title": None,
    ".//Note": "",
    "Part[2]/*[1]": "true",
    "(.//Note)[2]": "true",
    'Part[@n="1" or @n="|("][last()]/@n': "1",
    "Missing | Part/@n": "1",
    '//*[name()="m:x"]': "false",
    "Title/text()": " A ",
    "Part[Note | Title][2]/@n": "2",
}


def test_extract_paths_returns_text_of_first_match(table):
    doctype_record = (
        '<!DOCTYPE Book SYSTEM "absent.dtd" [<!ENTITY e "8">]><Book id="&e;"/>'
    )
    invalid_records = [
        None,
        "",
        BOOK[:40],
        "<Book>a & b</Book>",
        "<Book/><Book/>",
        "<Other id='1'/>",
    ]
    records_df = table(
        enumerate([BOOK, doctype_record, *invalid_records]), RECORD_SCHEMA
    )
    paths = {f"column.{i}": path for i, path in enumerate(EXPECTED_BY_XPATH)}
    result_df = extract_paths(records_df, paths, "Book")
    nulls = [None] * len(EXPECTED_BY_XPATH)
    expected = [(0, True, *EXPECTED_BY_XPATH.values()), (1, True, "8", *nulls[1:])]
    assert result_df.columns == ["id", "well_formed", *paths]
    assert_rows(
        result_df,
        expected + [(i, False, *nulls) for i, _ in enumerate(invalid_records, 2)],
    )


def test_record_is_parsed_once_for_multiple_paths_even_when_filtered(table, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    result_df = extract_paths(
        table([(0, BOOK)], RECORD_SCHEMA), {"a": "@id", "b": "Title", "c": "Part"}
    )
    assert (
        plan_of(result_df.filter("a = '7' AND well_formed")).count("boolean(/*/Title)")
        == 1
    )


def test_only_relative_paths_outside_predicates_are_anchored_to_record_root():
    assert from_document("(a|/b)[c|d]/e | f") == "(/*/a|/b)[c|d]/e |/*/f"


def test_invalid_xpath_raises(table):
    with pytest.raises(Exception, match="Invalid XPath"):
        extract_paths(table([(0, BOOK)], RECORD_SCHEMA), {"a": "Part[["}).collect()


def test_path_inventory_reports_node_counts_record_counts_and_lengths(table):
    records_df = table(
        enumerate([BOOK, '<Book id="123"/>', "<Book><cut", None]), RECORD_SCHEMA
    )
    assert_rows(
        path_inventory(records_df),
        [
            ("Book", 2, 2, 1, 20, 20),
            ("Book/@id", 2, 2, 1, 3, 4),
            ("Book/Title", 1, 1, 1, 10, 10),
            ("Book/Title/i", 1, 1, 1, 1, 1),
            ("Book/Part", 2, 1, 2, 9, 9),
            ("Book/Part/@n", 2, 1, 2, 1, 2),
            ("Book/Part/Note", 2, 1, 2, 4, 4),
            ("Book/Part/m:x", 1, 1, 1, 5, 5),
        ],
    )
