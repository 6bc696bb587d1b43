"""Profile the paths in XML records and extract their values with XPath.

Each input row holds one serialized XML element in ``record_xml``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright import tasks

# Splits an XPath into literals, brackets, pipes and other text to find where location paths start.
PATH_TOKEN_PATTERN = re.compile(r"""\s*("[^"]*"|'[^']*'|[\[\]()|]|[^\[\]()|"']+)""")

# Java rejects XPath expressions with over 100 operators. This may overcount but never undercounts.
OPERATOR_PATTERN = re.compile(r"""[^\w\s"'\])]|\b(?:and|or|div|mod)\b""")
MAX_OPERATORS = 100

# This character is illegal in XML, so it can safely delimit the values one expression returns.
SEPARATOR = "\x01"

PATH_STATS_SCHEMA = "path string, nodes long, longest long, length long"


def from_document(path: str) -> str:
    """Rewrite a path relative to the record element to start at the document root, as Spark expects."""
    parts = []
    bracket_depth = 0
    at_location_start = True
    for token in PATH_TOKEN_PATTERN.finditer(path):
        is_relative = at_location_start and token[1][0] not in "/()\"'"
        parts.append(f"/*/{token[1]}" if is_relative else token[0])
        bracket_depth += (token[1] == "[") - (token[1] == "]")
        at_location_start = token[1] in ("(", "|") and not bracket_depth
    return "".join(parts)


def _build_xpath_expressions(paths: Iterable[str]) -> list[str]:
    """Combine paths into fewer XPath expressions, since Spark reparses the record for each one.

    Each path yields either 'true' plus its text or 'false', followed by ``SEPARATOR``.
    """
    term_groups: list[str] = []
    for path in map(from_document, paths):
        terms = f"boolean({path}), {path}, '{SEPARATOR}'"
        if (
            term_groups
            and len(OPERATOR_PATTERN.findall(f"concat({term_groups[-1]}, {terms})"))
            <= MAX_OPERATORS
        ):
            term_groups[-1] += f", {terms}"
        else:
            term_groups.append(terms)
    return [f"concat({group})" for group in term_groups]


def well_formed_xml_or_null(
    record_xml: Column | str, record_tag: str | None = None
) -> Column:
    """Return the record if it is one well-formed element (named ``record_tag`` if given), else null.

    Spark's XPath functions fail the job on malformed XML and offer no way to check for it. Any
    prolog is resolved here, so they never load an external DTD from a file or URL.
    """

    def validate_record(record: str | None) -> str | None:
        try:
            element = ElementTree.fromstring(record or "")
        except ElementTree.ParseError:
            return None
        if record_tag not in (None, element.tag):
            return None
        return (
            record
            if re.match(r"\s*<\w", record)
            else ElementTree.tostring(element, "unicode")
        )

    @F.arrow_udf("string")
    def validate_records(records: pa.Array) -> pa.Array:
        return pa.array(map(validate_record, records.to_pylist()), pa.string())

    return validate_records(record_xml)


def extract_paths(
    records: DataFrame, paths: Mapping[str, str], record_tag: str | None = None
) -> DataFrame:
    """Replace ``record_xml`` with ``well_formed`` and one column per named XPath 1.0 path.

    Paths are relative to the record element. Each column holds the untrimmed text of the first match
    in document order, or null if there is no match or the record is malformed. To select a name
    with a namespace prefix, use ``*[name()="prefix:name"]``.
    """
    passthrough_cols = [
        F.col(f"`{name}`") for name in records.drop("record_xml").columns
    ]
    # A generator blocks predicate pushdown, so upstream expressions are not evaluated twice.
    valid_xml = F.explode(
        F.array(well_formed_xml_or_null("record_xml", record_tag))
    ).alias("_xml")
    xpath_results = (
        F.xpath_string("_xml", F.lit(xpath))
        for xpath in _build_xpath_expressions(paths.values())
    )
    delimited_results = F.concat(*xpath_results, F.lit(""))
    extracted = records.select(*passthrough_cols, valid_xml).withColumn(
        "_answers", F.explode(F.array(F.split(delimited_results, SEPARATOR)))
    )

    def extract_value(index: int, name: str) -> Column:
        result = F.col("_answers")[index]
        return F.when(
            result != "false", F.substr(result, F.lit(len("true") + 1))
        ).alias(name)

    value_cols = (extract_value(index, name) for index, name in enumerate(paths))
    return extracted.select(
        *passthrough_cols, F.isnotnull("_xml").alias("well_formed"), *value_cols
    )


def _compute_record_path_stats(record: bytes | None) -> list[tuple]:
    """Return the ``PATH_STATS_SCHEMA`` rows for one record, or an empty list if it is malformed."""
    parser, lengths_by_path, element_stack, chars_read = (
        expat.ParserCreate("UTF-8"),
        defaultdict(list),
        [],
        0,
    )

    def handle_start(name: str, attributes: dict[str, str]) -> None:
        path = f"{element_stack[-1][0]}/{name}" if element_stack else name
        element_stack.append((path, chars_read))
        for attribute, value in attributes.items():
            if attribute.partition(":")[0] != "xmlns":
                lengths_by_path[f"{path}/@{attribute}"].append(len(value))

    def handle_text(text: str) -> None:
        nonlocal chars_read
        chars_read += len(text)

    def handle_end(name: str) -> None:
        path, start_offset = element_stack.pop()
        lengths_by_path[path].append(chars_read - start_offset)

    parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
    parser.CharacterDataHandler = handle_text
    try:
        parser.Parse(record or b"", True)
    except expat.ExpatError:
        return []
    return [
        (path, len(lengths), max(lengths), sum(lengths))
        for path, lengths in lengths_by_path.items()
    ]


def _compute_batch_path_stats(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        yield list(
            zip(
                *(
                    row
                    for record in batch[0].to_pylist()
                    for row in _compute_record_path_stats(record)
                )
            )
        )


def path_inventory(records: DataFrame) -> DataFrame:
    """Profile every element and attribute path in the well-formed records, e.g. ``Item/Part/@kind``.

    A field is optional if its ``num_records`` is below that of the root path, and repeated if its
    ``max_per_record`` is above 1. Lengths are in code points and include all text inside a node.
    """
    binary_records = records.select(F.col("record_xml").cast("binary"))
    return (
        tasks.map_partitions(
            binary_records, _compute_batch_path_stats, PATH_STATS_SCHEMA
        )
        .groupBy("path")
        .agg(
            F.sum("nodes").alias("num_nodes"),
            F.count("*").alias("num_records"),
            F.max("nodes").alias("max_per_record"),
            F.max("longest").alias("max_length"),
            F.sum("length").alias("total_length"),
        )
    )
