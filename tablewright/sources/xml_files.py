"""Read and write XML files as DataFrames of raw records, one row per child of the root element.

Files are split into records as text, and each record is parsed separately later. This lets many
tasks read one large file in parallel and keeps a malformed record from affecting the others.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.sources import filesystem
from tablewright.sources.file_order import InputFiles, Paths, number_in_file_order
from tablewright.sources.xml_splits import extract_records

# Start of the processing instruction that holds a record's number; XML parsers ignore it.
RECORD_NUMBER_PREFIX = "<?tablewright-record "


def _write_documents(
    lines_df: DataFrame, folder: str, root_tag: str, footer_prefix: str = ""
) -> None:
    header = f'<?xml version="1.0" encoding="UTF-8"?>\n<{root_tag}>'
    footer = f"{footer_prefix}</{root_tag}>"

    def wrap_in_root(batches):
        yield pa.record_batch({"value": [header]})
        yield from batches
        yield pa.record_batch({"value": [footer]})

    observation = Observation()
    wrapped_df = lines_df.toDF("value").mapInArrow(wrap_in_root, "value string")
    wrapped_df.observe(observation, F.count("*").alias("lines")).write.text(folder)
    if not observation.get["lines"]:
        document = f"{header}\n{footer}\n".encode()
        filesystem.publish(lines_df.sparkSession, f"{folder}/empty.xml", document)


def write_xml(records_df: DataFrame, folder: str, root_tag: str) -> None:
    """Write ``record_xml`` to a new folder as one standard XML document per partition."""
    _write_documents(records_df.select("record_xml"), folder, root_tag)


def write_numbered_xml(records_df: DataFrame, folder: str, root_tag: str) -> None:
    """Write like ``write_xml``, prefixing each record with a ``record_no`` processing instruction."""
    line = F.concat(F.lit(RECORD_NUMBER_PREFIX), "record_no", F.lit("?>"), "record_xml")
    _write_documents(
        records_df.select(line), folder, root_tag, f"{RECORD_NUMBER_PREFIX}end?>"
    )


def read_numbered_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read ``record_no`` and the unchanged ``record_xml`` from ``write_numbered_xml`` output.

    Other files fail the record number cast, so they are not silently treated as empty.
    """
    segments_df = spark.read.schema("value string").text(
        path, lineSep=f"\n{RECORD_NUMBER_PREFIX}"
    )
    is_envelope = F.col("value").rlike(r"\A(<\?xml [^>]*>\n|end\?>)<[^>]*>\s*\z")
    record_no = F.substring_index("value", "?>", 1)
    return segments_df.filter(~is_envelope).select(
        record_no.cast("long").alias("record_no"),
        F.substr("value", F.length(record_no) + len("?>") + 1).alias("record_xml"),
    )


def read_xml_records(
    spark: SparkSession,
    path: Paths,
    record_tag: str | None = None,
    at_any_depth: bool = False,
) -> DataFrame:
    """Read every child of each document's root element as ``record_xml``, regardless of its tag.

    Documents may be of any size, compressed, and in any declared encoding. Records are returned
    verbatim, plus the namespace prefixes, entities and attribute defaults they inherit from the
    document. The default namespace is not inherited, so unqualified paths match their fields.
    ``received_at`` is the file's modification time, and sorting by ``split`` gives file order.

    Entities that contain markup are expanded. An external entity reference among the root's
    children is not resolved and is returned as a malformed record.

    In a malformed document, records are identified by ``record_tag``, which defaults to the first
    record's tag. Truncated records are returned as is. A non-XML file raises ``ValueError``.

    With ``at_any_depth``, the records are instead the outermost ``record_tag`` elements at any
    nesting level. They also inherit the namespace prefixes of their ancestors.
    """
    if at_any_depth and not record_tag:
        raise ValueError("records at any depth can only be told by their tag")
    files = InputFiles(spark, path)
    if not files.first_uri:
        raise ValueError(f"there is no XML document in {path}")
    split = F.struct("name", "start").alias("split")
    return extract_records(files, record_tag, at_any_depth).select(
        split, "received_at", "record_xml"
    )


def read_xml(
    spark: SparkSession,
    path: Paths,
    record_tag: str,
    after: int = 0,
    at_any_depth: bool = False,
) -> DataFrame:
    """Read with ``read_xml_records`` and assign ``record_no`` in file order from ``after + 1``.

    Empty documents are allowed. If there are records but none contains a ``record_tag`` element,
    the path is assumed to be wrong and ``ValueError`` is raised.
    """
    records_df = read_xml_records(spark, path, record_tag, at_any_depth).drop("split")
    numbered_df = number_in_file_order(records_df, "record_no", after)
    has_record_tag = F.col("record_xml").rlike(rf"<{re.escape(record_tag)}[\s/>]")
    if numbered_df.filter(has_record_tag).isEmpty() and not numbered_df.isEmpty():
        raise ValueError(f"there is no {record_tag} element in {path}")
    return numbered_df
