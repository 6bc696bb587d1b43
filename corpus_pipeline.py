"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the input schema. Texts are never truncated, and
empty input produces empty output. Extra columns pass through regardless of name or type, except
that an integer ``n_chars`` is kept in sync with the text. Null and duplicate ids are allowed; see
each operator for how they are handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import packing, quality, secret_scan, simhash
from tablewright.llm.line_dedup import LineIndex
from tablewright.llm.queries import PACKING_TOKENIZER, with_checksums
from tablewright.llm.tokenizer import resolve_tokenizer_path
from tablewright.session import build_session
from tablewright.sources.scratch import materialize
from tablewright.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last such document."""
    return LineIndex.of(docs).strip(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per SimHash cluster (linked at Hamming distance <= 4)."""
    return simhash.deduplicate_documents(docs, shingle_words=4, radius=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return with_checksums(packing.pack(docs, resolve_tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
