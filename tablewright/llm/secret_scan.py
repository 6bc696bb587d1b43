"""Detect and redact credentials in text using known patterns and randomness tests.

The corpus is read twice, once to calibrate the randomness tests and once to scan it. It is never
shuffled, and no Python runs on the executors. Rows are scanned independently, so ids may be null;
duplicate rows get identical results and each counts toward calibration. A null or empty text has
no spans and is left unchanged. Texts are never truncated, other columns are ignored, and empty
input produces no rows.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm import corpus, randomness
from tablewright.llm.expressions import (
    expand_struct,
    bind,
    find_match_spans,
    prefix_scan,
)

# Patterns for a value assigned to a secret-like name, a cloud access key, and a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = "[0-9a-f]{32,}"
MIN_ASSIGNED_VALUE_LENGTH = 8

KINDS = ("assign", "access", "hex", "random")


def find_secret_spans(
    text: Column, grade_thresholds: Mapping[str, int | None]
) -> Column:
    """Return each finding's ``kind``, ``start`` and ``end``, sorted by start, then ``KINDS`` order.

    Offsets are in code points, and the end is exclusive. Spans of different kinds may overlap.
    """

    def find_spans(
        kind: str, pattern: str, predicate: Callable[[Column], Column] | None = None
    ) -> Column:
        spans = find_match_spans(text, pattern)
        if predicate:
            spans = F.filter(spans, lambda span: predicate(span["value"]))
        rank = F.lit(KINDS.index(kind)).alias("rank")
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"), rank, span["end"].alias("end")
            ),
        )

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def label_span(span: Column) -> Column:
        bounds = (span[name].alias(name) for name in ("start", "end"))
        return F.struct(F.lit(list(KINDS))[span["rank"]].alias("kind"), *bounds)

    spans = F.concat(
        find_spans("assign", ASSIGNMENT_PATTERN, has_min_value_length),
        find_spans("access", ACCESS_KEY_PATTERN),
        find_spans("hex", HEX_STRING_PATTERN),
        find_spans(
            "random",
            randomness.TOKEN_PATTERN,
            lambda token: randomness.is_random(token, grade_thresholds),
        ),
    )
    return F.transform(F.sort_array(spans), label_span)


def redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with a placeholder, merging any that overlap or are adjacent.

    ``spans`` must be sorted by start.
    """

    def replace_spans(utf32_bytes: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder))
            return F.when((i == 0) | (span["start"] > prev_end), segment)

        suffix = slice_text(F.element_at(running_max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    # UTF-32 uses four bytes per code point, so slicing does not rescan the text from the start.
    result = bind(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: bind(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: replace_spans(utf32_bytes, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, result).otherwise(text)


def scan(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``.

    ``false_discovery_rate`` bounds the expected fraction of false positives among ``random`` spans.
    """
    spans = find_secret_spans(
        corpus.text(), randomness.calibrate_thresholds(docs, false_discovery_rate)
    )
    return docs.select(expand_struct(F.struct(corpus.doc_id(), spans.alias("spans"))))


def redact(
    docs: DataFrame, placeholder: str = "[REDACTED]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Redact secrets, keeping all rows and columns. An integer ``n_chars`` column is recomputed."""
    spans = find_secret_spans(
        corpus.text(), randomness.calibrate_thresholds(docs, false_discovery_rate)
    )
    redacted_text = bind(
        spans,
        lambda secret_spans: redact_spans(F.col("text"), secret_spans, placeholder),
    )
    return corpus.update_char_count(docs.withColumn("text", redacted_text))
