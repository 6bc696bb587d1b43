"""Helpers for per-row array processing with native Spark expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A plain column expression is inlined wherever it is used, so inside a ``transform`` or
    ``filter`` lambda it would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters do not re-evaluate it."""
    return F.inline(F.array(struct_col))


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal, passing the whole value to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan in log(n) passes. Zero must be the identity of ``combine``."""

    def scan_step(totals: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - offset), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(steps, values, scan_step)

    return bind(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return regex matches in order as structs of ``start``, ``end`` (code points) and ``value``."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(matches, prefix_scan(strides), build_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
