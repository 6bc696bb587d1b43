"""Column expressions for parsing untrusted numeric text and for integer and price arithmetic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse_long_if_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("long"))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer of 1-18 digits after trimming spaces; null if invalid."""
    return _parse_long_if_matches(F.trim(text), "[+-]?[0-9]{1,18}")


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four digits; null if invalid."""
    return _parse_long_if_matches(text, "[0-9]{4}")


def remove_commas(text: Column) -> Column:
    """Remove commas (thousands separators) from the text."""
    return F.replace(text, F.lit(","), F.lit(""))


def parse_measurement(text: Column) -> Column:
    """Parse a number of 1-9 digits with optional thousands separators; null if invalid."""
    return _parse_long_if_matches(remove_commas(text), "[0-9]{1,9}")


def number_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array literal in one JVM call, whereas ``lit`` makes several calls per element."""
    return F.expr(f"array({', '.join(map(repr, numbers))})").cast(
        f"array<{element_type}>"
    )


def whole_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero; null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullif(F.lit(divisor), F.lit(0)))


def discounted(
    total: Column, items: Column, above_items: float = 5, factor: float = 0.9
) -> Column:
    """Return ``total * factor`` when ``items`` exceeds ``above_items``, otherwise ``total``."""
    return F.when(items > above_items, total * factor).otherwise(total)
