"""Column expressions for validating, recoding and formatting strings."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loose email format check: <text>@<text>.<text>. Matches the same strings as
# LIKE '%_@_%._%', which takes quadratic time on long inputs.
EMAIL_PATTERN = r"(?s)\A.[^@]*@.[^.]*\.."

# Case- and accent-insensitive Spark collation. Spaces and punctuation remain significant.
ACCENT_INSENSITIVE_COLLATION = "UNICODE_CI_AI"

# Path segments that cannot name a subdirectory.
RESERVED_FOLDER_NAMES = ("", ".", "..")

# Maps lowercase accented Latin letters to their unaccented base letters.
ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(ord("à"), ord("ȳ") + 1))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def blank_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def first_token(text: Column | str) -> Column:
    """Return the text before the first space, or the entire text if it has no space."""
    return F.substring_index(text, " ", 1)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space; null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case. ``%`` and ``_`` are literal."""
    return F.lower(text).contains(substring.lower())


def match_key(text: Column | str, collation: str | None = None) -> Column:
    """Build a comparison, grouping or join key: apply ``collation`` if given, else lowercase."""
    return F.collate(text, collation) if collation else F.lower(text)


def plain_words(text: Column | str) -> Column:
    """Normalize text to lowercase, unaccented words separated by single spaces."""
    lowercased = F.lower(blank_if_null(text))
    without_marks = F.regexp_replace(lowercased, r"\p{M}", "")
    unaccented = F.translate(
        without_marks, "".join(ACCENT_FOLDING_MAP), "".join(ACCENT_FOLDING_MAP.values())
    )
    normalized = F.when(F.octet_length(text) > F.length(text), unaccented).otherwise(
        lowercased
    )
    return F.trim(F.regexp_replace(normalized, r"[^\p{L}\p{N}]+", " "))


def is_email(text: Column) -> Column:
    """Check whether the text matches ``EMAIL_PATTERN``; null for null input."""
    return text.rlike(EMAIL_PATTERN)


def is_folder_name(text: Column) -> Column:
    """Check whether the text is a single valid path segment; false for null input."""
    return text.isNotNull() & ~text.isin(*RESERVED_FOLDER_NAMES) & ~text.contains("/")


def recode(
    text: Column,
    mapping: Mapping[str, object],
    default: object = None,
    ignore_case: bool = False,
    collation: str | None = None,
) -> Column:
    """Look up text in a small mapping, returning ``default`` for unmapped values and nulls.

    Matching is exact unless ``collation`` or ``ignore_case`` is set; ``collation`` takes priority.
    """
    if collation:
        text = F.coalesce(
            *(F.when(match_key(text, collation) == code, code) for code in mapping)
        )
    elif ignore_case:
        text = F.lower(text)
        mapping = {code.lower(): value for code, value in mapping.items()}
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    mapped = F.try_element_at(F.create_map(*entries), text)
    return mapped if default is None else F.coalesce(mapped, F.lit(default))


def parse_yes_no(
    flag: Column,
    default: bool | None = None,
    ignore_case: bool = False,
    collation: str | None = None,
) -> Column:
    """Parse Y as true and N as false, returning ``default`` for any other value."""
    return recode(flag, {"Y": True, "N": False}, default, ignore_case, collation)


def format_row_image(fields: Mapping[str, Column]) -> Column:
    """Format labelled values as ``{Label:value Label:value}``; null if any value is null."""
    parts = []
    for label, value in fields.items():
        parts += [F.lit(f"{' ' if parts else '{'}{label}:"), value]
    return F.concat(*parts, F.lit("}"))
