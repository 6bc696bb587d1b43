"""Column expressions for parsing and building dates, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.numbers import whole_quotient
from tablewright.functions.text import first_token, recode

# English month abbreviations in calendar order.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

SECONDS_PER_COMMON_YEAR = 365 * 24 * 60 * 60


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day; null if any part is null or the date is invalid."""
    dash = F.lit("-")
    iso_date = F.concat(
        F.lpad(year, 4, "0"), dash, month.cast("string"), dash, day.cast("string")
    )
    return F.when(year.between(1, 9999), iso_date.try_cast("date"))


def parse_month_first_date(text: Column) -> Column:
    """Read ``3/5/2005 0:00`` as 5 March 2005; null for other formats and impossible days.

    The shape is tested first, because Spark raises an error for some near misses, such as a
    two-digit year, even in its ``try_`` parsers.
    """
    token = first_token(text)
    is_valid_format = token.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z")
    month_and_day = F.replace(F.substring_index(token, "/", 2), F.lit("/"), F.lit("-"))
    iso_date = F.concat(F.substring_index(token, "/", -1), F.lit("-"), month_and_day)
    return F.when(is_valid_format, iso_date.try_cast("date"))


def month_number(month_name: Column) -> Column:
    """Return the month (1-12) for an exact match of ``Jan`` to ``Dec``, otherwise null."""
    return recode(
        month_name, {month: i for i, month in enumerate(MONTH_NAMES, 1)}
    ).cast("long")


def quarter_number(month_name: Column) -> Column:
    """Return the quarter (1-4) for an exact match of ``Jan`` to ``Dec``, otherwise null."""
    return F.ceil(month_number(month_name) / 3)


def publication_date(
    year: Column, month: Column, free_text: Column
) -> dict[str, Column]:
    """Derive pub_date, year, month and quarter strings from a structured or free-text date.

    Free text takes precedence and is sliced at fixed offsets, so ``1998 Spring`` yields month
    ``Spr`` and a null quarter. A year without a month yields a single space for both month and
    quarter. If year and free text are both null, all four values are null.
    """
    space = F.lit(" ")
    month_or_space = F.coalesce(month, space)

    def prefer_free_text(from_free_text: Column, from_parts: Column) -> Column:
        return F.when(free_text.isNotNull(), from_free_text).when(
            year.isNotNull(), from_parts
        )

    free_text_month = F.substring(free_text, 6, 3)
    return {
        "pub_date": prefer_free_text(
            F.substring(free_text, 1, 8), F.concat(year, space, month_or_space)
        ),
        "year": prefer_free_text(F.substring(free_text, 1, 4), year),
        "month": prefer_free_text(free_text_month, month_or_space),
        "quarter": prefer_free_text(
            quarter_number(free_text_month).cast("string"),
            F.when(month.isNull(), space).otherwise(
                quarter_number(month).cast("string")
            ),
        ),
    }


def utc_time(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now, to the second) as a UTC ``timestamp_ntz`` literal.

    The clock is read once, at call time, so every table a job writes gets the same timestamp.
    A naive ``timestamp`` is assumed to be in UTC.
    """
    timestamp = timestamp or datetime.now(timezone.utc).replace(microsecond=0)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def age_in_years(birth_ts: Column, as_of_ts: Column) -> Column:
    """Return the number of full 365-day years between two timestamps (no leap day adjustment)."""
    seconds = (as_of_ts - birth_ts).cast("interval second").cast("long")
    return whole_quotient(seconds, SECONDS_PER_COMMON_YEAR)
