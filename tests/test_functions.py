from datetime import date, datetime, timedelta, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from tablewright.functions import dates, numbers, text


@pytest.fixture
def check(table):
    """Assert that an expression maps each input in ``cases`` (scalar or tuple) to its expected value."""

    def assert_cases(expression, types: str, cases: dict):
        schema = ", ".join(
            f"c{i} {data_type}" for i, data_type in enumerate(types.split())
        )
        df = table(
            [case if isinstance(case, tuple) else (case,) for case in cases], schema
        )
        results = df.select(expression(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_parse_integer(check):
    valid = {"7": 7, " +007 ": 7, "-3": -3, "9" * 18: int("9" * 18)}
    invalid = ["", "9" * 19, "1.0", "1e3", "7\n", "\t7", "- 3", "٣", "x7", None]
    check(numbers.parse_integer, "string", valid | dict.fromkeys(invalid))


def test_parse_measurement(check):
    invalid = ["", ",", "5 ft", "-5", " 5", "1234567890", None]
    check(
        numbers.parse_measurement,
        "string",
        {"1,500": 1500, "0": 0} | dict.fromkeys(invalid),
    )


def test_integer_division_truncates_toward_zero(check):
    cases = {
        (7, 2): 3,
        (-7, 2): -3,
        (7, 0): None,
        (None, 2): None,
        (2**62 + 1, 1): 2**62 + 1,
    }
    check(numbers.whole_quotient, "long long", cases)


def test_discount_starts_above_five_items(check):
    cases = {
        (100.0, 5.0): 100.0,
        (100.0, 6.0): 90.0,
        (100.0, None): 100.0,
        (None, 9.0): None,
    }
    check(numbers.discounted, "double double", cases)


def test_parse_month_first_date(check):
    valid = {
        "3/5/2005 0:00": date(2005, 3, 5),
        "03/05/2005": date(2005, 3, 5),
        "2/29/2004 at dusk": date(2004, 2, 29),
    }
    invalid = [
        "2/29/2005",
        "13/1/2005",
        "0/1/2005",
        "3/5/05",
        "3/5/20055",
        " 3/5/2005",
        "1/1/0000",
    ]
    invalid += ["2005-03-05", "3/5/2005x", "3/5/2005\n", "", None]
    check(dates.parse_month_first_date, "string", valid | dict.fromkeys(invalid))


def test_date_from_parts(check):
    invalid = [
        (2022, 2, 31),
        (2022, None, 1),
        (2022, -1, 1),
        (2022, 1, 2**40),
        (20220, 1, 1),
    ]
    valid = {(2020, 2, 29): date(2020, 2, 29), (999, 1, 2): date(999, 1, 2)}
    check(dates.date_from_parts, "long long long", valid | dict.fromkeys(invalid))


def test_publication_date(check):
    check(
        lambda *columns: F.struct(*dates.publication_date(*columns).values()),
        "string string string",
        {
            ("1975", "Jun", None): ("1975 Jun", "1975", "Jun", "2"),
            ("1975", "JUN", None): ("1975 JUN", "1975", "JUN", None),
            ("1975", " ", None): ("1975  ", "1975", " ", None),
            ("1976", None, None): ("1976  ", "1976", " ", " "),
            ("1990", "Jan", "1998 Oct-Nov"): ("1998 Oct", "1998", "Oct", "4"),
            (None, None, "1998 Spring"): ("1998 Spr", "1998", "Spr", None),
            (None, None, "1998"): ("1998", "1998", "", None),
            ("1990", "Jan", ""): ("", "", "", None),
            (None, "Jan", None): (None, None, None, None),
        },
    )


def test_age_counts_complete_365_day_years(check):
    now = datetime(2025, 3, 9, 2, 30)
    year = timedelta(days=365)
    cases = {
        now - year: 1,
        now - year + timedelta(microseconds=1): 0,
        now + year * 1.5: -1,
    }
    cases |= {datetime(1985, 3, 15): 40, None: None}
    check(
        lambda birth_date: dates.age_in_years(birth_date, dates.utc_time(now)),
        "timestamp_ntz",
        cases,
    )


def test_utc_time_converts_zones_and_defaults_to_now(spark):
    paris_time = datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))
    converted, now = (
        spark.range(1).select(dates.utc_time(paris_time), dates.utc_time()).first()
    )
    assert converted == datetime(2025, 1, 1)
    assert abs(datetime.now(timezone.utc).replace(tzinfo=None) - now) < timedelta(
        minutes=1
    )


def test_is_email(check):
    # Fictional email addresses.
    valid = dict.fromkeys(["a@b.c", "a b@@c.d", "\n@\n.\n", "😀@😀.😀"], True)
    invalid = dict.fromkeys(["", "@b.c", "a@.c", "a@b.", "a@b", "ab.c", "a.b@c"], False)
    check(text.is_email, "string", valid | invalid | {None: None})


def test_is_email_matches_like_pattern_on_all_short_strings(table):
    df = table(
        [("".join(chars),) for n in range(8) for chars in product("a@.", repeat=n)],
        "t string",
    )
    assert df.filter(text.is_email(F.col("t")) != F.col("t").like("%_@_%._%")).isEmpty()


def test_is_folder_name(check):
    invalid = dict.fromkeys(["", ".", "..", "a/b", None], False)
    check(
        text.is_folder_name,
        "string",
        dict.fromkeys(["...", " ", "1%:é"], True) | invalid,
    )


def test_search_ignores_case_and_treats_wildcards_literally(check):
    cases = {"Top 5% É": True, "top 50 é": False, "top 5% e": False, None: None}
    check(lambda title: text.contains_ignoring_case(title, "P 5% é"), "string", cases)


def test_row_image_is_null_if_any_value_is_null(check):
    cases = {("x}", ""): "{A:x} B:}", ("x", None): None}
    check(lambda a, b: text.format_row_image({"A": a, "B": b}), "string string", cases)


def test_plain_words(check):
    cases = {
        " MÜLLER-O'Neil ": "muller o neil",
        "Müller": "muller",
        "Жук": "жук",
        None: "",
    }
    check(text.plain_words, "string", cases)
