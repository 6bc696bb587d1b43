"""Distinguish machine-generated keys from words, paths and identifiers using randomness tests.

Each token is matched to the smallest common encoding alphabet that contains it and given three
tests: chi-squared for uniformity, runs above and below the alphabet's midpoint, and serial
correlation. Their z-scores are summed. The null hypothesis is that the token is natural text, which
deviates from randomness by at least a known amount per character, so the same observed rates are
stronger evidence in a longer token.

The Benjamini-Hochberg procedure then controls the false discovery rate within each length bucket,
across all tokens in the corpus. Only native Spark expressions are used.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from math import exp, log, pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm import corpus
from tablewright.llm.expressions import bind, nested_literal

TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"

# Encoding alphabets, smallest first. URL-safe base64 is normalized to standard base64.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
}

# Minimum deviation of natural text from randomness: the probability that two characters match (or
# twice the uniform probability, if higher), the rate at which adjacent characters fall in different
# halves of the alphabet, and their serial correlation.
BASELINE_COINCIDENCE_RATE = 1 / 16
BASELINE_SWITCH_RATE = 0.25
BASELINE_CORRELATION = 0.4

# In random text the runs and serial scores have correlation 3/4, which raises the sum's variance.
SCORE_SUM_STDDEV = sqrt(3 + 2 * 0.75)
# Any single z-score beyond this rules out randomness, e.g. for an alphabet written out in order.
Z_SCORE_THRESHOLD = 4.5
# So does a character-class chi-squared above this threshold, which 1 in 1,000 random tokens exceeds.
# It separates camelCase names from keys when a token is too short to test per-character frequencies.
CHARACTER_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")
IMBALANCE_THRESHOLD = 13.8

# P-values are quantized to integer grades, -ln(p) in steps of 1/8, to keep their histogram small.
GRADES_PER_UNIT = 8
MAX_GRADE = 400


def _detect_alphabet(token: Column) -> Column:
    """Return the smallest matching alphabet, or at least base62 for a token without digits.

    Otherwise every plain word would be tested against a small alphabet.
    """
    candidates = [
        F.when(token.rlike(rf"\A[{alphabet}]++\z"), alphabet)
        for alphabet in ALPHABETS.values()
    ]
    return F.when(token.rlike("[0-9]"), F.coalesce(*candidates)).otherwise(
        F.coalesce(*candidates[-2:])
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)


def _compute_z_scores(
    length: Column, alphabet_size: Column, coincidence_rate, switch_rate, correlation
) -> list[Column]:
    """Compute the three tests' z-scores against characters drawn uniformly from the alphabet."""
    chi_squared_excess = (alphabet_size * coincidence_rate - 1) * (length - 1)
    chi_squared = chi_squared_excess / F.sqrt(
        2 * (alphabet_size - 1) * (length - 1) / length
    )
    return [
        chi_squared.alias("chi_squared"),
        (F.sqrt(length - 1) * (1 - 2 * switch_rate)).alias("runs"),
        (F.sqrt(length - 1) * correlation).alias("serial"),
    ]


def _adjacent_char_stats(token: Column, alphabet: Column) -> Column:
    """Sum ``products`` and count sign ``switches`` of adjacent, midpoint-centered character codes."""
    midpoint = (F.octet_length(alphabet) + 1) / 2

    def make_state(last: Column, products: Column, switches: Column) -> Column:
        return F.struct(
            last.alias("last"), products.alias("products"), switches.alias("switches")
        )

    def update_state(acc: Column, code: Column) -> Column:
        product = code * acc["last"]
        return make_state(
            code, acc["products"] + product, acc["switches"] + (product < 0).cast("int")
        )

    def aggregate_bytes(token_bytes: Column) -> Column:
        def merge(acc: Column, pos: Column) -> Column:
            code = (
                F.position(F.substring(token_bytes, pos, 1).cast("string"), alphabet)
                - midpoint
            )
            return bind(code, lambda centered_code: update_state(acc, centered_code))

        initial_state = make_state(F.lit(0.0), F.lit(0.0), F.lit(0))
        return F.aggregate(
            F.sequence(F.lit(1), F.length(token_bytes)), initial_state, merge
        )

    return bind(token.cast("binary"), aggregate_bytes)


def _compute_test_statistics(token: Column, alphabet: Column) -> Column:
    length = F.octet_length(token).cast("double")
    alphabet_size = F.octet_length(alphabet)

    def count_equal_pairs(character: Column) -> Column:
        return bind(
            length - F.octet_length(F.replace(token, character)), lambda n: n * (n - 1)
        )

    def chi_squared_term(class_pattern: Column) -> Column:
        expected = length * F.regexp_count(alphabet, class_pattern) / alphabet_size
        residual = (
            length
            - F.octet_length(F.regexp_replace(token, class_pattern, ""))
            - expected
        )
        return F.zeroifnull(F.try_divide(residual**2, expected))

    def build_statistics(adjacent_stats: Column) -> Column:
        n_equal_pairs = _array_sum(
            F.transform(F.split(alphabet, ""), count_equal_pairs)
        )
        rates = n_equal_pairs / length / (length - 1), adjacent_stats["switches"] / (
            length - 1
        )
        correlation = (
            12
            * adjacent_stats["products"]
            / (length - 1)
            / (alphabet_size * alphabet_size - 1)
        )
        baseline_coincidence = F.greatest(
            2 / alphabet_size, F.lit(BASELINE_COINCIDENCE_RATE)
        )
        baseline_scores = _compute_z_scores(
            length,
            alphabet_size,
            baseline_coincidence,
            BASELINE_SWITCH_RATE,
            BASELINE_CORRELATION,
        )
        return F.struct(
            *_compute_z_scores(length, alphabet_size, *rates, correlation),
            sum(
                chi_squared_term(F.lit(class_pattern))
                for class_pattern in CHARACTER_CLASSES
            ).alias("imbalance"),
            sum(baseline_scores).alias("ordinary_sum"),
        )

    return bind(_adjacent_char_stats(token, alphabet), build_statistics)


def run_randomness_tests(token: Column) -> Column:
    """Return a token's ``chi_squared``, ``runs`` and ``serial`` z-scores and class ``imbalance``.

    ``ordinary_sum`` is the minimum expected sum of the z-scores for natural text of this length.
    """
    return bind(
        F.translate(token, "-_", "+/"),
        lambda normalized: bind(
            _detect_alphabet(normalized),
            lambda alphabet: _compute_test_statistics(normalized, alphabet),
        ),
    )


def _neg_log_p_value(z: Column) -> Column:
    """Approximate the negative log of the normal tail beyond ``z`` (Börjesson and Sundberg, 1979)."""
    return (
        z * z / 2 + log(sqrt(2 * pi)) + F.log(0.661 * z + 0.339 * F.sqrt(z * z + 5.51))
    )


def grade_token(token: Column) -> Column:
    """Grade the evidence that a token is not natural text. Tokens without letters get zero."""

    def combine_scores(scores: Column) -> Column:
        observed = [scores[name] for name in ("chi_squared", "runs", "serial")]
        combined_z = (scores["ordinary_sum"] - sum(observed)) / SCORE_SUM_STDDEV
        is_balanced = scores["imbalance"] < IMBALANCE_THRESHOLD
        is_candidate = is_balanced & (
            F.greatest(*map(F.abs, observed)) < Z_SCORE_THRESHOLD
        )
        grade = F.least(
            F.floor(GRADES_PER_UNIT * bind(combined_z, _neg_log_p_value)),
            F.lit(MAX_GRADE),
        )
        return F.when(is_candidate & (combined_z > 0), grade).otherwise(0)

    return F.when(
        token.rlike("[A-Za-z]"), bind(run_randomness_tests(token), combine_scores)
    ).otherwise(0)


def _length_bucket(token: Column) -> Column:
    return F.floor(2 * F.log2(F.length(token))).cast("string")


def find_grade_threshold(
    grade_counts: Counter[int], false_discovery_rate: float
) -> int | None:
    """Return the lowest grade that meets the Benjamini-Hochberg criterion, or None."""
    threshold, cumulative_count = None, 0
    for grade in range(MAX_GRADE, 0, -1):
        cumulative_count += grade_counts[grade]
        if (
            exp(-grade / GRADES_PER_UNIT) * grade_counts.total()
            <= false_discovery_rate * cumulative_count
        ):
            threshold = grade
    return threshold


def calibrate_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.01
) -> dict[str, int | None]:
    """Compute the minimum significant grade for each token length bucket in this corpus."""
    token = F.explode(
        F.regexp_extract_all(corpus.text(), F.lit(TOKEN_PATTERN), 0)
    ).alias("token")
    grouped = docs.select(token).groupBy(
        _length_bucket(F.col("token")), grade_token(F.col("token"))
    )
    histograms: dict[str, Counter[int]] = defaultdict(Counter)
    for bucket, grade, n_tokens in grouped.count().collect():
        histograms[bucket][grade] = n_tokens
    return {
        bucket: find_grade_threshold(counts, false_discovery_rate)
        for bucket, counts in histograms.items()
    }


def is_random(token: Column, grade_thresholds: Mapping[str, int | None]) -> Column:
    """Check whether the token's grade meets its bucket's threshold from ``calibrate_thresholds``."""
    threshold = F.try_element_at(
        nested_literal(grade_thresholds, "map<string, int>"), _length_bucket(token)
    )
    return F.when(threshold.isNotNull(), grade_token(token) >= threshold).otherwise(
        False
    )
