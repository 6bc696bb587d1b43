"""All keys and passwords in this module are synthetic test data."""

import re
from collections import Counter, defaultdict
from math import erfc, exp, floor, log2, sqrt
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries, randomness, secret_scan
from tablewright.llm.randomness import ALPHABETS
from tests.comparison import assert_rows, plan_of
from tests.llm import plain

SECRET_PATTERN_TEXTS = [
    '😀 é PassWord\' :  "hunter2hunter2" and api_key=short apikey=12345678',
    "token=token=abc token=a.b secret:token=12345678",
    "ſecret=12345678 toKen=12345678 token\t=12345678",
    f"AKIA{'A' * 11} AKIA{'A' * 12} xAKIAAKIA{'1' * 8}",
    f"{'a' * 31} {'a' * 32}g{'0' * 40} {'A' * 40}",
    f"token={'ab' * 20} AKIA{'1' * 40}",
    "😀 passwd=12345678 " * 20_000,
]
NON_SECRET_TOKENS = [
    "internationalizationalism",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndClass",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "/usr/local/lib/python3/site-packages",
    "a-long-title-of-a-post-from-2019",
    "12345678901234567890123",
    "83920174650192837465019",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "a1b2a1b2a1b2a1b2a1b2a1b2",
    "-" * 40,
]


def keys(alphabet: str, length: int, count: int = 60) -> list[str]:
    rng = Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_pattern_spans_match_reference(corpus):
    texts = [*plain.EDGE_CASE_TEXTS, *SECRET_PATTERN_TEXTS]
    spans_by_id = dict(secret_scan.scan(corpus(enumerate(texts))).collect())
    for doc_id, text in enumerate(texts):
        assert [
            span for span in spans_by_id[doc_id] if span.kind != "random"
        ] == plain.find_pattern_secrets(text)


def compute_reference_scores(token: str, alphabet: str) -> tuple[float, ...]:
    size, length = len(alphabet), len(token)
    codes = np.array([alphabet.index(character) for character in token])
    chi_squared = (
        ((np.bincount(codes, minlength=size) - length / size) ** 2).sum()
        * size
        / length
    )
    centred = codes - (size - 1) / 2
    runs = 1 + np.count_nonzero(np.diff(centred > 0))
    return (
        (chi_squared - (size - 1)) / sqrt(2 * (size - 1) * (1 - 1 / length)),
        ((length + 1) / 2 - runs) / sqrt((length - 1) / 4),
        centred[1:] @ centred[:-1] / np.arange(size).var() / sqrt(length - 1),
    )


def p_value(token: str) -> float:
    """Return the probability that ordinary text scores at least as random as ``token``."""
    token = token.replace("-", "+").replace("_", "/")
    alphabets = [*ALPHABETS.values()][0 if re.search("[0-9]", token) else -2 :]
    alphabet = next(alphabet for alphabet in alphabets if set(token) <= set(alphabet))
    size = len(alphabet)
    length = len(token)
    scores = compute_reference_scores(token, alphabet)
    class_counts = [
        (
            len(re.findall(pattern, token)),
            len(re.findall(pattern, alphabet)) * length / size,
        )
        for pattern in randomness.CHARACTER_CLASSES
    ]
    class_chi_squared = sum(
        (observed - expected) ** 2 / expected
        for observed, expected in class_counts
        if expected
    )
    if (
        not re.search("[A-Za-z]", token)
        or class_chi_squared >= 13.8
        or max(map(abs, scores)) >= 4.5
    ):
        return 1.0
    coincidences = (max(2, size / 16) - 1) * sqrt(
        length * (length - 1) / (2 * (size - 1))
    )
    score_deficit = coincidences + (0.5 + 0.4) * sqrt(length - 1) - sum(scores)
    return erfc(score_deficit / sqrt(2 * 4.5)) / 2


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62"])
def test_randomness_scores_match_reference(table, encoding):
    (token,) = keys(ALPHABETS[encoding], 200, 1)
    scores = (
        table([(token,)], "token string")
        .select(randomness.run_randomness_tests(F.col("token")))
        .first()
    )
    assert scores[0][:3] == pytest.approx(
        compute_reference_scores(token, ALPHABETS[encoding])
    )


def test_flags_random_keys_but_not_ordinary_tokens(corpus):
    alphabets = [*ALPHABETS.values(), ALPHABETS["base62"] + "-_"]
    secrets = [
        key
        for alphabet in alphabets
        for length in (24, 40)
        for key in keys(alphabet, length)
    ]
    texts = [f"é see {token}, then" for token in [*secrets, *NON_SECRET_TOKENS * 20]]
    spans_by_id = dict(secret_scan.scan(corpus(enumerate(texts))).collect())
    hits = [
        ("random", 6, 6 + len(key)) in spans_by_id[doc_id]
        for doc_id, key in enumerate(secrets)
    ]
    assert np.reshape(hits, (-1, 60)).mean(axis=1).min() > 0.7 and np.mean(hits) > 0.93
    assert [
        texts[doc_id]
        for doc_id in range(len(secrets), len(texts))
        if spans_by_id[doc_id]
    ] == []

    def find_significant_ids(false_discovery_rate: float) -> set[int]:
        length_buckets = defaultdict(list)
        significant_ids = set()
        for doc_id, token in enumerate([*secrets, *NON_SECRET_TOKENS * 20]):
            length_buckets[floor(2 * log2(len(token)))].append((p_value(token), doc_id))
        for bucket in map(sorted, length_buckets.values()):
            ranks = [
                n
                for n, (p, _) in enumerate(bucket, 1)
                if p <= false_discovery_rate * n / len(bucket)
            ]
            significant_ids |= {doc_id for _, doc_id in bucket[: max(ranks, default=0)]}
        return significant_ids

    # Allow for quantization: the scan rounds each p-value up to its grade, by at most 1/8 in log space.
    flagged_ids = {
        doc_id
        for doc_id, spans in spans_by_id.items()
        if any(span.kind == "random" for span in spans)
    }
    assert find_significant_ids(0.0087) <= flagged_ids <= find_significant_ids(0.0101)


def test_grade_threshold_matches_benjamini_hochberg():
    rng = Random(0)
    for num_non_secrets in (0, 100, 10_000, 10**12):
        grades = sorted((rng.randint(1, 120) for _ in range(50)), reverse=True)
        alpha_per_rank = 0.01 / (len(grades) + num_non_secrets)
        significant_ranks = [
            rank
            for rank, grade in enumerate(grades, 1)
            if exp(-grade / 8) <= rank * alpha_per_rank
        ]
        threshold = randomness.find_grade_threshold(
            Counter(grades) + Counter({0: num_non_secrets}), 0.01
        )
        assert sum(grade >= (threshold or 999) for grade in grades) == max(
            significant_ranks, default=0
        )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(corpus):
    expected_by_input = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"token={'ab' * 20}": "*",
        f"😀 token=x{'ab' * 20}x ﻿é {'0' * 32}﻿ end": "😀 * ﻿é *﻿ end",
        f"key {keys(ALPHABETS['base62'], 40, 1)[0]}.": "key *.",
        SECRET_PATTERN_TEXTS[-1]: "😀 * " * 20_000,
    }
    docs_df = corpus((None, text) for text in expected_by_input).withColumn(
        "n_chars", F.lit(0)
    )
    redacted_df = secret_scan.redact(docs_df, "*")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (text, None if text is None else len(text))
        for text in expected_by_input.values()
    ]
    assert_rows(redacted_df.select("text", "n_chars"), expected)
    assert secret_scan.redact(corpus([])).isEmpty()


def test_secret_findings_query_does_not_flag_clean_documents(
    spark, medium_data, documents
):
    result_df = queries.secret_findings(spark, medium_data)
    findings_by_id = {row.doc_id: row for row in result_df.collect()}
    assert not any(
        operator in plan_of(result_df) for operator in ("Python", "Arrow", "Exchange")
    )
    for doc_id, text in documents:
        spans = plain.find_pattern_secrets(text)
        counts = Counter(kind for kind, *_ in spans)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        digest = plain.digest(",".join(serialized_spans))
        assert findings_by_id[doc_id][1:5] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
        )
        assert set(serialized_spans) <= set(findings_by_id[doc_id].spans.split(","))
        assert bool(findings_by_id[doc_id].spans) == bool(spans)
