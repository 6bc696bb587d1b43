from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tablewright.llm import quality, queries
from tablewright.llm.quality import RULES, Rule
from tests.comparison import assert_rows, plan_of, collect_row_counts
from tests.llm import plain

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = plain.generate_prose(1, 120)
LINES = [plain.generate_prose(seed, 12) for seed in range(10)]
LOW_QUALITY_TEXTS = {
    "too_short": plain.generate_prose(2, 49),
    "repeated_phrases": f"{plain.generate_prose(3, 40)} {plain.generate_prose(3, 40)}",
    "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_letters": " ".join(
        f"{word} {1000 + i}" for i, word in enumerate(CLEAN_TEXT.split())
    ),
    "shouting": CLEAN_TEXT.upper(),
    "repeated_lines": CLEAN_TEXT + "\nmenu\nhome\nhome\nmenu\nmenu",
    "bullet_list": "\n".join(f"- {line}" for line in LINES),
    "cut_off_lines": "\n".join(f"{line}..." for line in LINES),
}


def test_metrics_match_reference(corpus):
    rng = Random(0)
    chars = ["a", "b", "é", "#", " ", " ", "\n", "\r", "\t"]
    noisy_rows = [(i, "".join(rng.choices(chars, k=i))) for i in range(150)]
    rows = [
        *plain.EDGE_CASE_ROWS,
        *noisy_rows,
        (1000, plain.generate_prose(4, 100_000) + " x y z" * 50_000),
    ]
    metrics_df = quality.evaluate_rules(corpus(rows), RULES, METRIC_COLUMNS).drop(
        "failed_rule"
    )
    assert_rows(
        metrics_df,
        [(doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_its_violation_regardless_of_order(corpus):
    docs_df = corpus(
        enumerate(
            [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, plain.generate_prose(2, 50)]
        )
    )
    for cascade in (RULES, RULES[::-1]):
        assert_rows(
            quality.evaluate_rules(docs_df, cascade),
            enumerate([*LOW_QUALITY_TEXTS, None, None]),
        )


def test_rules_short_circuit_on_first_failure(corpus, monkeypatch):
    monkeypatch.setitem(
        quality.METRICS, "trap", lambda text, words: F.raise_error(text)
    )
    cascade = [quality.TOO_SHORT, Rule("trapped", "trap", most=0)]
    assert_rows(
        quality.evaluate_rules(corpus([(1, "short")]), cascade), [(1, "too_short")]
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    broad, redundant, disjoint, expensive, no_op = (
        Rule(name, "n_words") for name in "abcde"
    )
    costs = {no_op: 0.5, expensive: 100, disjoint: 1, redundant: 1, broad: 1}
    rejections = {
        (broad, redundant): 30,
        (broad,): 5,
        (disjoint,): 10,
        (expensive,): 90,
        (): 500,
    }
    outcomes = Counter({frozenset(rules): count for rules, count in rejections.items()})
    assert quality.order_by_rejections_per_cost(costs, outcomes) == [
        broad,
        disjoint,
        expensive,
        no_op,
        redundant,
    ]


def test_sampling_puts_most_selective_rule_first(corpus):
    cascade = quality.plan_cascade(
        corpus(enumerate([CLEAN_TEXT, LOW_QUALITY_TEXTS["shouting"]] * 20))
    )
    assert cascade[0].name == "shouting" and set(cascade) == set(RULES)


def test_rule_order_for_long_texts_is_data_driven_and_deterministic(corpus):
    long_text = plain.generate_prose(5, 30_000)
    docs_df = corpus(
        enumerate(
            [
                long_text,
                long_text.upper(),
                long_text.replace(" ", "# "),
                f"{long_text} {long_text}",
            ]
        )
    )
    first, second = (quality.plan_cascade(docs_df) for _ in range(2))
    assert first == second
    assert [rule.name for rule in first[:3]] == [
        "many_symbols",
        "shouting",
        "repeated_phrases",
    ]


def test_filter_matches_reference(corpus):
    rng = Random(2)
    lines = (
        [line for text in LOW_QUALITY_TEXTS.values() for line in text.split("\n")]
        + LINES
        + [CLEAN_TEXT]
    )
    texts = ["\n".join(rng.sample(lines, rng.randint(1, 6))) for _ in range(400)]
    expected = [(doc_id,) for doc_id, text in enumerate(texts) if plain.is_prose(text)]
    assert 40 < len(expected) < 360
    assert_rows(
        quality.filter_by_quality(corpus(enumerate(texts))).select("doc_id"), expected
    )


def test_filter_preserves_full_rows_without_python_udfs(corpus):
    docs_df = corpus(
        [*plain.EDGE_CASE_ROWS, (None, CLEAN_TEXT), (50, CLEAN_TEXT), (50, CLEAN_TEXT)]
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs_df.filter(F.col("text") == CLEAN_TEXT)
    )
    assert "Python" not in plan_of(filtered_df) and "Arrow" not in plan_of(filtered_df)
    assert quality.filter_by_quality(corpus([])).isEmpty()


def test_quality_verdicts_query_matches_labels(spark, medium_data, documents):
    result_df = queries.quality_verdicts(spark, medium_data)
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    assert "Exchange" not in plan_of(result_df)
    for doc_id, text in documents:
        metrics = plain.compute_quality_metrics(text)
        base_failed = metrics[0] < 50 or 100 * metrics[-1] > 50 * metrics[0]
        assert results_by_id[doc_id][1:] == (
            *metrics,
            base_failed,
            plain.is_prose(text),
        )
    for doc_id, is_good, _ in spark.read.parquet(
        f"{medium_data}/labels.parquet"
    ).collect():
        assert results_by_id[doc_id].kept == (
            is_good and not results_by_id[doc_id].base_failed
        )
