"""Filter out non-prose documents with a rule cascade that short-circuits on the first failure.

Each rule's cost and selectivity are estimated on a sample, and the rules then run over the corpus
in descending order of rejections per unit cost. Costs are modeled rather than timed, so the order
is deterministic for a given table. It affects run time and which rule is reported, but never which
documents are kept. Only native Spark expressions are used, and the corpus is not shuffled.

A word is a run of characters other than ASCII whitespace. Lines are split on line feeds, and blank
lines are ignored. Rows are evaluated independently, so null ids and duplicate rows are allowed. A
null or empty text has no words and is rejected as too short. Texts are never truncated, other
columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm import corpus
from tablewright.llm.expressions import expand_struct, bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 3

# Cost is measured in bytes read. Creating or testing one array element counts as this many bytes.
COST_PER_ELEMENT = 32


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_matches(strings: Column, pattern: str) -> Column:
    return F.size(F.filter(strings, lambda string: string.rlike(pattern)))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count each word covered by a repeated n-gram once, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
        )
        starts = bind(F.sort_array(indexed_ngrams), find_duplicate_starts)
        return F.when(
            _count_duplicates(ngrams) > 0, bind(starts, count_covered_words)
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda i: F.concat_ws(
            " ", *(words[i + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind(ngrams, count_repeated_words)
    ).otherwise(0)


# Each metric is a count computed from a text and its array of words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_letter_words": lambda text, words: _count_matches(words, r"\p{L}"),
    "n_shouted_words": lambda text, words: _count_matches(
        words, r"\A\p{Lu}{2}\P{Ll}*+\z"
    ),
    "n_repeat_words": lambda text, words: _count_words_in_repeated_windows(words),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_lines": lambda text, words: F.size(_lines(text)),
    "n_dup_lines": lambda text, words: bind(_lines(text), _count_duplicates),
    "n_bullet_lines": lambda text, words: _count_matches(
        F.split(text, "\n"), r"\A\s*+[-*•]\s"
    ),
    "n_cut_lines": lambda text, words: _count_matches(
        F.split(text, "\n"), r"(\.\.\.|…)\s*+\z"
    ),
}


def _estimate_metric_cost(metric: str, text: Column, words: Column) -> Column:
    """Estimate the cost of computing a metric on a text that is already split into words."""
    n_bytes = F.octet_length(text).cast("double")
    n_words = F.size(words).cast("double")
    if metric == "n_words":
        return F.lit(1.0)
    if metric == "n_repeat_words":
        return REPEAT_WINDOW * n_bytes + COST_PER_ELEMENT * n_words * F.log2(
            n_words + 2
        )
    if metric in ("n_letter_words", "n_shouted_words"):
        return COST_PER_ELEMENT * n_words
    if metric in ("n_lines", "n_dup_lines", "n_bullet_lines", "n_cut_lines"):
        return n_bytes + COST_PER_ELEMENT * F.regexp_count(text, F.lit("\n")).cast(
            "double"
        )
    return n_bytes


@dataclass(frozen=True)
class Rule:
    """Rejects a document if the ``measure`` metric, divided by ``per`` if set, is out of bounds."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def rejects(self, get_metric: Callable[[str], Column]) -> Column:
        """Build the rejection predicate, using ``get_metric`` to look up metrics by name."""
        denominator = get_metric(self.per) if self.per else F.lit(1)

        def is_out_of_bounds(value: Column) -> Column:
            below_min = (
                F.lit(False) if self.least is None else value < denominator * self.least
            )
            above_max = (
                F.lit(False) if self.most is None else value > denominator * self.most
            )
            return below_min | above_max

        return bind(get_metric(self.measure), is_out_of_bounds)

    def work(self, text: Column, words: Column) -> Column:
        """Estimate the cost of applying the rule to a text."""
        return sum(
            _estimate_metric_cost(name, text, words)
            for name in (self.measure, self.per)
            if name
        )


TOO_SHORT = Rule("too_short", "n_words", least=50)
REPEATED_PHRASES = Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5)

# Based on the language-independent filters in Rae et al., "Scaling Language Models", 2021.
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("odd_word_length", "word_chars", per="n_words", least=3, most=10),
    Rule("many_symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_letters", "n_letter_words", per="n_words", least=0.7),
    Rule("shouting", "n_shouted_words", per="n_words", most=0.5),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.4),
    Rule("bullet_list", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("cut_off_lines", "n_cut_lines", per="n_lines", most=0.3),
)


def _bind_words(build_expr: Callable[[Column, Column], Column]) -> Column:
    """Build an expression over the text and its words, splitting the text only once."""
    text = corpus.text()
    return bind(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: build_expr(text, words),
    )


def _make_metric_getter(text: Column, words: Column) -> Callable[[str], Column]:
    return lambda name: METRICS[name](text, words).cast("long")


def _bind_metrics(build_expr: Callable[[Callable[[str], Column]], Column]) -> Column:
    """Build an expression over lazily evaluated metrics."""
    return _bind_words(lambda text, words: build_expr(_make_metric_getter(text, words)))


def _first_failed_rule(
    cascade: Sequence[Rule], get_metric: Callable[[str], Column]
) -> Column:
    failures = (F.when(rule.rejects(get_metric), rule.name) for rule in cascade)
    return F.coalesce(*failures, F.lit(None).cast("string"))


def failed_rule(cascade: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects the document, or null if none does."""
    return _bind_metrics(lambda get_metric: _first_failed_rule(cascade, get_metric))


def order_by_rejections_per_cost(
    costs: Mapping[Rule, float], outcomes: Counter[frozenset[Rule]]
) -> list[Rule]:
    """Greedily order rules by additional rejections per unit cost.

    ``outcomes`` counts documents by the set of rules that reject them. Ties go to the cheaper rule.
    """
    cascade: list[Rule] = []

    def score_rule(rule: Rule) -> tuple[float, float]:
        new_rejections = (
            n
            for rules, n in outcomes.items()
            if rule in rules and rules.isdisjoint(cascade)
        )
        return sum(new_rejections) / costs[rule], -costs[rule]

    while len(cascade) < len(costs):
        cascade.append(
            max((rule for rule in costs if rule not in cascade), key=score_rule)
        )
    return cascade


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500
) -> list[Rule]:
    """Order the rules by their cost and selectivity on about ``sample_rows`` random documents.

    Texts are sampled regardless of length, and each is evaluated in the task that reads it.
    """

    def profile_rules(text: Column, words: Column) -> Column:
        rejection_flags = F.array(
            *(rule.rejects(_make_metric_getter(text, words)) for rule in rules)
        )
        rule_costs = F.array(*(rule.work(text, words) for rule in rules))
        return F.struct(rejection_flags.alias("verdicts"), rule_costs.alias("work"))

    sample = docs.select("text").sample(
        sample_rows / max(docs.count(), sample_rows), seed=0
    )
    total_costs = F.array(*(F.sum(F.col("work")[i]) for i in range(len(rules))))
    by_outcome = sample.select(expand_struct(_bind_words(profile_rules))).groupBy(
        "verdicts"
    )
    outcomes = Counter()
    costs = Counter(dict.fromkeys(rules, 1))
    for rejection_flags, n_docs, rule_costs in by_outcome.agg(
        F.count("*"), total_costs
    ).collect():
        outcomes[frozenset(compress(rules, rejection_flags))] = n_docs
        costs.update(dict(zip(rules, map(round, rule_costs))))
    return order_by_rejections_per_cost(costs, outcomes)


def evaluate_rules(
    docs: DataFrame, cascade: Sequence[Rule], output_metrics: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, its ``output_metrics``, and its ``failed_rule`` or null."""

    def build_result(get_metric: Callable[[str], Column]) -> Column:
        def add_failed_rule(metrics: Column) -> Column:
            failure = _first_failed_rule(
                cascade,
                lambda name: (
                    metrics[name] if name in output_metrics else get_metric(name)
                ),
            )
            return metrics.withField("failed_rule", failure)

        metric_cols = (get_metric(name).alias(name) for name in output_metrics)
        return bind(F.struct(corpus.doc_id(), *metric_cols), add_failed_rule)

    return docs.select(expand_struct(_bind_metrics(build_result)))


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, keeping all columns."""
    return docs.filter(failed_rule(plan_cascade(docs, rules)).isNull())
