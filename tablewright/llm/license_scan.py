"""Find license names and notices in texts, including modified copies.

Every word trigram in a text is hashed and joined to its positions in the templates. Each hit votes
for a diagonal: the word offset in the text at which the template would start. An exact copy puts
all its votes on one diagonal, and an inserted or deleted word shifts the rest to the next, so
neighbouring diagonals are merged. A copy with e edits keeps all but 3e of its votes, within e
diagonals of each other (Ukkonen, "Approximate string-matching with q-grams", 1992). Every band of
diagonals that meets this threshold is then searched for the span with the minimum word-level edit
distance. If the notices of related licenses match the same span, only the best match is reported.

The scan uses only native Spark expressions. Only the votes, aggregated per diagonal, and the texts
with a candidate span are shuffled. A phrase that occurs in every document does not create a hot
key, because the templates are broadcast and votes are grouped by document.

A word is a run of ASCII letters, digits and non-ASCII characters. Rows are scanned independently,
so null ids and duplicate rows are allowed. A null or empty text has no words. Ties between notices
are broken by template order. Texts are never truncated, other columns are ignored, and an empty
input returns no rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm import corpus
from tablewright.llm.expressions import expand_struct, bind, nested_literal
from tablewright.llm.license_texts import TEMPLATES, Template
from tablewright.sources.scratch import materialize
from tablewright.sources.tables import literal_table

# Java regex checks listed characters with one table lookup, but tests ranges sequentially.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
GRAM_WORDS = 3
# Maximum number of candidate bands that a single copy can produce.
BANDS_PER_COPY = 3

# The templates are sent to every task. The entire SPDX license list fits within this limit.
MAX_TEMPLATE_WORDS = 10**6

COMPILED_TEMPLATES_TYPE = "array<struct<label: string, words: array<string>, spelled: string, most_edits: int>>"

# To compute edit distances, each word is encoded as one character: this code point if the word is
# not in the template, otherwise this code point plus the word's first 1-based position there.
UNKNOWN_WORD_CODE = 0x10000


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is faster, but also changes non-ASCII letters."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _compile_templates(templates: Sequence[Template]) -> list[dict]:
    """Return each template's label, words, encoding (``spelled``) and edit limit (``most_edits``)."""
    compiled = []
    for label, text, tolerance in templates:
        words = re.findall(
            WORD_PATTERN,
            text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        )
        max_edits = int(tolerance * len(words))
        if len(words) < GRAM_WORDS * (max_edits + 1):
            raise ValueError(
                f"a match of {text!r} need not keep {GRAM_WORDS} words in a row"
            )
        compiled.append({"label": label, "words": words, "most_edits": max_edits})
    if (
        not 0
        < sum(len(template["words"]) for template in compiled)
        <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"one scan takes templates of 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    for template in compiled:
        word_positions = {}
        word_ids = (
            word_positions.setdefault(word, pos)
            for pos, word in enumerate(template["words"], 1)
        )
        template["spelled"] = "".join(
            chr(UNKNOWN_WORD_CODE + word_id) for word_id in word_ids
        )
    return compiled


def _grams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its hash ``gram`` and position ``at``."""
    n_grams = F.greatest(F.size("words") - GRAM_WORDS + 1, F.lit(0))
    shifted = (
        F.slice("words", offset + 1, n_grams).alias(str(offset))
        for offset in range(GRAM_WORDS)
    )
    other_cols = df.drop("words").columns
    exploded = df.select(
        *other_cols, F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "run")
    )
    gram = F.xxhash64(*(F.col("run")[str(offset)] for offset in range(GRAM_WORDS)))
    return exploded.select(*other_cols, "at", gram.alias("gram"))


def _template_grams(spark: SparkSession, templates: list[dict]) -> DataFrame:
    rows = [
        (i, template["most_edits"], template["words"])
        for i, template in enumerate(templates)
    ]
    table = literal_table(
        spark, rows, "template int, most_edits int, words array<string>"
    )
    return _grams(table.withColumn("length", F.size("words"))).withColumnRenamed(
        "at", "position"
    )


def _count_diagonal_votes(texts: DataFrame, templates: list[dict]) -> DataFrame:
    """Count the ``votes`` per row, template and diagonal."""
    grams = _grams(
        texts.select(
            corpus.row_key(), _words(_ascii_lower(F.col("text"))).alias("words")
        )
    )
    hits = grams.join(
        F.broadcast(_template_grams(texts.sparkSession, templates)), "gram"
    )
    diagonal = (F.col("at") - F.col("position")).alias("diagonal")
    # Duplicate rows share a row key, so count distinct positions to avoid inflating their votes.
    return hits.groupBy("row_key", "template", "length", "most_edits", diagonal).agg(
        F.count_distinct("position").alias("votes")
    )


def _find_candidate_bands(votes: DataFrame) -> DataFrame:
    """Return each row's ``candidates``: bands of diagonals that may be a copy's lowest diagonal.

    A band has its ``template``, and its ``least``, ``greatest`` and ``strongest`` diagonal.
    """
    # After scaling, diagonals within the template's edit limit are less than 1 apart.
    scaled = F.col("diagonal") / (F.col("most_edits") + 0.5)
    forward_window = (
        Window.partitionBy("row_key", "template").orderBy(scaled).rangeBetween(0, 1)
    )
    min_support = F.col("length") + 1 - GRAM_WORDS * (F.col("most_edits") + 1)
    bands = (
        votes.withColumn("support", F.sum("votes").over(forward_window))
        .filter(F.col("support") >= min_support)
        .groupBy("row_key", "template", F.floor(scaled))
        .agg(
            F.min("diagonal").alias("least"),
            F.max("diagonal").alias("greatest"),
            F.max(F.struct("votes", "diagonal"))["diagonal"].alias("strongest"),
        )
    )
    band = F.struct("least", "greatest", "strongest", "template")
    return bands.groupBy("row_key").agg(F.collect_list(band).alias("candidates"))


def _encode_words(words: Column, template: Column) -> Column:
    """Encode each word as one character, so that Spark's ``levenshtein`` counts word edits."""

    def encode_word(word: Column) -> Column:
        pos = F.array_position(template["words"], _ascii_lower(word))
        return F.lpad(F.hex(UNKNOWN_WORD_CODE + pos), 8, "0")

    return F.decode(
        F.unhex(F.array_join(F.transform(words, encode_word), "")), "UTF-32"
    )


def _find_best_alignment(words: Column, band: Column, template: Column) -> Column:
    """Return the ``edits``, ``start`` and ``end`` of the span in a band closest to the template.

    The alignments of a copy converge where it is unchanged, so the best start does not depend on
    the assumed end, and the two are optimized sequentially. Ties go to the span closest in length
    to the template, then to the earliest span.
    """
    length = F.size(template["words"])
    max_edits = template["most_edits"]
    search_start = F.greatest(band["least"] - max_edits, F.lit(0))
    search_words = F.slice(
        words, search_start + 1, band["greatest"] + length + max_edits - search_start
    )

    def align(encoded: Column) -> Column:
        def score_span(start: Column, end: Column) -> Column:
            start = F.greatest(start, F.lit(0))
            end = F.greatest(F.least(end, F.size(words)), start)
            span = F.substr(encoded, start - search_start + 1, end - start)
            return F.struct(
                F.levenshtein(span, template["spelled"]).alias("edits"),
                F.abs(end - start - length).alias("stretch"),
                start.alias("start"),
                end.alias("end"),
            )

        def refine_span(initial: Column) -> Column:
            # Each edit moves an endpoint at most one word off the band; a better span has fewer edits.
            slack = F.least(max_edits, initial["edits"] - 1)
            starts = F.sequence(band["least"] - slack, band["greatest"] + slack)

            def refine_end(start: Column) -> Column:
                return F.array_min(
                    F.transform(starts, lambda pos: score_span(start, pos + length))
                )

            best_by_start = F.array_min(
                F.transform(starts, lambda pos: score_span(pos, initial["end"]))
            )
            skip_search = (initial["edits"] == 0) | (max_edits == 0)
            return F.when(skip_search, initial).otherwise(
                bind(best_by_start["start"], refine_end)
            )

        return bind(
            score_span(band["strongest"], band["strongest"] + length), refine_span
        )

    return bind(_encode_words(search_words, template), align)


def _verify_candidates(words: Column, candidates: Column, templates: Column) -> Column:
    """Return the candidates that match within their template's edit limit, sorted by start."""

    def verify_band(band: Column) -> Column:
        template = templates[band["template"]]
        length = F.size(template["words"])

        def build_match(alignment: Column) -> Column:
            match = F.struct(
                alignment["start"].alias("start"),
                alignment["end"].alias("end"),
                band["template"].alias("template"),
                template["label"].alias("label"),
                (1 - alignment["edits"] / length).alias("similarity"),
                F.when(
                    template["most_edits"] > 0, length - 2 * alignment["edits"]
                ).alias("merit"),
            )
            return F.when(alignment["edits"] <= template["most_edits"], match)

        return bind(_find_best_alignment(words, band, template), build_match)

    return F.sort_array(F.array_compact(F.transform(candidates, verify_band)))


def _suppress_overlapping_notices(matches: Column, radius: int) -> Column:
    """Keep the highest-``merit`` notice among those that mostly overlap, and all exact phrases.

    The matches are sorted by start, so only ``radius`` neighbours on each side need checking.
    """

    def is_best(current: Column, index: Column) -> Column:
        first = F.greatest(index - radius, F.lit(0))

        def suppresses(other: Column, offset: Column) -> Column:
            overlap = F.least(current["end"], other["end"]) - F.greatest(
                current["start"], other["start"]
            )
            is_earlier = F.array(other["template"], first + offset) < F.array(
                current["template"], index
            )
            margin = other["merit"] - current["merit"]
            is_better = (margin > 0) | ((margin == 0) & is_earlier)
            return (
                is_better & (2 * overlap > current["end"] - current["start"])
            ).eqNullSafe(True)

        neighbours = F.slice(matches, first + 1, 2 * radius + 1)
        return current["merit"].isNull() | (
            F.size(F.filter(neighbours, suppresses)) == 0
        )

    return F.transform(
        F.filter(matches, is_best), lambda match: match.dropFields("merit")
    )


def scan(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license ``matches``, which are sorted by start.

    A match has 0-based word offsets ``start`` and ``end`` (exclusive), the index and ``label`` of
    its ``template``, and a ``similarity`` of 1 - edits / template word count.
    """
    compiled = _compile_templates(templates)
    texts = docs.select(corpus.doc_id(), corpus.text().alias("text"))
    joined = corpus.join_findings(
        texts,
        materialize(_find_candidate_bands(_count_diagonal_votes(texts, compiled))),
    )

    def build_result(words: Column) -> Column:
        candidates = F.coalesce("candidates", F.array())
        verified = _verify_candidates(
            words, candidates, nested_literal(compiled, COMPILED_TEMPLATES_TYPE)
        )
        radius = BANDS_PER_COPY * len(templates)
        matches = bind(
            verified, lambda matches: _suppress_overlapping_notices(matches, radius)
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    return joined.select(
        "document.doc_id",
        expand_struct(bind(_words(F.col("document.text")), build_result)),
    )
