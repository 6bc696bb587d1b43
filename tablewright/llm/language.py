"""Identify languages using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three, including word
boundaries, in descending order of frequency. The distance between a document and a language is the
sum of their n-gram rank differences. N-grams missing from the language get the maximum penalty.

Profiles are stored in a DataFrame, so any number of languages is supported. They are broadcast in
shards of bounded size, with one pass over the texts per shard.

Frequency ties are broken by n-gram code, and distance ties by language name. Each row is classified
by its own text, so ids may be null. Duplicate rows each count during training. Null or empty text
is undetermined. Texts are never truncated, other columns are ignored, and empty input produces no
rows.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.llm import corpus
from tablewright.operators.joins import lookup, union_all
from tablewright.operators.ranking import keep_first, top_k_per_group
from tablewright.sources.scratch import materialize, materialize_with_metrics

UNDETERMINED = "und"
# Total n-grams across all profiles in a shard, at 24 bytes each.
NGRAMS_PER_SHARD = 10**6

# N-grams are packed into integers with this many bits per code point. Spaces mark word boundaries.
CODE_POINT_BITS = 21
SPACE_CODE_POINT = ord(" ")
CHARACTERS_AT_ONCE = 2**18


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table mapping letters and marks to lowercase and other code points to space."""
    codes = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else SPACE_CODE_POINT
        )
        for character in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(codes, np.int64)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the full text in ascending order, with their counts."""
    padded, ngrams, counts = f"  {text} ", None, None
    for start in range(0, len(padded) - 2, CHARACTERS_AT_ONCE):
        chunk = padded[start : start + CHARACTERS_AT_ONCE + 2].encode("utf-32-le")
        codes = _build_case_fold_table().take(np.frombuffer(chunk, "<u4"))
        before = codes[:-2]
        middle = codes[1:-1]
        after = codes[2:]
        bigrams = middle << CODE_POINT_BITS | after
        in_word = middle != SPACE_CODE_POINT
        trigrams = before << 2 * CODE_POINT_BITS | bigrams
        chunk_ngrams = [
            middle[in_word],
            bigrams[in_word | (after != SPACE_CODE_POINT)],
            trigrams[in_word],
        ]
        new_ngrams, new_counts = np.unique(
            np.concatenate(chunk_ngrams), return_counts=True
        )
        if start:
            new_ngrams, inverse = np.unique(
                np.append(ngrams, new_ngrams), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts)).astype(
                np.int64
            )
        ngrams, counts = new_ngrams, new_counts
    return ngrams, counts


class Profiles:
    """The top ``size`` n-grams of each language, ranked by descending frequency."""

    def __init__(self, ngrams_by_language: Mapping[str, Sequence[int]], size: int):
        self.languages = sorted(ngrams_by_language)
        self.size = size
        entries = sorted(
            (ngram, language_id, rank)
            for language_id, language in enumerate(self.languages)
            for rank, ngram in enumerate(ngrams_by_language[language])
        )
        self._grams, self._owners, self._ranks = (
            np.array(entries, np.int64).reshape(-1, 3).T.copy()
        )

    def distances(self, ranked_ngrams: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance from a document's ranked n-grams to each language."""
        starts = np.searchsorted(self._grams, ranked_ngrams, "left")
        match_counts = np.searchsorted(self._grams, ranked_ngrams, "right") - starts
        ranks = np.repeat(np.arange(len(ranked_ngrams)), match_counts)
        indices = (
            np.arange(len(ranks))
            + (starts + match_counts - np.cumsum(match_counts))[ranks]
        )
        similarities = (self.size - np.abs(self._ranks[indices] - ranks)).clip(0)
        max_distance = self.size * len(ranked_ngrams)
        return max_distance - np.bincount(
            self._owners[indices], similarities, len(self.languages)
        )

    def closest(self, text: str, max_ngrams: int) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / maximum possible distance``."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        ranked_ngrams = ngrams[np.argsort(-counts, kind="stable")[:max_ngrams]]
        distances = self.distances(ranked_ngrams)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            self.size * len(ranked_ngrams)
        )


class Model(NamedTuple):
    """A ``table`` of the top ``size`` ``grams`` per ``lang``. ``languages`` is its row count."""

    table: DataFrame
    languages: int
    size: int

    @property
    def languages_per_shard(self) -> int:
        return max(NGRAMS_PER_SHARD // self.size, 1)

    def shards(self) -> Iterator[Profiles]:
        """Lazily collect the profiles one shard at a time, always yielding at least one shard."""
        remaining = self.table
        for _ in range(0, max(self.languages, 1), self.languages_per_shard):
            ngrams_by_language = dict(
                remaining.orderBy("lang").limit(self.languages_per_shard).collect()
            )
            remaining = self.table.filter(
                F.col("lang") > max(ngrams_by_language, default=None)
            )
            yield Profiles(ngrams_by_language, self.size)


def _partial_counts(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        texts_by_language = defaultdict(list)
        for language, text in tasks.iter_rows(batch):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = count_ngrams(b" ".join(texts).decode(errors="replace"))
            yield [language] * len(ngrams), ngrams, counts


def learn_profiles(docs: DataFrame, size: int = 1000) -> Model:
    """Build a profile of the top ``size`` n-grams per language from rows with a non-null ``lang``."""
    labelled = docs.select(F.col("lang").cast("string"), corpus.utf8()).filter(
        "lang IS NOT NULL"
    )
    counts = tasks.map_partitions(
        labelled, _partial_counts, "lang string, gram long, n long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top_ngrams = top_k_per_group(totals, ["lang"], [F.desc("n"), "gram"], size).groupBy(
        "lang"
    )
    ranked_ngrams = F.sort_array(F.collect_list(F.struct("place", "gram")))[
        "gram"
    ].alias("grams")
    profiles, metrics = materialize_with_metrics(
        top_ngrams.agg(ranked_ngrams), languages=F.count("*")
    )
    return Model(profiles, metrics["languages"], size)


def _predict_with_shard(
    docs: DataFrame, profiles: Profiles, max_ngrams: int
) -> DataFrame:
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(row_key: dict, text: bytes) -> tuple:
        return row_key, *broadcast_profiles.value.closest(
            text.decode(errors="replace"), max_ngrams
        )

    texts = docs.select(corpus.row_key(), corpus.utf8())
    return tasks.map_rows(
        texts, predict, f"{corpus.ROW_KEY}, lang_pred string, score double"
    )


def identify_languages(
    docs: DataFrame, model: Model, max_ngrams: int = 300
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score`` from its top ``max_ngrams`` n-grams.

    Texts with no letters are labelled ``und`` with score 0, as are all texts if the model is empty.
    """
    shard_predictions = (
        _predict_with_shard(docs, profiles, max_ngrams) for profiles in model.shards()
    )
    if model.languages <= model.languages_per_shard:
        (predictions,) = shard_predictions
    else:
        candidates = union_all([materialize(df) for df in shard_predictions])
        best_matches = keep_first(
            candidates, ["row_key"], [F.desc("score"), "lang_pred"]
        )
        predictions = lookup(docs.select(corpus.row_key()), best_matches, ["row_key"])
    return predictions.select("row_key.doc_id", "lang_pred", "score")
