"""Exact substring deduplication: remove all occurrences of long substrings repeated in the corpus.

A byte-level suffix array would be many times the size of the corpus, so suffixes start only at
anchors (minimizers). Each window of the minimum repeat length selects an anchor among its first
bytes based only on their content, so identical windows select the same anchor. A phrase starts at
each anchor and is long enough to determine the next anchor. Identical substrings therefore parse
into identical phrase sequences.

1. Drop unique phrases, which cannot be part of a repeat, leaving runs of repeated phrases.
2. Sort the suffixes of the distinct runs with the difference-cover algorithm.
3. Mark sufficiently long common prefixes of adjacent suffixes as repeats.
4. Compare the few boundary windows individually, since a repeat may start or end inside a phrase.

Phrases and windows are compared by hash. Matches never cross document boundaries, may overlap
themselves, and are computed on the original input. Every row is a separate document, so duplicate
rows count as repeats, and ids may be null. A removed span can split a multi-byte character, so the
remaining text is returned as bytes. Null text is treated as empty. Texts are never truncated,
other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablewright import tasks
from tablewright.llm import corpus, suffix_array
from tablewright.llm.expressions import expand_struct, bind
from tablewright.operators.joins import semi_join, lookup
from tablewright.session import overridden
from tablewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Anchors are selected using a multiplicative hash of the 8-byte n-gram at each position.
GRAM_BYTES = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(2**32 - 1)
POSITIONS_AT_ONCE = 2**16

# Parallel arrays with one entry per phrase: its symbol, its start offset, the distance back to the
# first window that selects it, the number of windows that select it, and the number of phrases
# needed to cover a window starting from it.
PHRASE_ARRAY_TYPES = {"symbols": "long"} | dict.fromkeys(
    ["anchors", "leads", "votes", "depths"], "int"
)

# Each step is materialized, so its shuffle files can then be deleted to free disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class PhraseParser:
    """Parses text into content-defined phrases for finding repeats of at least ``window`` bytes."""

    window: int

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions per window."""
        return self.window // 4

    @property
    def phrase_bytes(self) -> int:
        return self.reach + GRAM_BYTES

    @property
    def gap_mask(self) -> int:
        """The mask for a symbol's low bits, which store the distance to the next anchor."""
        return 2 ** self.reach.bit_length() - 1

    def elections(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor offsets and the start of the first window that selects each anchor."""
        padded = text + bytes(self.phrase_bytes)
        ngrams = np.ndarray(len(text) + self.reach, "<u8", padded, strides=1)
        anchors, window_starts, previous = [], [], -1
        for start in range(0, len(text), POSITIONS_AT_ONCE):
            end = min(start + POSITIONS_AT_ONCE, len(text)) + self.reach - 1
            minima = ngrams[start:end] * HASH_MULTIPLIER & ~POSITION_MASK
            minima |= np.arange(start, end, dtype=np.uint64)
            covered = 1
            while step := min(covered, self.reach - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            minimizers = (minima & POSITION_MASK).view(np.int64)
            changes = np.flatnonzero(minimizers != np.append(previous, minimizers[:-1]))
            anchors.append(minimizers[changes])
            window_starts.append(start + changes)
            previous = minimizers[-1]
        return np.concatenate(anchors), np.concatenate(window_starts)

    def parse(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Return the arrays in ``PHRASE_ARRAY_TYPES`` for a text of at least ``window`` bytes."""
        anchors, window_starts = self.elections(text)
        width = self.phrase_bytes
        count = np.searchsorted(anchors, len(text) - width, "right")
        gaps, anchors = np.diff(anchors)[:count], anchors[:count]
        hashes = [
            xxh3_64_intdigest(text[pos : pos + width]) >> 1 for pos in anchors.tolist()
        ]
        symbols = np.array(hashes, np.int64) & ~self.gap_mask | gaps
        window_counts = np.diff(np.minimum(window_starts, len(text) - self.window + 1))[
            :count
        ]
        depths = (
            np.searchsorted(anchors, anchors + self.window - width)
            - np.arange(count)
            + 1
        )
        int_arrays = anchors, anchors - window_starts[:count], window_counts, depths
        return symbols, *(values.astype(np.int32) for values in int_arrays)


def _parse_phrases(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    eligible_texts = texts.filter(F.octet_length("text") >= parser.window)
    array_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in PHRASE_ARRAY_TYPES.items()
    )
    parsed = tasks.map_rows(
        eligible_texts.select(corpus.row_key(), corpus.utf8()),
        lambda key, text: (key, *parser.parse(text)),
        f"{corpus.ROW_KEY}, {array_schema}",
    )
    return materialize(parsed.withColumn("owner", F.monotonically_increasing_id()))


def _find_unique_positions(occurrences: DataFrame, *key: str) -> DataFrame:
    """Collect the positions of globally unique keys into a ``lone`` array for each ``owner``."""
    key_counts = occurrences.groupBy(*key).agg(
        F.sum("copies").alias("copies"),
        F.min("owner").alias("owner"),
        F.min("at").alias("at"),
    )
    return (
        key_counts.filter("copies = 1")
        .groupBy("owner")
        .agg(F.collect_list("at").alias("lone"))
    )


def _last_window(anchor: Column, symbol: Column, parser: PhraseParser) -> Column:
    """Return the start offset of the last window that ends before the next phrase ends."""
    gap = symbol.bitwiseAND(parser.gap_mask).cast("int")
    return anchor + gap + parser.phrase_bytes - parser.window - 1


def _find_repeated_runs(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Find runs of non-unique phrases that are long enough to contain a repeated window."""
    phrases = _parse_phrases(texts, parser)
    occurrences = phrases.selectExpr(
        "owner", "1 AS copies", "posexplode(symbols) AS (at, symbol)"
    )
    boundaries = F.sort_array(
        F.array_append(F.coalesce("lone", F.array()), F.size("symbols"))
    )

    def split_runs(ends: Column) -> Column:
        def slice_run(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1) + 1, F.lit(0))
            slices = (
                F.slice(name, start + 1, end - start).alias(name)
                for name in PHRASE_ARRAY_TYPES
            )
            return F.when(end > start, F.struct(*slices))

        return F.array_compact(F.transform(ends, slice_run))

    flagged = phrases.join(
        _find_unique_positions(occurrences, "symbol"), "owner", "left"
    )
    last_start = _last_window(
        F.element_at("anchors", -1), F.element_at("symbols", -1), parser
    )
    return (
        flagged.select("row_key", F.inline(bind(boundaries, split_runs)))
        .filter(F.col("anchors")[0] - F.col("leads")[0] <= last_start)
        .withColumn("content", F.array(F.col("symbols")[0], F.xxhash64("symbols")))
    )


def _compute_shared_lengths(runs: DataFrame) -> DataFrame:
    """Compute ``shared`` per ``content``: each suffix's longest common prefix with any other.

    Lengths are in phrases. Identical runs are deduplicated first, since their suffixes would be
    adjacent throughout the suffix array.
    """
    distinct_runs = runs.groupBy("content").agg(
        *(F.first(name).alias(name) for name in ("symbols", "depths")),
        F.count("*").alias("copies"),
    )
    sequences, metrics = materialize_with_metrics(
        distinct_runs.withColumn("sequence", F.monotonically_increasing_id()),
        size=F.coalesce(F.sum(F.size("symbols")), F.lit(0)),
        depth=F.coalesce(
            F.max(F.least(F.array_max("depths"), F.size("symbols"))), F.lit(0)
        ),
    )
    rank_suffixes = partial(suffix_array.with_ranks, sequences, **metrics)
    ranked = materialize_with_cleanup(runs.sparkSession, rank_suffixes)
    return suffix_array.with_shared_lengths(ranked).select("content", "shared")


def _matches(runs: DataFrame, parser: PhraseParser) -> DataFrame:
    """Find anchors whose common prefix with an adjacent suffix could support a repeated window.

    Windows starting from ``first`` to ``last`` are candidate repeats. If the common prefix is
    itself long enough to be a repeat, ``proven_end`` is its end offset.
    """
    runs_with_lcp = lookup(runs, _compute_shared_lengths(runs), ["content"])
    suffixes = runs_with_lcp.select("*", F.posexplode("shared").alias("at", "length"))
    symbol, anchor, lookback, window_count, _ = (
        F.get(name, "at") for name in PHRASE_ARRAY_TYPES
    )
    final_symbol, final_anchor = (
        F.get(name, F.col("at") + F.col("length") - 1)
        for name in ("symbols", "anchors")
    )
    last_start = F.least(
        anchor - lookback + window_count - 1,
        _last_window(final_anchor, final_symbol, parser),
    )
    end = final_anchor + parser.phrase_bytes
    matches = suffixes.filter("length > 0").select(
        "row_key",
        anchor.alias("anchor"),
        symbol.alias("symbol"),
        (anchor - lookback).alias("first"),
        last_start.alias("last"),
        F.when(end - anchor >= parser.window, end).alias("proven_end"),
    )
    return matches.filter("first <= last")


def _with_coverage_flag(matches: DataFrame, window_bytes: int) -> DataFrame:
    """Add ``settled``, which is true if nearby confirmed repeats cover all of an anchor's windows."""
    half_window = window_bytes // 2
    window_spec = Window.partitionBy("row_key.doc_id", "row_key.digest").orderBy(
        "anchor"
    )
    proven_start = F.when(F.col("proven_end").isNotNull(), F.col("anchor"))
    start = F.min(proven_start).over(window_spec.rangeBetween(-half_window, 0))
    end = F.max("proven_end").over(window_spec.rangeBetween(-half_window, half_window))
    is_covered = (start <= F.col("first")) & (end >= F.col("last") + window_bytes)
    return matches.withColumn("settled", F.coalesce(is_covered, F.lit(False)))


def _find_boundary_repeats(
    texts: DataFrame, matches: DataFrame, window_bytes: int
) -> DataFrame:
    """Find repeats (``start``, ``end``) among unresolved windows and their candidate matches."""
    unresolved_symbols = matches.filter("NOT settled").select("symbol").distinct()
    candidates = semi_join(matches, unresolved_symbols, ["symbol"]).groupBy(
        "row_key", "symbol", "first"
    )
    runs = candidates.agg((F.max("last") - F.col("first")).alias("extent"))
    runs = materialize(runs.withColumn("owner", F.monotonically_increasing_id()))

    run_list = F.collect_list(F.struct("owner", "symbol", "first", "extent")).alias(
        "runs"
    )
    texts_with_runs = corpus.join_findings(
        texts, materialize(runs.groupBy("row_key").agg(run_list))
    )

    def with_bytes(data: Column) -> Column:
        def attach_substring(run: Column) -> Column:
            substring = F.substring(
                data, run["first"] + 1, run["extent"] + window_bytes
            )
            return run.withField("data", substring)

        return F.transform("runs", attach_substring)

    substrings = texts_with_runs.filter("runs IS NOT NULL").select(
        F.inline(bind(F.col("document.text").cast("binary"), with_bytes))
    )
    distinct_substrings = substrings.groupBy("symbol", "extent", "data").agg(
        F.min("owner").alias("owner"), F.count("*").alias("copies")
    )
    window_offsets = F.sequence(F.lit(0), F.col("extent"))
    windows = materialize(distinct_substrings).withColumn(
        "at", F.explode(window_offsets)
    )
    windows = windows.withColumn(
        "digest", F.xxhash64(F.substring("data", F.col("at") + 1, window_bytes))
    )
    repeated_offsets = F.array_except(window_offsets, F.coalesce("lone", F.array()))
    bounds = bind(
        repeated_offsets,
        lambda offsets: F.struct(
            (F.col("first") + F.array_min(offsets)).alias("start"),
            (F.col("first") + F.array_max(offsets) + window_bytes).alias("end"),
        ),
    )
    flagged = runs.join(
        _find_unique_positions(windows, "symbol", "digest"), "owner", "left"
    )
    return flagged.select("row_key", expand_struct(bounds)).filter("start IS NOT NULL")


def _merge_repeats_by_row(repeats: DataFrame, window_bytes: int) -> DataFrame:
    """Merge spans with nearby starts and collect each row's ``repeats`` as [start, end, ...]."""
    binned = repeats.groupBy(
        "row_key.doc_id", "row_key.digest", F.floor(F.col("start") / window_bytes)
    )
    merged = binned.agg(F.array(F.min("start"), F.max("end")).alias("span"))
    flat_spans = F.flatten(F.sort_array(F.collect_list("span"))).alias("repeats")
    return merged.groupBy(F.struct("doc_id", "digest").alias("row_key")).agg(flat_spans)


def _remove_spans(doc_id: int | None, text: bytes, repeats: list[int] | None) -> tuple:
    spans: list[tuple[int, int]] = []
    for start, end in batched(repeats or [], 2):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return doc_id, len(text), spans, remaining_text


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` bytes.

    Returns each row's ``doc_id``, original length (``n_bytes``), maximal removed ``spans`` and
    remaining bytes (``kept``).
    """
    if min_bytes < 2 * GRAM_BYTES:
        raise ValueError(f"repeats must be at least {2 * GRAM_BYTES} bytes long")
    texts = docs.select(corpus.doc_id(), corpus.text().alias("text"))
    parser = PhraseParser(min_bytes)
    spark = docs.sparkSession
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        runs = materialize_with_cleanup(
            spark, lambda: _find_repeated_runs(texts, parser)
        )
        matches = materialize_with_cleanup(
            spark, lambda: _with_coverage_flag(_matches(runs, parser), min_bytes)
        )
        confirmed = matches.selectExpr(
            "row_key", "anchor AS start", "proven_end AS end"
        ).dropna()
        repeats = confirmed.unionByName(
            _find_boundary_repeats(texts, matches, min_bytes)
        )
        repeats = materialize(_merge_repeats_by_row(repeats, min_bytes))
    texts_with_repeats = corpus.join_findings(texts, repeats).select(
        "document.*", "repeats"
    )
    return tasks.map_rows(
        texts_with_repeats.select("doc_id", corpus.utf8(), "repeats"),
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary",
    )
