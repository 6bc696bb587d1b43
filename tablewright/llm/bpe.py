"""Byte-level BPE implemented as a tree reduction, producing the same token ids as tiktoken.

Encodings form a monoid: the empty encoding is the identity, and joining the encodings of two
strings yields the encoding of their concatenation. A string is therefore encoded by encoding its
halves and joining them. This takes near-linear time for a regex match of any length and lets
different words reuse the encodings of common substrings.

Joining relies on this invariant: a token sequence is the encoding of its bytes if and only if every
adjacent token pair is the encoding of its own bytes. A window of tokens around the boundary is
re-encoded. If its outermost tokens are unchanged, every adjacent pair is valid and nothing outside
the window can change; otherwise the window doubles. Merges cannot cross matches of the split
pattern, so joining across matches is plain concatenation, as is every join during decoding.

Rows are encoded independently, so document ids may be null and duplicate rows are allowed. Special
token strings are treated as ordinary text. No shuffle is needed. Null or empty text yields no token
ids. Texts are never truncated, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.llm import corpus

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 8
LEAF_TOKENS = 4096
MAX_LISTED_TEXT_LENGTH = 2**20
MAX_CACHE_ENTRIES = 2**19
MAX_CACHE_KEY_LENGTH = 64

# A token sequence is a string with one character per id: compact, and fast to slice and join.
Tokens = str


class _BoundedCache(dict):
    """Memoizes a function for short keys only. The cache is cleared when it is full."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key):
        result = self._function(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class Codec:
    """BPE encoder and decoder. Ranks must cover all single bytes and be less than 1,114,112."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._spellings = {chr(rank): token for token, rank in ranks.items()}

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Codec:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = filter(None, map(bytes.split, file))
            return cls(
                {b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def encode(self, text: str) -> np.ndarray:
        """Encode text into token ids."""
        if len(text) <= MAX_LISTED_TEXT_LENGTH:
            matches = self._pattern.findall(text, concurrent=False)
        else:
            matches = (match[0] for match in self._pattern.finditer(text))
        tokens = "".join(map(self._matches.__getitem__, matches))
        return np.frombuffer(tokens.encode("utf-32-le", "surrogatepass"), "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids into bytes. Raises ``LookupError`` for an out-of-vocabulary id."""
        if len(ids) > LEAF_TOKENS:
            mid = len(ids) // 2
            return self.decode(ids[:mid]) + self.decode(ids[mid:])
        tokens = self._by_id.take(ids)
        if tokens.null_count:
            raise LookupError("an id is not in the vocabulary")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def reduce(self, data: bytes) -> Tokens:
        """Encode bytes by tree reduction, allowing merges at any position."""
        if len(data) <= LEAF_BYTES:
            return self._windows[data]
        # Runs of one character encode to 2**k-byte tokens, which a power-of-two split keeps intact.
        mid = (
            len(data) // 2
            if len(data) < 4 * LEAF_BYTES
            else 2 ** round(log2(len(data) / 2))
        )
        return self.join(self.reduce(data[:mid]), self.reduce(data[mid:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Concatenate two token sequences, re-encoding the tokens around the boundary."""
        n_left = n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            reencoded = self._windows[
                b"".join(map(self._spellings.__getitem__, window))
            ]
            left_stable = n_left >= len(left) or reencoded[0] == window[0]
            right_stable = n_right >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-n_left] + reencoded + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    @cached_property
    def _windows(self) -> _BoundedCache:
        return _BoundedCache(self._merged)

    @cached_property
    def _matches(self) -> _BoundedCache:
        return _BoundedCache(self._encoded_match)

    @cached_property
    def _by_id(self) -> pa.Array:
        ids = range(max(self._ranks.values()) + 1)
        return pa.array([self._spellings.get(chr(rank)) for rank in ids], pa.binary())

    def _encoded_match(self, match: str) -> Tokens:
        data = match.encode()
        return chr(self._ranks[data]) if data in self._ranks else self.reduce(data)

    def _merged(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: repeatedly merge the leftmost lowest-rank pair."""
        get_rank, size = self._ranks.get, len(data)
        # Per offset: the end of the token starting there (0 if none) and the previous token's start.
        ends = [*range(1, size + 1), 0]
        prev_starts = [*range(-1, size)]
        pairs = ((get_rank(data[i : i + 2]), i, i + 2) for i in range(size - 1))
        heapify(heap := [pair for pair in pairs if pair[0] is not None])
        while heap:
            _, start, end = heappop(heap)
            if (mid := ends[start]) and ends[mid] == end:
                ends[start], ends[mid], prev_starts[end] = end, 0, start
                if (
                    start > 0
                    and (rank := get_rank(data[prev_starts[start] : end])) is not None
                ):
                    heappush(heap, (rank, prev_starts[start], end))
                if (
                    end < size
                    and (rank := get_rank(data[start : ends[end]])) is not None
                ):
                    heappush(heap, (rank, start, ends[end]))
        return "".join(
            [chr(get_rank(data[i:end])) for i, end in enumerate(ends) if end]
        )


def encode(docs: DataFrame, codec: Codec, round_trip: bool = False) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, plus ``decoded`` bytes if ``round_trip``."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_row(doc_id: int | None, text: bytes) -> tuple:
        ids = broadcast_codec.value.encode(text.decode(errors="replace"))
        return (
            (doc_id, ids, broadcast_codec.value.decode(ids))
            if round_trip
            else (doc_id, ids)
        )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return tasks.map_rows(
        docs.select(corpus.doc_id(), corpus.utf8()), encode_row, schema
    )


def decode(encoded_docs: DataFrame, codec: Codec) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` bytes per row. Null ``ids`` decode to empty bytes."""
    broadcast_codec = encoded_docs.sparkSession.sparkContext.broadcast(codec)
    return tasks.map_rows(
        encoded_docs.select(corpus.doc_id(), F.col("ids").cast("array<int>")),
        lambda doc_id, ids: (
            doc_id,
            broadcast_codec.value.decode(np.array(ids or [], np.int32)),
        ),
        "doc_id long, decoded binary",
    )
