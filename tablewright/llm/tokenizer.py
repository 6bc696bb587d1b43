"""Encode text as token ids using a ``tokenizers`` file, with a cache to avoid re-encoding words."""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
MOST_REMEMBERED_BYTES = 96 * 1024**2
WORDS_PER_CALL = 256

# If this text encodes the same whole as word by word, whitespace is treated as only a delimiter.
PROBE_TEXT = "It's  a Probe,\twith 12 words\n\n  (or so) . \r\nÉnd "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _join_parts(
    parts: pa.Array, offsets: pa.Array | list[int], separator: bytes
) -> pa.Array:
    groups = pa.LargeListArray.from_arrays(offsets, parts)
    return pc.binary_join(groups, pa.scalar(separator, parts.type))


class TextEncoder:
    """A broadcastable tokenizer that caches word encodings for the lifetime of its worker.

    Falls back to encoding whole texts if the tokenizer includes whitespace in its tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        self._words = self._encodings = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as packed little-endian uint32 ids, without special tokens."""
        if self._separator is None:
            encodings = (self._ids(text).tobytes() for text in texts.to_pylist())
            return pa.array(encodings, pa.large_binary())
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        words = word_lists.flatten().view(pa.large_binary()).dictionary_encode()
        return _join_parts(
            self._look_up(words.dictionary).take(words.indices), word_lists.offsets, b""
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _separator(self) -> int | None:
        """The id of an added word separator token, or None if words cannot be encoded separately."""
        per_word_ids = np.concatenate(
            [self._ids(word) for word in PROBE_TEXT.encode().split()]
        )
        if not np.array_equal(per_word_ids, self._ids(PROBE_TEXT.encode())):
            return None
        self._tokenizer.add_special_tokens(["\n"])
        return self._tokenizer.token_to_id("\n")

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the encodings of distinct words, encoding and storing any cache misses."""
        if self._words.nbytes + self._encodings.nbytes > MOST_REMEMBERED_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._encodings = self._words[:half], self._encodings[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            self._encodings = pa.concat_arrays([self._encodings, self._encoded(misses)])
            self._words = pa.concat_arrays([self._words, misses])
        return self._encodings.take(cache_indices)

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Encode words in batches of ``WORDS_PER_CALL`` and return one encoding per word."""
        batches = _join_parts(
            words, [*range(0, len(words), WORDS_PER_CALL), len(words)], b"\n"
        )
        ids = np.concatenate(
            [self._ids(batch + b"\n") for batch in batches.to_pylist()]
        )
        is_separator = ids == self._separator
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        buffers = map(
            pa.py_buffer,
            (TOKEN_ID_DTYPE.itemsize * np.append(0, ends), ids[~is_separator]),
        )
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, *buffers])
