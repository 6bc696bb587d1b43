from base64 import b64decode
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import bpe, queries
from tablewright.llm.tokenizer import resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.llm import plain

VOCABULARIES = [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"]
CHARACTERS = st.sampled_from("aaeennt  \n\r\t'sSlé日😀01=-\x85\x1c ") | st.characters(
    max_codepoint=0x58F
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@cache
def codec(name: str = queries.BYTE_RANKS) -> bpe.Codec:
    return bpe.Codec.from_file(resolve_tokenizer_path(name))


@cache
def library(name: str = queries.BYTE_RANKS) -> tiktoken.Encoding:
    entries = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@HYPOTHESIS_SETTINGS
@given(st.sampled_from(VOCABULARIES), st.text(CHARACTERS, max_size=200))
def test_encoding_matches_tiktoken_and_round_trips(name, text):
    token_ids = codec(name).encode(text)
    assert token_ids.tolist() == library(name).encode_ordinary(text)
    assert codec(name).decode(token_ids) == text.encode()


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("aeinrst=", max_size=40), min_size=3, max_size=3))
def test_encodings_form_a_monoid(parts):
    join = codec().join
    expected = codec().reduce("".join(parts).encode())
    first, second, third = (codec().reduce(part.encode()) for part in parts)
    assert (
        join(join(first, second), third) == expected == join(first, join(second, third))
    )
    assert join("", expected) == expected == join(expected, "")


def test_merge_at_chunk_boundary_can_change_every_token():
    letters = bytes(range(65, 91))
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {letters[i : i + 2]: 256 + i for i in range(len(letters) - 1)}
    pair_codec = bpe.Codec(ranks)
    joined = pair_codec.join(
        pair_codec.reduce(letters[:1]), pair_codec.reduce(letters[1:])
    )
    assert [*map(ord, joined)] == [*range(256, 281, 2)]


@pytest.mark.parametrize(
    "unit", ["a", "ab", " ", "=", "0", "—", "日本", "internationalization"]
)
def test_very_long_pretoken_matches_tiktoken(unit):
    text = unit * 20_001
    assert codec().encode(text).tolist() == library().encode_ordinary(text)


def test_decode_rejects_unknown_token_ids():
    with pytest.raises(LookupError):
        codec().decode(np.array([50256]))


def test_edge_case_rows_round_trip(corpus):
    rows = [*plain.EDGE_CASE_ROWS, (99, plain.generate_prose(0, 200_000))]
    encoded_df = bpe.encode(corpus(rows), codec())
    assert_rows(
        encoded_df,
        [(doc_id, library().encode_ordinary(text or "")) for doc_id, text in rows],
    )
    assert_rows(
        bpe.decode(encoded_df, codec()),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )
    assert bpe.encode(corpus([]), codec()).isEmpty()


def test_corpus_digests_match_tiktoken(spark, medium_data, documents):
    expected = [
        (
            doc_id,
            len(token_ids),
            plain.digest(" ".join(map(str, token_ids))),
            plain.digest(text),
        )
        for doc_id, text in documents
        for token_ids in [library().encode_ordinary(text)]
    ]
    assert_rows(queries.token_round_trips(spark, medium_data), expected)
