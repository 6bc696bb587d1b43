from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewright.llm import packing, queries, tokenizer
from tablewright.llm.packing import Piece, attention_cost, plan_steps
from tablewright.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    TextEncoder,
    resolve_tokenizer_path,
)
from tests.comparison import collect_row_counts
from tests.llm import plain


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def encode_with_reference_tokenizer(path: str, texts) -> list[list[int]]:
    reference_tokenizer = Tokenizer.from_file(path)
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def get_contiguous_lengths(pieces, group_col: str, offset_col: str) -> dict[int, int]:
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[group_col]] and piece.length > 0
        end_offsets[piece[group_col]] += piece.length
    return end_offsets


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "MOST_REMEMBERED_BYTES", 80_000)
    encoder = TextEncoder(resolve_tokenizer_path(name))
    for seed in (0, 0, 1, 2, 1):
        texts = [*plain.EDGE_CASE_TEXTS, plain.generate_prose(seed, 2000)]
        encoded = encoder.encode(
            pa.array([b"skipped", *((t or "").encode() for t in texts)])[1:]
        )
        actual = [
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded.to_pylist()
        ]
        assert actual == encode_with_reference_tokenizer(
            resolve_tokenizer_path(name), texts
        )


def test_fills_gaps_from_shorter_tiers_before_splitting_documents():
    assert list(
        plan_steps([21, 11, 13, 4, 7, 3], contexts=(4, 8, 16), step_tokens=32)
    ) == [
        (16, ([Piece(11, 1, 0), Piece(5, 0, 16)], [Piece(13, 2, 0), Piece(3, 5, 0)])),
        (16, ([Piece(16, 0, 0)],)),
        (8, ([Piece(7, 4, 0), Piece(1, 3, 0)],)),
        (4, ([Piece(3, 3, 1)],)),
    ]


def test_windows_are_full_and_steps_are_balanced():
    rng = Random(0)
    lengths = [1 + int(rng.lognormvariate(5.5, 1.2)) for _ in range(20_000)]
    steps = list(plan_steps(lengths, (512, 1024, 2048), 2**15))
    padding = [
        size - sum(p.length for p in window) for size, step in steps for window in step
    ]
    assert min(padding) == 0 and np.count_nonzero(padding) <= 1
    assert {size for size, _ in steps} == {512, 1024, 2048}
    assert sum(size * len(step) != 2**15 for size, step in steps) <= 3
    costs = [[attention_cost(window) for window in step] for _, step in steps]
    assert sum(max(step) * len(step) for step in costs) < 1.02 * sum(map(sum, costs))


def test_packs_each_token_of_edge_case_rows_once_regardless_of_partitioning(
    corpus, path
):
    rows = [
        *plain.EDGE_CASE_ROWS,
        (99, plain.generate_prose(0, 30_000)),
        *[(5, "a hot repeated row")] * 3000,
    ]
    options = {"contexts": (16, 64), "step_tokens": 256, "pool_bytes": 20_000}
    packed_df = packing.pack(corpus(rows), path, **options)
    pieces = packed_df.collect()
    encoded_docs = [
        [*ids, 1]
        for ids in encode_with_reference_tokenizer(path, [text for _, text in rows])
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist())
    ) == Counter(
        (doc_id, len(ids), i, token)
        for (doc_id, _), ids in zip(rows, encoded_docs)
        for i, token in enumerate(ids)
    )
    lengths = get_contiguous_lengths(pieces, "sequence_id", "offset")
    for sequence in packing.sequences(packed_df).collect():
        assert (
            len(sequence.ids)
            == 4 * lengths[sequence.sequence_id]
            <= 4 * sequence.context
        )
    assert collect_row_counts(
        packing.pack(corpus(rows).repartition(5), path, **options)
    ) == collect_row_counts(packed_df)


def test_empty_corpus(corpus, path):
    assert packing.pack(corpus([]), path).isEmpty()


def test_packs_corpus_with_at_most_one_padded_sequence(
    spark, medium_data, documents, path
):
    pieces = queries.packed_pieces(spark, medium_data).collect()
    encoded_docs = encode_with_reference_tokenizer(
        path, [text for _, text in documents]
    )
    tokens_by_doc = {
        doc_id: np.array([*ids, 1], TOKEN_ID_DTYPE)
        for (doc_id, _), ids in zip(documents, encoded_docs)
    }
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(tokens_by_doc[doc_id]) for doc_id in tokens_by_doc
    }
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids)
    lengths = get_contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert (
        max(lengths) == 2048 and sum(length.bit_count() > 1 for length in lengths) <= 1
    )

    windows = {piece.sequence_id: (piece.context, []) for piece in pieces}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        windows[piece.sequence_id][1].append((piece.doc_id, piece.start, piece.length))
    assert sorted(windows.values()) == sorted(
        plain.pack_sequences(
            {doc_id: len(tokens_by_doc[doc_id]) for doc_id in tokens_by_doc}
        )
    )
