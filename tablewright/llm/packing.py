"""Pack tokenized documents into training sequences of several context sizes, without padding.

Documents are shuffled into pools, which mixes their sources. In a pool, a document longer than the
longest context is split into full windows and a remainder, and each piece is routed to the shortest
tier that fits it. Tiers are packed from longest to shortest. A window takes pieces from its own
tier, then fills its remaining capacity with whole pieces from shorter tiers, and finally with a
prefix of the shortest remaining piece. Only the last window of a pool can be underfilled.

The windows of a tier are then sorted by attention cost and grouped into steps with equal token
counts, to balance the load across the devices in a step (see Yao et al., "Hierarchical Balance
Packing", 2025).

Every row is packed as a separate document, even if its id is null or duplicated. A null or empty
text yields only the end-of-document token. Pieces of equal length are taken in a fixed order, so
results are deterministic. Texts are never truncated, other columns are ignored, and an empty input
returns no rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, count, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.llm import corpus
from tablewright.llm.tokenizer import TOKEN_ID_DTYPE, TextEncoder

PIECE_COLUMNS = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context long, step_id long"
)

# Per-document overhead, added to the text size when sizing pools.
ROW_BYTES = 64
ENCODE_BATCH_BYTES = 2**22


class Piece(NamedTuple):
    """A span of token ids from the document at index ``row`` in a pool. Sorts by length."""

    length: int
    row: int
    start: int


Window = list[Piece]


class _Tiers:
    """Pieces waiting to be packed, sorted by length within one tier per context size."""

    def __init__(self, contexts: Sequence[int]):
        self.contexts = sorted(set(contexts))
        self.waiting: dict[int, list[Piece]] = {
            context: [] for context in self.contexts
        }

    def route(self, piece: Piece) -> None:
        insort(
            self.waiting[self.contexts[bisect_left(self.contexts, piece.length)]], piece
        )

    def take(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits ``capacity``, or else split the shortest piece to fit."""
        for pieces in reversed(self.waiting.values()):
            if n_fitting := bisect_left(pieces, (capacity + 1,)):
                return pieces.pop(n_fitting - 1)
        for pieces in filter(None, self.waiting.values()):
            length, row, start = pieces.pop(0)
            self.route(Piece(length - capacity, row, start + capacity))
            return Piece(capacity, row, start)
        return None

    def fill(self, capacity: int) -> Window:
        window = []
        while capacity and (piece := self.take(capacity)):
            window.append(piece)
            capacity -= piece.length
        return window


def attention_cost(window: Window) -> int:
    """Return the cost of block-diagonal attention: the sum of squared piece lengths."""
    return sum(piece.length**2 for piece in window)


def plan_steps(
    lengths: Sequence[int], contexts: Sequence[int], step_tokens: int
) -> Iterator[tuple[int, tuple[Window, ...]]]:
    """Yield the context size and windows of each step, given a pool's document lengths."""
    tiers = _Tiers(contexts)
    max_context = max(contexts)
    for row, length in enumerate(lengths):
        for start in range(0, length, max_context):
            tiers.route(Piece(min(max_context, length - start), row, start))
    for context in reversed(tiers.contexts):
        windows = []
        while tiers.waiting[context]:
            windows.append(tiers.fill(context))
        for step in batched(
            sorted(windows, key=attention_cost), ceil(step_tokens / context)
        ):
            yield context, step


def _split_pool(rows: Iterator[tuple], most_bytes: int) -> Iterator[list[tuple]]:
    """Yield a pool's rows, in multiple chunks if duplicate rows have made the pool too large."""
    chunk, chunk_bytes = [], 0
    for _, doc_id, ids in rows:
        chunk.append((doc_id, ids))
        chunk_bytes += len(ids) + ROW_BYTES
        if chunk_bytes >= most_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    yield chunk


def _pack_pools(
    contexts: Sequence[int], step_tokens: int, most_bytes: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    rows = (
        row for batch in tasks.slice_batches(batches) for row in tasks.iter_rows(batch)
    )
    itemsize = TOKEN_ID_DTYPE.itemsize
    for pool, pool_rows in groupby(rows, itemgetter(0)):
        sequence_ids = count(pool << 32)
        step_ids = count(pool << 32)
        for documents in _split_pool(pool_rows, most_bytes):
            lengths = [len(ids) // itemsize for _, ids in documents]
            for context, windows in plan_steps(lengths, contexts, step_tokens):
                records, step_id = [], next(step_ids)
                for window, sequence_id in zip(windows, sequence_ids):
                    offset = 0
                    for length, row, start in window:
                        doc_id, ids = documents[row]
                        token_ids = ids[itemsize * start : itemsize * (start + length)]
                        placement = sequence_id, offset, context, step_id
                        records.append(
                            (doc_id, start, length, token_ids, lengths[row], *placement)
                        )
                        offset += length
                yield list(zip(*records))


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    contexts: Sequence[int] = (512, 1024, 2048),
    eos_token_id: int = 1,
    step_tokens: int = 2**16,
    pool_bytes: int = 2**24,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with schema ``PIECE_COLUMNS``.

    ``ids`` holds little-endian 32-bit token ids. ``start`` is the piece's position in its document
    and ``offset`` its position in its sequence. A pool holds about ``pool_bytes`` of text. Sequence
    and step ids are not consecutive. The result is independent of input order and partitioning.
    """
    if min(contexts) < 1:
        raise ValueError("a context must hold at least one token")
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))
    eos_bytes = eos_token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")

    def encode(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_batches(batches, ENCODE_BATCH_BYTES):
            encoded = encoder.value.encode(batch["utf8"]).to_pylist()
            yield batch["pool"], batch["doc_id"], [ids + eos_bytes for ids in encoded]

    total_bytes = (
        docs.agg(F.sum(F.octet_length(corpus.text()) + ROW_BYTES)).first()[0] or 1
    )
    pool = F.pmod(
        F.xxhash64(corpus.row_key()), F.lit(ceil(total_bytes / pool_bytes))
    ).alias("pool")
    texts = docs.select(pool, corpus.doc_id(), corpus.utf8())
    encoded = tasks.map_partitions(texts, encode, "pool long, doc_id long, ids binary")
    pools = encoded.repartitionById(
        ceil(total_bytes / pool_bytes), F.col("pool").cast("int")
    )
    return tasks.map_partitions(
        pools.sortWithinPartitions("pool", "doc_id", "ids"),
        partial(
            _pack_pools, contexts, step_tokens, TOKEN_ID_DTYPE.itemsize * pool_bytes
        ),
        PIECE_COLUMNS,
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``offsets`` where attention resets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    grouped = pieces.groupBy("step_id", "sequence_id", "context").agg(parts)
    return grouped.withColumns({"ids": ids, "offsets": F.col("parts.offset")}).drop(
        "parts"
    )
