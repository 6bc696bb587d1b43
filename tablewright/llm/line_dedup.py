"""Deduplicate lines shared by many documents, with incremental document inserts and deletes.

A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. A key that
meets the minimum length and document count is common, and its lines are kept only in the document
with the highest id. Keys are compared by a 128-bit hash.

The index stores the documents that reference each key, exact reference counts, and cuckoo filters
of the common keys. The counts determine when a key is added to or removed from its filter, so an
absent key is never removed. The filters in turn let nearly all lines skip the count lookup.

A null or empty text is one empty line. Rows with the same id count as one document, as do those
with a null id, which sorts lowest. Each input row produces one output row. Texts are never
truncated, other columns are ignored, and an empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tablewright import tasks
from tablewright.llm import corpus
from tablewright.llm.cuckoo import CuckooFilter, FilterFullError
from tablewright.llm.expressions import bind
from tablewright.operators.joins import (
    semi_join,
    lookup,
    find_new_rows,
    find_matching_stored_rows,
)
from tablewright.session import shuffle_partitions
from tablewright.sources.database import Database, Snapshot, Table, Transaction
from tablewright.sources.scratch import materialize, materialize_with_metrics

# One half of a key's hash selects its shard, and the other half goes into that shard's filter.
KEY = ("key_high", "key_low")
_KEY_SCHEMA = "key_high long, key_low long"

REFERENCES = Table(
    "line_references",
    f"{_KEY_SCHEMA}, doc_id long",
    key=(*KEY, "doc_id"),
    match_on=("doc_id",),
)
COUNTS = Table("line_counts", f"{_KEY_SCHEMA}, n_docs long, owner long", key=KEY)
FILTERS = Table("line_filters", "shard long, slots binary", key=("shard",))

LARGEST_BROADCAST_BYTES = 64 * 1024**2


def _probe_filters(filters: list[CuckooFilter], keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be present in their shard's filter."""
    shards = keys[:, 0] % len(filters)
    order = np.argsort(shards, kind="stable")
    unique_shards, starts = np.unique(shards[order], return_index=True)
    groups = zip(unique_shards, np.split(order, starts[1:]))
    return np.concatenate(
        [idx[filters[shard].contains(keys[idx, 1])] for shard, idx in groups]
    )


def _hash_lines(
    min_chars: int, filters: Broadcast | None, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        hashed_lines = [
            (row, line_no, xxh3_128_digest(key))
            for row, text in enumerate(batch["utf8"].to_pylist())
            for line_no, key in enumerate(map(bytes.strip, text.lower().split(b"\n")))
            if len(key.decode(errors="replace")) >= min_chars
        ]
        if hashed_lines:
            rows, line_numbers, digests = zip(*hashed_lines)
            keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            selected = _probe_filters(filters.value, keys) if filters else slice(None)
            row_keys = batch["row_key"].take(np.array(rows)[selected])
            yield row_keys, np.array(line_numbers)[selected], *keys[selected].T


def _filter_row(shard: pa.Scalar, slots: bytes | None) -> pa.Table:
    return pa.table({"shard": [shard.as_py()], "slots": pa.array([slots], pa.binary())})


def _build_shard_filter(shard: tuple, keys: pa.Table) -> pa.Table:
    return _filter_row(*shard, CuckooFilter.of(keys["key_low"].to_numpy()).to_bytes())


def _update_shard_filter(shard: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply key inserts and deletes to one shard's filter. Return null slots on overflow."""
    if not len(stored):
        return _build_shard_filter(shard, changes)
    hashes = changes["key_low"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    cuckoo = CuckooFilter(stored["slots"][0].as_py())
    cuckoo.remove(hashes[~is_insert])
    try:
        cuckoo.add(hashes[is_insert])
    except FilterFullError:
        return _filter_row(*shard, None)
    return _filter_row(*shard, cuckoo.to_bytes())


def _probe_shard_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    keys = keys.select(KEY)
    if not len(stored) or not len(keys):
        return keys.slice(0, 0)
    cuckoo = CuckooFilter(stored["slots"][0].as_py())
    return keys.filter(cuckoo.contains(keys["key_low"].to_numpy()))


def _count_references(references: DataFrame) -> DataFrame:
    aggregates = F.count("*").alias("n_docs"), F.max("doc_id").alias("owner")
    return references.groupBy(*KEY).agg(*aggregates)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        bind(F.split(text, "\n"), join_remaining)
    )


def restore_text(kept_text: Column, dropped: Column, n_lines: Column) -> Column:
    """Rebuild the original text by reinserting the lines ``dropped`` by ``LineIndex.dedup``."""
    kept_indices = F.array_except(
        F.sequence(F.lit(0), n_lines.cast("int") - 1), dropped["line_no"]
    )
    kept_lines = F.zip_with(
        kept_indices,
        F.slice(F.split(kept_text, "\n"), 1, F.size(kept_indices)),
        lambda i, line: F.struct(i.alias("line_no"), line.alias("line")),
    )
    return F.array_join(F.sort_array(F.concat(kept_lines, dropped))["line"], "\n")


class LineIndex:
    """A database-backed index of the lines in a corpus. Each update is atomic."""

    def __init__(self, database: Database):
        metadata = database.snapshot().marks
        self.database = database
        self.min_chars = metadata["line_min_chars"]
        self.min_docs = metadata["line_min_docs"]
        self.shards = metadata["line_shards"]

    @classmethod
    def create(
        cls,
        database: Database,
        min_chars: int = 40,
        min_docs: int = 5,
        shards: int | None = None,
    ) -> LineIndex:
        """Create an empty index of keys with at least ``min_chars`` code points.

        A key is common once it occurs in ``min_docs`` documents. ``shards`` defaults to the
        session's number of shuffle partitions.
        """
        with database.transaction() as transaction:
            if transaction.exists(COUNTS):
                raise FileExistsError(f"{database.root} already holds a line index")
            transaction.create(REFERENCES, COUNTS, FILTERS)
            transaction.marks |= {
                "line_min_chars": min_chars,
                "line_min_docs": min_docs,
                "line_shards": shards or shuffle_partitions(database.spark),
            }
        return cls(database)

    @classmethod
    def of(cls, docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> LineIndex:
        """Build a temporary index of the documents that lasts until the application ends."""
        index = cls.create(
            Database.temporary(docs.sparkSession, "lines"), min_chars, min_docs
        )
        index.insert(docs)
        return index

    def insert(self, docs: DataFrame) -> None:
        """Add the documents' lines to the index. Inserts are idempotent."""
        with self.database.transaction() as transaction:
            incoming = self._lines(docs).select(*KEY, "row_key.doc_id").distinct()
            existing = transaction.read(REFERENCES)
            added = materialize(find_new_rows(incoming, existing, REFERENCES.key))
            transaction.append(REFERENCES, added)
            old_counts = find_matching_stored_rows(transaction.read(COUNTS), added, KEY)
            self._recount(
                transaction,
                old_counts,
                _count_references(added).unionByName(old_counts),
            )

    def delete(self, docs: DataFrame) -> None:
        """Remove documents from the index by ``doc_id``, updating the counts and filters."""
        with self.database.transaction() as transaction:
            ids = materialize(docs.select(corpus.doc_id()).distinct())
            deleted = materialize(
                semi_join(transaction.read(REFERENCES), ids, ["doc_id"])
            )
            transaction.delete(REFERENCES, ids)
            remaining = find_matching_stored_rows(
                transaction.read(REFERENCES), deleted, KEY
            )
            old_counts = find_matching_stored_rows(
                transaction.read(COUNTS), deleted, KEY
            )
            self._recount(transaction, old_counts, _count_references(remaining))

    def dedup(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_lines``, ``kept_text`` and numbered ``dropped`` lines."""
        texts = docs.select(corpus.doc_id(), corpus.text().alias("text"))
        text = F.col("document.text")
        line_numbers = F.col("line_numbers")
        dropped = bind(
            F.split(text, "\n"),
            lambda lines: F.transform(
                line_numbers,
                lambda i: F.struct(i.alias("line_no"), lines[i].alias("line")),
            ),
        )
        return corpus.join_findings(texts, self._surplus(docs)).select(
            "document.doc_id",
            F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
            _remove_lines(text, line_numbers).alias("kept_text"),
            F.when(line_numbers.isNull(), F.array())
            .otherwise(dropped)
            .alias("dropped"),
        )

    def strip(self, docs: DataFrame) -> DataFrame:
        """Deduplicate common lines in the texts, preserving all rows and columns.

        An integer ``n_chars`` column is recomputed if present.
        """
        kept_text = _remove_lines(F.col("document.text"), F.col("line_numbers"))
        updated_doc = F.col("document").withField("text", kept_text).alias("document")
        deduplicated = corpus.join_findings(docs, self._surplus(docs)).select(
            updated_doc
        )
        return corpus.update_char_count(deduplicated.select("document.*"))

    def _lines(self, docs: DataFrame, filters: Broadcast | None = None) -> DataFrame:
        """Return the keys of the lines that meet ``min_chars`` and pass ``filters``, if given."""
        return tasks.map_partitions(
            docs.select(corpus.row_key(), corpus.utf8()),
            partial(_hash_lines, self.min_chars, filters),
            f"{corpus.ROW_KEY}, line_no int, {_KEY_SCHEMA}",
        )

    def _shard(self) -> Column:
        return F.pmod("key_high", F.lit(self.shards)).alias("shard")

    def _suspects(self, docs: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Return the candidate lines that pass the cuckoo filters.

        The filters are broadcast if small enough; otherwise the keys are shuffled by shard.
        """
        stored = snapshot.read(FILTERS)
        if (
            stored.agg(F.sum(F.length("slots"))).first()[0] or 0
        ) <= LARGEST_BROADCAST_BYTES:
            filters = [CuckooFilter.of(np.empty(0, np.int64))] * self.shards
            for shard, slots in stored.collect():
                filters[shard] = CuckooFilter(slots)
            return self._lines(docs, snapshot.spark.sparkContext.broadcast(filters))
        lines = materialize(self._lines(docs))
        keys = lines.select(*KEY, self._shard()).distinct().groupBy("shard")
        candidate_keys = keys.cogroup(stored.groupBy("shard")).applyInArrow(
            _probe_shard_filter, _KEY_SCHEMA
        )
        return semi_join(lines, candidate_keys, KEY)

    def _surplus(self, docs: DataFrame) -> DataFrame:
        """Return the ``line_numbers`` to drop per affected row, verified against exact counts."""
        snapshot = self.database.snapshot()
        common = snapshot.read(COUNTS).filter(F.col("n_docs") >= self.min_docs)
        confirmed = lookup(self._suspects(docs, snapshot), common, KEY)
        duplicates = confirmed.filter("NOT row_key.doc_id <=> owner").groupBy("row_key")
        line_numbers = F.sort_array(F.collect_set("line_no")).alias("line_numbers")
        return materialize(duplicates.agg(line_numbers))

    def _recount(
        self, transaction: Transaction, old: DataFrame, parts: DataFrame
    ) -> None:
        """Replace the ``old`` counts with the per-key sums of the partial counts in ``parts``."""
        before = old.select(*KEY, F.col("n_docs").alias("before"))
        totals = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("before", "n_docs")
        )
        combined = parts.unionByName(before, allowMissingColumns=True)
        counts, metrics = materialize_with_metrics(
            combined.groupBy(*KEY).agg(*totals, F.max("owner").alias("owner")),
            unused=F.count_if(F.col("n_docs") == 0),
        )
        transaction.upsert(COUNTS, counts.filter("n_docs > 0").drop("before"))
        if metrics["unused"]:
            transaction.delete(COUNTS, counts.filter("n_docs = 0").select(*KEY))
        was_common, is_common = (
            F.col(name) >= self.min_docs for name in ("before", "n_docs")
        )
        crossed_threshold = counts.filter(was_common != is_common)
        changes = crossed_threshold.select(
            self._shard(), "key_low", is_common.alias("enters")
        )
        self._update_filters(transaction, changes)

    def _update_filters(self, transaction: Transaction, changes: DataFrame) -> None:
        """Update the affected filters, rebuilding any that overflow from the counts table."""
        tasks.distribute_library(transaction.spark)
        stored = find_matching_stored_rows(
            transaction.read(FILTERS), changes, ["shard"]
        ).groupBy("shard")
        overflowed = F.col("slots").isNull()
        filters, metrics = materialize_with_metrics(
            changes.groupBy("shard")
            .cogroup(stored)
            .applyInArrow(_update_shard_filter, FILTERS.schema),
            overflowed=F.count_if(overflowed),
        )
        if metrics["overflowed"]:
            common = transaction.read(COUNTS).filter(F.col("n_docs") >= self.min_docs)
            keys = common.select(self._shard(), "key_low")
            overflowed_shards = semi_join(
                keys, filters.filter(overflowed), ["shard"]
            ).groupBy("shard")
            rebuilt = overflowed_shards.applyInArrow(
                _build_shard_filter, FILTERS.schema
            )
            filters = filters.filter(~overflowed).unionByName(rebuilt)
        transaction.upsert(FILTERS, filters)
