"""Entry points that run one operator over a whole table and report on every row.

Large outputs are returned as digests so runs can be compared without storing a copy of the corpus.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    bpe,
    chat,
    clustering,
    embedding_dedup,
    language,
    license_scan,
    packing,
    prefix_trie,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
)
from tablewright.llm.expressions import nested_literal
from tablewright.llm.license_texts import BASE_PHRASES, TEMPLATES
from tablewright.llm.line_dedup import LineIndex
from tablewright.llm.tokenizer import resolve_tokenizer_path
from tablewright.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main metrics, a short-or-repetitive flag, and whether it is kept."""
    docs = _read_documents(spark, data_dir)
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = quality.TOO_SHORT.rejects(F.col) | quality.REPEATED_PHRASES.rejects(
        F.col
    )
    return quality.evaluate_rules(docs, quality.plan_cascade(docs), metrics).select(
        "doc_id",
        *metrics,
        base_failed.alias("base_failed"),
        F.isnull("failed_rule").alias("kept"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication results per document.

    Long lines found in five documents are kept only in the last one.
    """
    docs = _read_documents(spark, data_dir)
    deduplicated = LineIndex.of(docs).dedup(docs)
    return deduplicated.select(
        "doc_id",
        "n_lines",
        _array_size("dropped").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so a data loader can verify them."""
    placement_cols = ("doc_tokens", "sequence_id", "offset", "context", "step_id")
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, *placement_cols, "ids")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in training sequences of up to 2,048 tokens."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return with_checksums(
        packing.pack(_read_documents(spark, data_dir), tokenizer_path)
    ).drop("ids")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of known-pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.scan(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    codec = bpe.Codec.from_file(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return bpe.encode(_read_documents(spark, data_dir), codec, round_trip=True).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, skipping any that another extends."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    docs = _read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing every duplicated 400-byte substring.

    ``has_repeat`` is true if any bytes were removed, and ``removed_share`` is the fraction removed.
    """
    n_removed = F.col("n_bytes") - F.length("kept")
    return substring_dedup.remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (n_removed > 0).alias("has_repeat"),
        (n_removed / F.greatest("n_bytes", F.lit(1))).alias("removed_share"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's edges (cosine >= 0.95), component, and whether it is the representative."""
    groups = embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's k-means cluster (k=16) and distance, the inertia, and a centroid digest.

    Inertia values that overflow 64 bits are null.
    """
    result = clustering.k_means(read_table(spark, data_dir, "embeddings"))
    inertias = clustering.inertia_by_cluster(result)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    ]

    def lookup_by_cluster(values: list) -> Column:
        return nested_literal([str(value) for value in values], "array<string>")[
            F.col("cluster")
        ]

    return result.members.select(
        "vec_id",
        "cluster",
        "distance",
        lookup_by_cluster(inertias).try_cast("long").alias("cluster_inertia"),
        F.lit(str(sum(inertias))).try_cast("long").alias("inertia"),
        lookup_by_cluster(digests).alias("centroid_sha256"),
    )


def trie_report(trie: prefix_trie.Trie) -> DataFrame:
    """Report each node's counts, savings (one token per byte) and a digest of the ids ending there."""
    return prefix_trie.with_end_digests(trie).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        F.col("saved_bytes").alias("saved_tokens"),
        "ends_sha256",
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``trie_report`` for the conversations table."""
    return trie_report(
        prefix_trie.build_trie(read_table(spark, data_dir, "conversations"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses: base phrase positions, all labels, and the best score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_indices = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_indices)
    )
    return license_scan.scan(_read_documents(spark, data_dir), TEMPLATES).select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )
