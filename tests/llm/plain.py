"""Naive single-machine reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations, groupby
from math import floor, isfinite
from random import Random

import regex
from xxhash import xxh64_intdigest

WHITE_SPACE = " \t\n\x0b\x0c\r"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "\n\nÉcole école ÉCOLE ß\x85\x1c\n",
    "😀 𝒳 日本語 \x00 é ́ İ ΣΟΦΟΣ",
    "<|endoftext|> isn't  special\r\n",
    "1234 5678 ... !!!",
    "a " * 70,
]
# Rows with duplicate, null, negative and very large IDs, including one exact duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "other"),
    (None, "none"),
    (-(2**62), "far"),
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate text from random synthetic words, with almost no repeated phrases."""
    rng = Random(seed)
    syllables = [c + v for c in "bdfklmnrst" for v in "aeiou"]
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def is_prose(text: str | None) -> bool:
    num_words, num_chars, num_symbols, num_repeated_lines, num_repeated_words = (
        compute_quality_metrics(text)
    )
    lines = [line for line in (text or "").split("\n") if words(line)]

    def count_matching(strings: list[str], pattern: str) -> int:
        return sum(bool(regex.search(pattern, string)) for string in strings)

    return (
        num_words >= 50
        and 2 * num_repeated_words <= num_words
        and 3 * num_words <= num_chars <= 10 * num_words
        and num_symbols <= 0.1 * num_words
        and count_matching(words(text), r"\p{L}") >= 0.7 * num_words
        and 2 * count_matching(words(text), r"^\p{Lu}{2}\P{Ll}*$") <= num_words
        and num_repeated_lines <= 0.4 * len(lines)
        and count_matching(lines, r"(?a)^\s*[-*•]\s") <= 0.9 * len(lines)
        and count_matching(lines, r"(?a)(\.\.\.|…)\s*$") <= 0.3 * len(lines)
    )


def top_ngrams(texts, size: int) -> list[str]:
    padded_words = [
        f" {word} " for text in texts for word in regex.findall(r"[\p{L}\p{M}]+", text)
    ]
    ngrams = (
        word[i:][:n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    counts = Counter(ngram.lower() for ngram in ngrams if ngram != " ")
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def languages(labelled, texts, size=1000, document_size=300) -> list[tuple[str, float]]:
    """Return each text's predicted language and score, training on (text, language) pairs."""
    samples = defaultdict(list)
    for text, language in labelled:
        samples[language].append(text)
    profiles = {
        language: {
            ngram: rank for rank, ngram in enumerate(top_ngrams(sample_texts, size))
        }
        for language, sample_texts in samples.items()
    }

    def predict_language(ngrams: list[str]) -> tuple[str, float]:
        distance, language = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else size
                    for rank, ngram in enumerate(ngrams)
                ),
                name,
            )
            for name, ranks in profiles.items()
        )
        return (
            (language, 1 - distance / (size * len(ngrams))) if ngrams else ("und", 0.0)
        )

    return [predict_language(top_ngrams([text], document_size)) for text in texts]


def remove_common_lines(rows, min_chars=40, min_docs=5) -> list[tuple]:
    """Remove common lines and return (id, line count, dropped count, remaining text) per row."""

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(WHITE_SPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_id_by_line = {
        line: max(ids - {None}, default=None)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_docs
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def simhash(text: str | None, size: int = 4) -> int:
    tokens = words(ascii_lower(text or ""))
    shingles = [
        " ".join(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
    ]
    hashes = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}"
        for shingle in shingles
        if shingle
    ]
    bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    ]
    return int("".join(bits) or "0", 2)


def label_connected_components(ids: list, edges) -> list:
    """Label each position with the smallest non-null ID in its connected component."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]


def simhash_groups(rows, size: int = 4, radius: int = 4) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [simhash(text, size) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return list(zip(ids, fingerprints, label_connected_components(ids, edges)))


def find_pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (
            rf"""(?ai)({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_duplicate_substrings(rows, window: int) -> list[tuple]:
    """Deduplicate substrings and return (id, byte count, removed spans, retained bytes) per row."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[i : i + window]) for i in range(len(t) - window + 1)] for t in texts
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    results = []
    for (doc_id, _), text, hashes in zip(rows, texts, window_hashes):
        removal_mask = bytearray(len(text))
        for i, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                removal_mask[i : i + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return results


def k_means(rows, clusters=16, iterations=3, dimensions=64) -> tuple[list, list[tuple]]:
    """Return the final centroids and (id, cluster, squared distance) for each valid vector."""
    vectors = [
        (vec_id, [floor(64 * value) for value in vector])
        for vec_id, vector in rows
        if vector and len(vector) == dimensions and None not in vector
        if all(map(isfinite, vector))
    ]
    candidates = (
        ("~" if vec_id is None else digest(f"1:{vec_id}"), vector)
        for vec_id, vector in vectors
    )
    centroids = [vector for _, vector in sorted(candidates)[:clusters]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(iterations):
        vectors_by_cluster = defaultdict(list)
        for _, vector in vectors:
            vectors_by_cluster[find_nearest_centroid(vector)[0]].append(vector)
        for cluster, members in vectors_by_cluster.items():
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors
    ]


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build a prefix trie of conversation turns and return one tuple per node.

    Each tuple contains the smallest member ID, the depth, the parent's smallest member ID, the
    counts of members, children, leaves and bytes saved, and a digest of the IDs of the
    conversations that end at the node.
    """
    nodes = []

    def visit(
        members: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children, terminal_ids = defaultdict(list), []
        for member in members:
            (
                children[conversations[member][depth]]
                if conversations[member][depth:]
                else terminal_ids
            ).append(member)
        child_stats = [
            visit(child_members, depth + 1, members[0], turn_text)
            for (_, turn_text), child_members in children.items()
        ]
        num_leaves = sum(count for count, _ in child_stats) or 1
        bytes_saved = sum(size for _, size in child_stats) + (len(members) - 1) * len(
            text.encode()
        )
        counts = len(members), len(children), num_leaves, bytes_saved
        nodes.append(
            (
                members[0],
                depth,
                parent,
                *counts,
                digest(",".join(map(str, terminal_ids))),
            )
        )
        return num_leaves, bytes_saved

    if conversations:
        visit(sorted(conversations), 0, None, "")
    return nodes


def tokenize_license(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def edit_distance(source: list, target: list) -> int:
    row = list(range(len(target) + 1))
    for source_token in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_token != target_token),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def substring_edit_distance(text: list, pattern: list) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def pack_sequences(lengths: dict[int, int], contexts=(512, 1024, 2048)) -> list[tuple]:
    """Pack sequences and return each window's context size and (id, start, length) chunks."""
    windows, max_context = [], max(contexts)
    pending_chunks = [
        (min(max_context, length - start), doc_id, start)
        for doc_id, length in lengths.items()
        for start in range(0, length, max_context)
    ]
    while pending_chunks:
        capacity = min(
            context for context in contexts if context >= max(pending_chunks)[0]
        )
        windows.append((capacity, []))
        while capacity and pending_chunks:
            chunk = max(
                (chunk for chunk in pending_chunks if chunk[0] <= capacity),
                default=min(pending_chunks),
            )
            pending_chunks.remove(chunk)
            length, doc_id, start = chunk
            if length > capacity:
                pending_chunks.append((length - capacity, doc_id, start + capacity))
            windows[-1][1].append((doc_id, start, min(length, capacity)))
            capacity -= min(length, capacity)
    return windows
