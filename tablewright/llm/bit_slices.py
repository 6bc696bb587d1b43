"""Bit-sliced Hamming distance, comparing one fingerprint against 64 others at a time.

Fingerprints are transposed into bit planes: plane ``p`` holds bit ``p`` of every fingerprint,
packed 64 per word. Each bit position in a word is a lane. Distance counters are also bit-sliced,
with one word per counter bit, so a few bitwise operations update 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 64
ALL_LANES = np.uint64(2**BITS - 1)
PLANES_BETWEEN_CHECKS = 8
COMPARISONS_AT_ONCE = 2**14


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def to_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into 64 bit planes, each with one word per block of 64."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _lane_mask_from(first: np.ndarray) -> np.ndarray:
    return np.where(
        first < BITS, ALL_LANES << first.clip(0, BITS - 1).astype(np.uint64), 0
    )


def _find_matching_lanes(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's active lanes; return matching query and lane indices."""
    num_bits = radius.bit_length() or 1
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    bias = 2**num_bits - 1 - radius
    counter = [
        np.full_like(lane_masks, ALL_LANES * (bias >> bit & 1))
        for bit in range(num_bits)
    ]
    query_indices = np.arange(len(queries))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ ALL_LANES * (queries >> p & 1)
            for p in (plane, plane + 1)
        )
        # A carry-save adder adds both planes to the lowest counter bit, producing a single carry.
        carry = (diff_a & diff_b) | (counter[0] & (diff_a ^ diff_b))
        counter[0] ^= diff_a ^ diff_b
        for bit in range(1, num_bits):
            counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            state = (
                values[active]
                for values in (query_indices, queries, blocks, lane_masks, *counter)
            )
            query_indices, queries, blocks, lane_masks, *counter = state
            if not len(query_indices):
                break
    match_indices, match_lanes = np.nonzero(_unpack_bits(lane_masks))
    return query_indices[match_indices], match_lanes


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs ``(i, j)`` within the radius, for ``starts[i] <= j < ends[i]``."""
    planes = to_planes(fingerprints)
    first_blocks = starts // BITS
    block_counts = np.where(starts < ends, (ends - 1) // BITS - first_blocks + 1, 0)
    cumulative_counts = np.cumsum(block_counts)
    for offset in range(0, block_counts.sum(), COMPARISONS_AT_ONCE):
        comparison_ids = np.arange(
            offset, min(offset + COMPARISONS_AT_ONCE, cumulative_counts[-1])
        )
        rows = np.searchsorted(cumulative_counts, comparison_ids, side="right")
        blocks = (
            first_blocks[rows]
            + comparison_ids
            - (cumulative_counts - block_counts)[rows]
        )
        lane_masks = _lane_mask_from(starts[rows] - BITS * blocks) & ~_lane_mask_from(
            ends[rows] - BITS * blocks
        )
        match_indices, match_lanes = _find_matching_lanes(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        yield rows[match_indices], BITS * blocks[match_indices] + match_lanes
