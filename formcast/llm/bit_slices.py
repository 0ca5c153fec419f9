"""Bit-sliced Hamming distance search over 64 fingerprints at a time.

Fingerprints are stored as bit planes: plane ``p`` holds bit ``p`` of every fingerprint, packed 64
per machine word. The 64 *lanes* of a word form a block. Comparing one fingerprint with a block
takes one XOR per plane, and carry-save adders accumulate the differences in bit-sliced counters.
A lane whose counter overflows is outside the radius, and a block is pruned once all its lanes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from formcast.llm.batches import sizes_to_offsets, concat_ranges, iter_run_spans

BITS = 64
_LANES = 64
_PLANES_PER_PRUNE = 8
_BLOCKS_PER_STEP = 1 << 15
_LOWER_LANE_MASKS = np.array(
    [2**num_lanes - 1 for num_lanes in range(_LANES + 1)], np.uint64
)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, with one row per bit and one column per block."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(bits.T.ravel(), bitorder="little").view("<u8").reshape(BITS, -1)


def find_close_pairs(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints in the same bucket within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    bucket_starts = np.repeat(bucket_offsets[:-1], np.diff(bucket_offsets))
    # Compare each fingerprint with the blocks that contain earlier members of its bucket.
    block_counts = np.where(
        indices > bucket_starts,
        (indices - 1) // _LANES - bucket_starts // _LANES + 1,
        0,
    )
    for start, end in iter_run_spans(
        sizes_to_offsets(block_counts)[:-1] // _BLOCKS_PER_STEP
    ):
        probes = np.repeat(indices[start:end], block_counts[start:end])
        blocks = concat_ranges(
            bucket_starts[start:end] // _LANES, block_counts[start:end]
        )
        lane_bounds = (
            np.stack([bucket_starts[probes], probes]) - blocks * _LANES
        ).clip(0, _LANES)
        lane_masks = (
            _LOWER_LANE_MASKS[lane_bounds[1]] & ~_LOWER_LANE_MASKS[lane_bounds[0]]
        )
        probes, blocks, lane_masks = _filter_within_radius(
            fingerprints, planes, probes, blocks, lane_masks, radius
        )
        match_rows, match_lanes = np.nonzero(unpack_bits(lane_masks))
        yield probes[match_rows], blocks[match_rows] * _LANES + match_lanes


def _filter_within_radius(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clear lanes more than ``radius`` bits from their probe and drop blocks with no lanes left."""
    counter_bits = max(1, radius.bit_length())
    # Initialize the counters so that they overflow as soon as the distance exceeds the radius.
    initial_count = 2**counter_bits - 1 - radius
    counters = [lane_masks * (initial_count >> bit & 1) for bit in range(counter_bits)]
    probe_values = fingerprints.astype(np.int64)[probes]

    def xor_plane(plane: int) -> np.ndarray:
        probe_bit_mask = (probe_values << BITS - 1 - plane) >> BITS - 1
        return planes[plane][blocks] ^ probe_bit_mask.view(np.uint64)

    for plane in range(0, BITS, 2):
        diff_a = xor_plane(plane)
        diff_b = xor_plane(plane + 1)
        half_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (half_sum & counters[0])
        counters[0] ^= half_sum
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_PRUNE == 0:
            active = np.flatnonzero(lane_masks)
            state = (probes, blocks, lane_masks, probe_values, *counters)
            probes, blocks, lane_masks, probe_values, *counters = (
                array[active] for array in state
            )
    return probes, blocks, lane_masks
