"""Find pairs of 64-bit fingerprints within a Hamming radius, using bit slicing to compare 64 at a time.

Each block of 64 fingerprints is stored as bit planes: word p holds bit p of every fingerprint, one per
lane. The distance counters are also bit-sliced, with one word per counter bit, so a single bitwise
operation updates all 64 lanes. A block is pruned once all its lanes exceed the radius.
"""

from collections.abc import Iterator

import numpy as np

from escrutinio.llm.texts import concat_ranges, slices_by_size

_LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_COMPARISONS_PER_STEP = 2**15
_PLANES_BETWEEN_PRUNING = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each unsigned word into a row of 64 bits, least significant first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into unsigned 64-bit words. Inverse of `unpack_bits`."""
    return np.packbits(bits.reshape(-1), bitorder="little").view("<u8")


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: lane i of `planes[p, b]` is bit p of fingerprint `64 * b + i`."""
    blocks = unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    ).reshape(-1, _LANES, 64)
    return pack_bits(blocks.transpose(2, 0, 1)).reshape(64, -1)


def _lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's selected lanes. Return the indices and lane masks of probes with matches."""
    # Initialise the counters so that they overflow exactly when the distance exceeds the radius.
    n_bits = max(radius.bit_length(), 1)
    initial_count = 2**n_bits - 1 - radius
    counters = np.stack(
        [
            np.full(len(probes), _ALL_LANES * np.uint64(initial_count >> bit & 1))
            for bit in range(n_bits)
        ]
    )
    probe_indices = np.arange(len(probes))

    def get_mismatch_mask(plane: int) -> np.ndarray:
        return (
            planes[plane, blocks]
            ^ (probes >> np.uint64(plane) & np.uint64(1)) * _ALL_LANES
        )

    for plane in range(0, 64, 2):
        # A carry-save adder consumes two planes at a time and propagates a single carry.
        first = get_mismatch_mask(plane)
        second = get_mismatch_mask(plane + 1)
        partial_sum = first ^ second
        carry = first & second | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for counter_bit in counters[1:]:
            counter_bit[:], carry = counter_bit ^ carry, counter_bit & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_PRUNING == 0:
            active = np.flatnonzero(lane_masks)
            probe_indices, probes, blocks, lane_masks = (
                probe_indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counters = counters[:, active]
            if not len(active):
                break
    return probe_indices, lane_masks


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs i < j < `stops[i]` with Hamming distance at most `radius`, in bounded batches."""
    planes = to_bit_planes(fingerprints)
    probe_indices = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_blocks = (probe_indices + 1) // _LANES
    n_blocks = (stops[probe_indices] - 1) // _LANES - first_blocks + 1
    for batch in slices_by_size(n_blocks, _COMPARISONS_PER_STEP):
        left = np.repeat(probe_indices[batch], n_blocks[batch])
        blocks = concat_ranges(first_blocks[batch], n_blocks[batch])
        skip_low = np.maximum(left + 1 - blocks * _LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * _LANES - stops[left], 0).astype(np.uint64)
        candidate_masks = _ALL_LANES << skip_low & _ALL_LANES >> skip_high
        match_indices, match_masks = _lanes_within_radius(
            planes, fingerprints[left], blocks, candidate_masks, radius
        )
        hit, lane = np.nonzero(unpack_bits(match_masks))
        yield left[match_indices[hit]], blocks[match_indices[hit]] * _LANES + lane
