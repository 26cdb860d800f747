"""A cuckoo filter (Fan et al., 2014) vectorised over arrays of 64-bit hashes.

Each entry is stored as a 16-bit tag in one of two four-slot buckets. There are no false negatives, and
the false positive rate is about 1 in 10,000. Unlike a Bloom filter, it supports deletion.
"""

import numpy as np

from escrutinio.llm.texts import mix_hashes

_SLOTS_PER_BUCKET = 4
_EMPTY = 0
_MAX_EVICTIONS = 500


class CuckooFilter:
    """A cuckoo filter, deserialised from the output of `to_bytes`."""

    def __init__(self, data: bytes):
        self._table = np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter containing `hashes`, with capacity for at least 50% more entries."""
        n_buckets = 1 << (len(hashes) * 5 // (3 * _SLOTS_PER_BUCKET)).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible."""
        return self._find(hashes) >= 0

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert entries. Return False if the filter is full, in which case it has lost entries and must be rebuilt."""
        tags, buckets = self._place(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(tags):
                return True
            # Insert one entry per bucket, evicting if it is full. Unplaced and evicted entries try their alternate bucket.
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self._table[targets] == _EMPTY
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(targets)),
            )
            self._table[targets, slots], tags[indices] = (
                tags[indices],
                self._table[targets, slots],
            )
            tags, buckets = tags[tags != _EMPTY], buckets[tags != _EMPTY]
            buckets = self._other(tags, buckets)
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Remove entries, which must have been inserted previously."""
        while len(hashes):
            slots, indices = np.unique(self._find(hashes), return_index=True)
            if slots[0] < 0:
                raise KeyError(
                    "The filter does not hold an entry that is to be deleted"
                )
            self._table.flat[slots] = _EMPTY
            hashes = np.delete(hashes, indices)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((hashes >> 40) % 0xFFFF + 1).astype(np.uint16), hashes & (
            len(self._table) - 1
        )

    def _other(self, tags: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ mix_hashes(tags.astype(np.uint64)).view(np.int64) & (
            len(self._table) - 1
        )

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each entry's slot index in the flattened table, or -1 if it is not found."""
        tags, primary_buckets = self._place(hashes)
        slot_indices = np.full(len(hashes), -1)
        for buckets in (primary_buckets, self._other(tags, primary_buckets)):
            entry, slot = np.nonzero(self._table[buckets] == tags[:, None])
            slot_indices[entry] = buckets[entry] * _SLOTS_PER_BUCKET + slot
        return slot_indices
