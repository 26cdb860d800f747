"""Chunks of texts as flat NumPy arrays, for the vectorised steps that run inside tasks."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The characters that separate words.
WHITESPACE = " \t\n\v\f\r"
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def slices_by_size(sizes: np.ndarray, size: int) -> Iterator[slice]:
    """Cut a sequence into runs whose `sizes` add up to less than `size` plus that of their last entry."""
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // size
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of some runs, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers from each offset to the next."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings or binaries, and the offsets of its entries in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The inverse of `flat_bytes`."""
    return pa.Array.from_buffers(
        kind,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of an array of strings, and the offsets of its entries in them."""
    joined = str(flatten_bytes(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all the others."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX_1
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _MIX_2
    return hashes ^ (hashes >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` consecutive unsigned numbers."""
    hashes = np.full(max(len(values) - width + 1, 0), width, np.uint64)
    for shift in range(width):
        hashes *= _GOLDEN
        hashes += values[shift : shift + len(hashes)]
    return mix_hashes(hashes)


class Words:
    """The words of a chunk of texts, that is their runs of anything but `BLANKS`, numbered through the chunk.

    `first` holds the number of each text's first word, and `row` the text of each word. `spaced` holds
    the bytes of all words, each followed by one space, and `offsets` their positions in it, so that any
    run of words is one slice. `starts` and `ends` are byte positions in a word's own text.
    """

    def __init__(self, texts: pa.Array):
        data, bounds = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(starts, bounds)
        self.counts = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.counts)
        self.starts, self.ends = starts - bounds[self.row], ends - bounds[self.row]
        self.offsets = lengths_to_offsets(ends - starts + 1)
        in_word[ends] = True
        self.spaced = data[in_word]
        self.spaced[self.offsets[1:] - 1] = ord(" ")

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return unflatten_bytes(self.spaced, self.offsets).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, each followed by one space."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's position in `vocabulary`."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every chunk."""
        distinct = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.ids]

    def windows(self, width: int) -> np.ndarray:
        """The first word of every run of `width` words that lies within one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))
