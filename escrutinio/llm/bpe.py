"""Byte-level BPE: encode texts to token ids using a ranks file, and decode them back.

Within each piece produced by `pretokenizer`, the adjacent pair whose concatenated bytes have the lowest
rank is merged, leftmost first, until no pair forms a token. Each task merges only the distinct pieces
missing from its cache, vectorised across pieces.
"""

import base64
import heapq
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from escrutinio.llm.pretokenizer import Pretokenizer
from escrutinio.llm.rows import with_batched_columns
from escrutinio.llm.texts import unflatten_bytes, flatten_bytes, lengths_to_offsets

_ENCODED = "ids array<int>, offsets array<int>"
_DECODED = "decoded binary"
_NO_TOKEN = 2**31 - 1
# Vectorised merging takes one pass per merge, so pieces longer than this use a heap.
_LONG_PIECE_THRESHOLD = 64
_MAX_CACHED_PIECES = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a local .tiktoken file, where each line has a Base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Vocabulary:
    """BPE lookup tables built from ranks, which must include all 256 single-byte tokens. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.tokens = pa.array(
            map({rank: token for token, rank in ranks.items()}.get, range(self.size)),
            pa.binary(),
        )
        self.lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        merges = {
            ranks[token[:split]] * self.size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs, self._merged = np.array(
            [*sorted(merges.items()), (self.size**2, _NO_TOKEN)]
        ).T.copy()

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each piece."""
        is_long = pc.binary_length(pieces).to_numpy() > _LONG_PIECE_THRESHOLD
        long_piece_ids = pa.array(
            map(self._merge_by_heap, pieces.filter(is_long).to_pylist()),
            pa.list_(pa.int32()),
        )
        merged = pa.concat_arrays(
            [self._merge_side_by_side(pieces.filter(~is_long)), long_piece_ids]
        )
        return merged.take(np.argsort(np.argsort(is_long, kind="stable")))

    def _token_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * self.size + right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_TOKEN
        )

    def _merge_side_by_side(self, pieces: pa.Array) -> pa.ListArray:
        """Merge all pieces at once, applying each one's lowest-rank merge per pass. Parts are indexed by start byte."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        is_start = np.ones(len(data), bool)
        pair_ranks = self._token_of(ids, np.roll(ids, -1))
        pair_ranks[offsets[1:] - 1] = _NO_TOKEN
        parts = np.arange(len(data))
        sizes = np.diff(offsets)
        while len(parts):
            bounds = lengths_to_offsets(sizes)
            best = np.minimum.reduceat(
                pair_ranks[parts] << 32 | np.arange(len(parts)), bounds[:-1]
            )
            can_merge = best >> 32 != _NO_TOKEN
            pos = best[can_merge] & 0xFFFFFFFF
            ids[parts[pos]], pair_ranks[parts[pos]], is_start[parts[pos + 1]] = (
                best[can_merge] >> 32,
                _NO_TOKEN,
                False,
            )
            pos_with_prev = pos[pos > bounds[:-1][can_merge]]
            pos_with_next = pos[pos + 2 < bounds[1:][can_merge]]
            left = parts[np.append(pos_with_prev - 1, pos_with_next)]
            right = parts[np.append(pos_with_prev, pos_with_next + 2)]
            pair_ranks[left] = self._token_of(ids[left], ids[right])
            parts = parts[np.repeat(can_merge, sizes) & is_start[parts]]
            sizes = sizes[can_merge] - 1
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_start)[offsets], ids[is_start].astype(np.int32)
        )

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)]
        pair_ranks = [*self._token_of(ids[:-1], ids[1:]).tolist(), _NO_TOKEN]
        prev_part = list(range(-1, len(ids)))
        next_part = list(range(1, len(ids) + 1))
        heap = sorted((rank, part) for part, rank in enumerate(pair_ranks))
        while heap[0][0] != _NO_TOKEN:
            rank, part = heapq.heappop(heap)
            if pair_ranks[part] != rank:
                continue
            right = next_part[part]
            ids[part], ids[right], pair_ranks[part], pair_ranks[right] = (
                rank,
                _NO_TOKEN,
                _NO_TOKEN,
                _NO_TOKEN,
            )
            next_part[part], prev_part[next_part[right]] = next_part[right], part
            for left in (prev_part[part], part):
                if left >= 0 and next_part[left] < len(ids):
                    pair_ranks[left] = int(
                        self._token_of(ids[left], ids[next_part[left]])
                    )
                    heapq.heappush(heap, (pair_ranks[left], left))
        return ids[ids != _NO_TOKEN].tolist()


class _Encoder:
    """Per-task encoder. Caches all vocabulary tokens, which are never split, plus the most recently added pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pretokenizer = Pretokenizer()
        self._pieces = vocabulary.tokens
        self._ids = pa.ListArray.from_arrays(
            np.arange(vocabulary.size + 1), np.arange(vocabulary.size, dtype=np.int32)
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        pieces = self._pretokenizer.split(texts)
        dict_encoded = pieces.flatten().dictionary_encode()
        ids_by_piece = self._cached(dict_encoded.dictionary).take(dict_encoded.indices)
        ids = ids_by_piece.flatten()
        bounds = ids_by_piece.offsets.take(pieces.offsets).to_numpy()
        starts = lengths_to_offsets(self._vocabulary.lengths.take(ids.to_numpy()))
        starts = (starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))).astype(
            np.int32
        )
        return [pa.ListArray.from_arrays(bounds, values) for values in (ids, starts)]

    def _cached(self, pieces: pa.Array) -> pa.ListArray:
        indices = pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        cache_misses = pieces.filter(indices < 0)
        indices[indices < 0] = len(self._pieces) + np.arange(len(cache_misses))
        all_pieces = pa.concat_arrays([self._pieces, cache_misses])
        ids = pa.concat_arrays([self._ids, self._vocabulary.merge(cache_misses)])
        n_tokens = self._vocabulary.size
        retain_from = max(len(all_pieces) - _MAX_CACHED_PIECES, n_tokens)
        self._pieces, self._ids = (
            pa.concat_arrays([array[:n_tokens], array[retain_from:]])
            for array in (all_pieces, ids)
        )
        return ids.take(indices)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the token `ids` of each full text, without special tokens, and their starting byte `offsets`.

    `ids[i:j]` decodes to the slice `offsets[i]:offsets[j]` of the text's UTF-8 bytes. Null text is treated
    as empty and has no tokens. Rows are encoded independently, including duplicates.
    """
    return with_batched_columns(docs, _Encoder(vocabulary), _ENCODED, "text")


def _decode(ids: pa.ListArray, tokens: pa.Array) -> list[pa.Array]:
    data, offsets = flatten_bytes(tokens.take(ids.flatten()))
    return [
        unflatten_bytes(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
            pa.binary(),
        )
    ]


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, which is binary because tokens may end mid-character.

    Null arrays and null ids produce no bytes. An out-of-range id raises an error.
    """
    return with_batched_columns(
        df, partial(_decode, tokens=vocabulary.tokens), _DECODED, "ids"
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass for round-trip checks, avoiding a second Python worker and its data transfer."""
    encoder = _Encoder(vocabulary)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encoder(texts)
        return [ids, offsets, *_decode(ids, vocabulary.tokens)]

    return with_batched_columns(docs, round_trip, f"{_ENCODED}, {_DECODED}", "text")
