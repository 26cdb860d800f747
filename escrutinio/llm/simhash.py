"""Group near-duplicate documents by SimHash fingerprint (Charikar, 2002; Manku et al., 2007).

Fingerprints are deduplicated before comparison. Two fingerprints within Hamming distance r match on
at least one of any r + 1 disjoint bit sets, so they share a bucket. Oversized buckets are split
recursively on the remaining bits, without losing any pairs. Comparisons within a bucket are
bit-sliced, and each task emits only a spanning forest of the edges it finds.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.llm.bit_slices import unpack_bits, find_pairs_within_radius, pack_bits
from escrutinio.llm.buckets import map_buckets
from escrutinio.llm.rows import row_key, unused_column_name, with_batched_columns
from escrutinio.llm.texts import Words, lengths_to_offsets, concat_ranges
from escrutinio.operators.components import (
    connected_components,
    local_connected_components,
)
from escrutinio.operators.groups import join_summary

_HASH_SEED = 42
_SHINGLES_PER_STEP = 2**14


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.first[:-1], n_shingles)
    word_bytes = words.spaced.tobytes()
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(starts), _SHINGLES_PER_STEP):
        first = starts[batch_start : batch_start + _SHINGLES_PER_STEP]
        stop = np.minimum(first + shingle_words, words.first[words.row[first] + 1])
        bounds = zip(words.offsets[first].tolist(), (words.offsets[stop] - 1).tolist())
        shingles = [word_bytes[low:high] for low, high in bounds]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
            np.uint64,
            len(shingles),
        )
        rows, sizes = np.unique(words.row[first], return_counts=True)
        # Pack four 16-bit counters into each uint64; a batch is too small to overflow them.
        packed = unpack_bits(hashes).astype(np.uint16).view(np.uint64)
        bit_counts[rows] += np.add.reduceat(
            packed, lengths_to_offsets(sizes)[:-1]
        ).view(np.uint16)
    return [pack_bits(2 * bit_counts > n_shingles[:, None]).view(np.int64)]


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint` of each document's full text.

    A-Z are lowercased, and each shingle of `shingle_words` space-joined words is hashed with XXH64
    (seed 42). A bit is set if it is set in more than half of the hashes. A shorter text is a single
    shingle, and a text that is null or has no words gets fingerprint 0.
    """
    return with_batched_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
        "text",
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return child masks such that fingerprints within `radius` that match under `mask` match under at least one."""
    free_bits = [
        bit
        for bit in (*(1 << power for power in range(63)), -(2**63))
        if not mask & bit
    ]
    return [mask | sum(free_bits[part :: radius + 1]) for part in range(radius + 1)]


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Assign each distinct `fingerprint` to buckets of at most `bucket_rows`, keyed by `mask` and masked `bits`."""
    bucket_key = ["mask", "bits"]
    pending, masks, assigned = (
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        child_masks = [
            F.array(
                *(F.lit(child).cast("bigint") for child in _refine_mask(mask, radius))
            )
            for mask in masks
        ]
        child_masks = F.map_from_arrays(
            F.lit(masks).cast("array<bigint>"), F.array(*child_masks)
        )[F.col("mask")]
        entries = pending.select("fingerprint", F.explode(child_masks).alias("mask"))
        entries = entries.withColumn("bits", F.expr("fingerprint & mask"))
        oversized = staged(
            entries.groupBy(*bucket_key).count().filter(F.col("count") > bucket_rows)
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if masks:
            flagged = staged(entries.join(oversized, bucket_key, "left"))
            entries = flagged.filter("count IS NULL").drop("count")
            pending = flagged.filter("count IS NOT NULL")
        assigned.append(entries)
    return reduce(DataFrame.unionByName, assigned)


def _spanning_edges(
    entries: pa.RecordBatch, offsets: np.ndarray, radius: int
) -> list[np.ndarray]:
    fingerprints = entries["fingerprint"].to_numpy()
    root = np.arange(len(fingerprints))
    for left, right in find_pairs_within_radius(
        fingerprints.view(np.uint64), np.repeat(offsets[1:], np.diff(offsets)), radius
    ):
        root = local_connected_components(root[left], root[right], len(root))[root]
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return [fingerprints[non_roots], fingerprints[root[non_roots]]]


def with_components(
    df: DataFrame, max_distance: int = 2, bucket_rows: int = 16_384
) -> DataFrame:
    """Label rows that have a `doc_id` and a `fingerprint` with their connected component.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the component's
    minimum id and `component` its minimum fingerprint. `bucket_rows` limits how many rows a task compares
    at once and does not affect the result. `df` is read more than once, so it should be cheap to recompute.
    """
    if bucket_rows < 2**max_distance:
        raise ValueError("A bucket must have room for all values of max_distance bits")
    fingerprints = staged(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest_id"))
    )
    buckets = _assign_buckets(
        fingerprints.select("fingerprint"), max_distance, bucket_rows
    )
    edges = map_buckets(
        buckets,
        ["mask", "bits"],
        partial(_spanning_edges, radius=max_distance),
        "a bigint, b bigint",
    )
    components = (
        connected_components(edges)
        .withColumnRenamed("node", "fingerprint")
        .join(fingerprints, "fingerprint")
    )
    min_ids = components.groupBy("component").agg(
        F.min("lowest_id").alias("reached_id")
    )
    min_ids = join_summary(components.drop("lowest_id"), min_ids, ["component"])
    component_ids = fingerprints.join(min_ids, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(component, fingerprint) AS component",
        "coalesce(reached_id, lowest_id) AS component_id",
    )
    return join_summary(
        df.drop("component", "component_id"), component_ids, ["fingerprint"]
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    hashed = with_fingerprints(docs, shingle_words).select(
        row_key().alias("row_key"), "doc_id", "fingerprint"
    )
    return with_components(staged(hashed), max_distance)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` without shuffling the text.

    Null and empty texts get fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. A row with a null id can still connect other rows; its `component_id` is null only if
    every id in its group is null.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each group from `near_duplicate_groups`."""
    key = unused_column_name(docs, "row_key")
    representatives = _group_near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id <=> component_id"
    )
    representatives = (
        representatives.groupBy("component")
        .agg(F.min("row_key").alias(key))
        .select(key)
    )
    # A semi-join would be pushed below the deduplication, shuffling the text for both steps.
    return (
        docs.withColumn(key, row_key())
        .dropDuplicates([key])
        .join(representatives, key)
        .drop(key)
    )
