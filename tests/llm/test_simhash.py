"""Tests that SimHash fingerprints, near-duplicate pairs and connected components match a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from escrutinio.llm.bit_slices import find_pairs_within_radius
from escrutinio.llm.jobs import simhash_groups
from escrutinio.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_components,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    plan_of,
    prose,
    read_sample_rows,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def groups(rows: list[tuple[int, int]], radius: int = 2) -> list[tuple[int, int, int]]:
    components = {value: {value} for _, value in rows}
    for left, right in combinations(list(components), 2):
        if (left ^ right).bit_count() <= radius and components[left] is not components[
            right
        ]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    rows_with_id = [row for row in rows if row[0] is not None]
    component_ids = {
        value: min(doc_id for doc_id, other in rows_with_id if other in members)
        for value, members in components.items()
    }
    return [(doc_id, value, component_ids[value]) for doc_id, value in rows]


def make_clustered_fingerprints(n: int, seed: int) -> list[int]:
    """Generate fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_brute_force_within_each_bucket(radius):
    fingerprints = make_clustered_fingerprints(300, seed=radius) + [5, 5]
    bucket_ends = np.repeat([1, 64, 65, 200, 302], [1, 63, 1, 135, 102])
    actual_pairs = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    candidate_pairs = (
        (left, right)
        for left in range(len(fingerprints))
        for right in range(left + 1, bucket_ends[left])
    )
    assert sorted(actual_pairs) == [
        (a, b)
        for a, b in candidate_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_components(spark):
    rows = list(enumerate(make_clustered_fingerprints(600, seed=1)))
    fingerprints_df = create_dataframe(
        spark,
        [(doc_id, to_signed_int64(value)) for doc_id, value in rows],
        "doc_id bigint, fingerprint bigint",
    )
    components_df = with_components(fingerprints_df, bucket_rows=8).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        components_df, [(doc_id, group_id) for doc_id, _, group_id in groups(rows)]
    )


def test_matches_reference_on_sample_documents(spark, sample):
    rows = [
        (doc_id, fingerprint(text))
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        simhash_groups(spark, str(sample)),
        [
            (doc_id, f"{value:016x}", group_id)
            for doc_id, value, group_id in groups(rows)
        ],
    )


def test_matches_reference_on_edge_case_long_and_duplicate_rows(spark):
    long_text = prose(200_000, seed=3)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text.upper() + " more",
                "a a a " * 30_000,
            ]
        ),
        (4, "x"),
        (None, "Two  words"),
    ]
    expected = groups([(doc_id, fingerprint(text)) for doc_id, text in rows])
    assert_rows_equal(
        near_duplicate_groups(create_dataframe(spark, rows)),
        [
            (doc_id, to_signed_int64(value), group_id)
            for doc_id, value, group_id in expected
        ],
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = prose(5_000, seed=1)
    other_text = prose(80, seed=2)
    null_id_text = prose(80, seed=3)
    rows = [
        (9, text),
        (3, text + " end"),
        (None, text),
        (7, None),
        (6, ""),
        *[(5, other_text), (None, null_id_text)] * 2,
    ]
    assert_rows_equal(
        drop_near_duplicates(create_dataframe(spark, rows)),
        [(3, text + " end"), (5, other_text), (6, ""), (None, null_id_text)],
    )


def test_texts_are_shuffled_once(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    create_dataframe(session, [(1, "a"), (2, "b")]).write.parquet(output)
    plan = plan_of(drop_near_duplicates(session.read.parquet(output)))
    text_side_plan = plan[: plan.index("FileScan")]
    assert text_side_plan.count("Exchange") == 1
