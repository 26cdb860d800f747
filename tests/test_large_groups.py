"""Tests for operators that split large groups, using small size limits to force splitting."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from escrutinio.cluster import materialize
from escrutinio.operators.agreement import agreement_counts, ballot_masks
from escrutinio.operators.assembly import CAST_OPTIONS
from escrutinio.operators.components import connected_components
from escrutinio.operators.groups import join_tiles, lower_median, with_rank
from escrutinio.operators.neighbours import nearest_in_other_groups
from escrutinio.operators.spelling import (
    match_closest_spelling,
    find_candidate_pairs,
    match_within_one_edit,
)
from tests.brute_force import (
    count_pair_agreements,
    find_connected_components,
    edit_distance,
    group_by_key,
)
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.estimates import neighbour_recall


def test_connected_components_handles_long_chains_and_hub_across_tasks(spark):
    rng = random.Random(1)
    nodes = [f"ñ{n}" if n % 2 else f"z{n}" for n in rng.sample(range(900), 900)]
    chain_edges = [(nodes[n], nodes[n + 1]) for n in range(599) if n != 400]
    hub_edges = [(nodes[600], node) for node in nodes[600:]]
    edges = rng.sample(
        chain_edges + hub_edges + hub_edges, len(chain_edges) + 2 * len(hub_edges)
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_slab=5
    )
    assert_rows_equal(components_df, find_connected_components(edges).items())


@pytest.mark.parametrize("tile_size", [4, 256])
def test_agreement_counts_are_exact_for_regular_and_occasional_members_of_large_committees(
    spark, tile_size
):
    rng = random.Random(2)
    names = [f"m{n}" for n in range(30)]
    roll_calls = {
        ("plenary", n): names[:8] + rng.sample(names[8:], 1) for n in range(150)
    }
    for committee in range(25):
        members = rng.sample(names, 4)
        roll_calls |= {(f"c{committee}", n): members for n in range(rng.randint(4, 11))}
    roll_calls |= {("opening", n): names for n in range(2)}
    votes = {
        call: [(name, rng.choice(CAST_OPTIONS)) for name in voters]
        for call, voters in roll_calls.items()
    }
    rows = [
        (committee, str(n), *ballot)
        for (committee, n), ballots in votes.items()
        for ballot in ballots
    ]
    masks_df = ballot_masks(
        spark.createDataFrame(
            rows, ["comision_id", "votacion_id", "convencional", "opcion"]
        )
    )
    assert_rows_equal(
        agreement_counts(masks_df, 10, tile_size), count_pair_agreements(votes.values())
    )


def words(seed, count, max_length):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abc", k=rng.randint(0, max_length))) for _ in range(count)
    ]


def test_finds_all_pairs_within_one_edit(spark):
    names, known = words(1, 150, 5), words(2, 150, 5)
    matched_df = match_within_one_edit(
        spark.createDataFrame(zip(names), ["name"]),
        spark.createDataFrame(zip(known), ["known"]),
    )
    assert_rows_equal(
        matched_df,
        {
            (a, b, edit_distance(a, b))
            for a in names
            for b in known
            if a and b and edit_distance(a, b) <= 1
        },
    )


def test_finds_closest_spelling_across_tiles(spark):
    names = [
        ("large" if n % 9 else "small", word)
        for n, word in enumerate(words(3, 200, 14))
    ] + [("other", "a")]
    known = [
        ("large" if n % 40 else "small", word, str(n))
        for n, word in enumerate(words(4, 200, 14))
    ]
    matches = group_by_key(
        ((block, a), (edit_distance(a, b), code))
        for block, a in names
        for other_block, b, code in known
        if block == other_block
        and a
        and b
        and 3 * edit_distance(a, b) <= max(len(a), len(b))
    )
    input_dfs = spark.createDataFrame(names, ["block", "name"]), spark.createDataFrame(
        known, ["block", "known", "code"]
    )
    matched_df = match_closest_spelling(*input_dfs, ["block"], tile_size=7).select(
        "block", "name", "distance", "code"
    )
    assert_rows_equal(
        matched_df, [(*key, *min(candidates)) for key, candidates in matches.items()]
    )


@pytest.mark.parametrize("tile_size", [2, 20])
def test_rare_substring_filter_matches_brute_force_search(spark, tile_size):
    rng = random.Random(5)

    def add_typos(text, n_edits):
        for _ in range(n_edits):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *"abcdeñ"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    stems = [
        "escuela" + "".join(rng.choices("abcdeñ", k=rng.randint(3, 18)))
        for _ in range(25)
    ]
    known = [
        ("unit", add_typos(rng.choice(stems), rng.randint(0, 3)), str(n))
        for n in range(100)
    ]
    names = {add_typos(rng.choice(known)[1], rng.randint(0, 6)) for _ in range(150)}
    pairs = ((a, b, edit_distance(a, b), code) for a in names for _, b, code in known)
    matches = group_by_key(
        (a, (distance, code))
        for a, b, distance, code in pairs
        if 3 * distance <= max(len(a), len(b))
    )
    matched_df = match_closest_spelling(
        spark.createDataFrame([("unit", name) for name in names], ["block", "name"]),
        spark.createDataFrame(known, ["block", "known", "code"]),
        ["block"],
        tile_size,
    )
    assert_rows_equal(
        matched_df.select("name", "distance", "code"),
        [(name, *min(candidates)) for name, candidates in matches.items()],
    )


def test_candidate_generation_prunes_most_pairs_in_large_block(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(8, 40)))
        for _ in range(12_000)
    ]
    names_df = spark.createDataFrame(
        [(1, text, None) for text in texts[:6_000]], "block int, name string, bound int"
    )
    known_df = spark.createDataFrame(
        [(1, text) for text in texts[6_000:]], "block int, known string"
    )
    assert (
        find_candidate_pairs(names_df, known_df, ["block"], 200).count()
        < 0.02 * 6_000**2
    )


def test_small_tiles_are_spread_across_all_shuffle_partitions(spark):
    tiles_df = spark.range(200).toDF("tile")
    partition_ids_df = (
        join_tiles(tiles_df, tiles_df, ["tile"])
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def compute_recall(spark, matrix, groups, **limits):
    ids = [f"p{n}" for n in range(len(matrix))]
    points_df = spark.createDataFrame(
        zip(ids, groups, matrix.tolist()),
        "id string, group string, point array<double>",
    )
    neighbours = to_sorted_rows(
        nearest_in_other_groups(materialize(points_df), 5, **limits)
    )
    return neighbour_recall(
        neighbours, pd.DataFrame(matrix, ids), pd.Series(groups, ids)
    )


def test_neighbour_search_handles_group_skew_and_duplicate_points(spark):
    rng = np.random.default_rng(1)
    dominant = rng.dirichlet([30, 9, 9, 5, 5, 2, 2], 4_000)
    others = rng.dirichlet([3, 3, 2, 2, 1, 1, 1], 6_000)
    groups = (
        ["dominant"] * 4_000
        + [f"g{n % 500}" for n in range(6_000)]
        + ["copies"] * 2_000
    )
    assert (
        compute_recall(
            spark,
            np.vstack([dominant, others, np.repeat(others[:2], 1_000, axis=0)]),
            groups,
        )
        >= 0.95
    )


@pytest.mark.parametrize("outsiders", [0, 2, 7])
def test_neighbour_search_handles_few_points_in_other_groups(spark, outsiders):
    matrix = np.random.default_rng(2).dirichlet([1, 1, 1], 300)
    groups = ["same"] * (300 - outsiders) + ["other"] * outsiders
    assert compute_recall(spark, matrix, groups, reach=8, points_per_slab=10) >= 0.7


def test_bucketed_ranking_matches_full_sort(spark):
    rng = random.Random(3)
    rows = [
        ("hot" if n % 3 else f"g{n % 7}", value)
        for n, value in enumerate(rng.sample(range(-999, 999), 500))
    ]
    ranked_df = with_rank(
        spark.createDataFrame(rows, ["key", "value"]),
        ["key"],
        F.floor(F.col("value") / 50),
        ["value"],
    )
    groups = group_by_key(rows).items()
    expected = [
        (key, value, n, len(values))
        for key, values in groups
        for n, value in enumerate(sorted(values), 1)
    ]
    assert_rows_equal(ranked_df, expected)


@pytest.mark.parametrize(
    "values",
    [
        [],
        [5],
        [1, 2],
        [7] * 9 + [-(10**15)],
        random.Random(4).choices(range(-500, 500), k=101),
    ],
)
def test_lower_median_is_exact(spark, values):
    expected = sorted(values)[(len(values) - 1) // 2] if values else None
    assert (
        lower_median(
            spark.createDataFrame(list(zip(values)), "value bigint"), "value", bins=4
        )
        == expected
    )
