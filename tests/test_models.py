"""Tests that the models recover the ground truth of synthetic elections and are deterministic for a given seed."""

import numpy as np
import pytest
from pytest import approx

from escrutinio.operators.ideal_points import estimate_ideal_points
from escrutinio.plans.inputs import read_votes
from escrutinio.plans.models.anomalies import table_anomaly_model
from escrutinio.plans.models.places import place_clusters
from escrutinio.plans.models.runoff import (
    night_projection,
    runoff_share_model,
    fit_transfer_rates,
    vote_transfers,
)
from escrutinio.plans.models.sampling import quick_count
from tests.brute_force import group_by_key
from tests.builders import TablesBuilder
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.estimates import compute_misclassification_ratio

SOURCES = ("Ana", "Eva", "Luis")
TARGETS = ("Ana", "Luis")
RATES = np.array([[1.0, 0.0], [0.3, 0.7], [0.1, 0.9]])


def build_synthetic_election(tables, late_factor=1, order=1):
    """Add 200 polling places of 4 tables each; places with more support for Ana report runoff results earlier."""
    rng, rows = np.random.default_rng(1), []
    for place in range(200):
        vote_shares = rng.dirichlet([4, 3, 4])
        for table in range(4):
            first_round = rng.multinomial(300, vote_shares)
            runoff = sum(
                rng.multinomial(votes, rates)
                for votes, rates in zip(first_round, RATES)
            )
            runoff[0] *= late_factor if vote_shares[0] < 0.25 else 1
            rows.append(
                (
                    f"{place}-{table}",
                    str(place),
                    600 * (1 - vote_shares[0]),
                    first_round,
                    runoff,
                )
            )
    for code, place, minute, first_round, runoff in rows[::order]:
        tables.votes(code, dict(zip(SOURCES, first_round)), locales_c=place)
        tables.votes(
            code, dict(zip(TARGETS, runoff)), locales_c=place, ronda="sv", minute=minute
        )
        for ronda in ("pv", "sv"):
            tables.turnout(code, 400, 300, locales_c=place, ronda=ronda)
    return tables


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    return build_synthetic_election(
        TablesBuilder(tmp_path_factory.mktemp("planted"))
    ).save()


def test_recovers_true_transfer_rates(spark, planted):
    assert [row[2] for row in to_sorted_rows(vote_transfers(spark, planted))] == approx(
        RATES.ravel(), abs=0.015
    )


def test_saved_coefficients_reproduce_predictions(spark, planted, output):
    predictions = dict(
        to_sorted_rows(
            runoff_share_model(spark, planted, output), "locales_c", "predicted"
        )
    )
    weights = dict(
        to_sorted_rows(
            spark.read.parquet(f"{output}/coefficients"), "opcion", "coefficient"
        )
    )
    votes = to_sorted_rows(
        read_votes(spark, planted).filter("ronda = 'pv' AND locales_c = '0'"),
        "opcion",
        "votos",
    )
    assert predictions["0"] == approx(
        weights[None] + sum(weights[name] * count / 1_200 for name, count in votes)
    )


def test_projection_corrects_early_reporting_bias_without_leaking_late_results(
    spark, planted, tables
):
    baseline, _ = night_projection(spark, planted).collect()
    assert (
        baseline.n_early == 100 and baseline.early_share - baseline.final_share > 0.05
    )
    assert baseline.projected_share == approx(baseline.final_share, abs=0.004)
    perturbed, _ = night_projection(
        spark, build_synthetic_election(tables, late_factor=3).save()
    ).collect()
    assert perturbed.final_share > baseline.final_share + 0.02
    assert perturbed.projected_share == approx(baseline.projected_share, abs=1e-12)


def test_seeded_sampling_and_clustering_are_independent_of_row_order(
    spark, planted, tables, tmp_path
):
    def draw_sample(data_dir, seed, run_name):
        quick_count(spark, data_dir, str(tmp_path / run_name), seed)
        return to_sorted_rows(
            spark.read.parquet(str(tmp_path / run_name / "sample")),
            "ronda",
            "mesas_c",
            "weight",
        )

    reversed_dir = build_synthetic_election(tables, order=-1).save()
    sample = draw_sample(planted, 1, "first")
    assert len(sample) == 160 and {weight for *_, weight in sample} == {10.0}
    assert (
        draw_sample(reversed_dir, 1, "reversed")
        == sample
        != draw_sample(planted, 2, "reseeded")
    )
    assert_rows_equal(
        place_clusters(spark, reversed_dir), place_clusters(spark, planted)
    )


@pytest.mark.parametrize("n_profiles", [1, 4, 6])
def test_rare_profiles_form_separate_clusters(spark, tables, output, n_profiles):
    for place in range(60):
        tables.votes(
            str(place),
            {"Ana": 10**6, "Luis": 10**place if place < n_profiles else 1},
            locales_c=str(place),
        )
    clusters = to_sorted_rows(
        place_clusters(spark, tables.save(), output), "cluster", "distance"
    )
    assert len({cluster for cluster, _ in clusters}) == n_profiles
    assert max(distance for _, distance in clusters) < 1e-12
    shares_by_cluster = group_by_key(
        to_sorted_rows(spark.read.parquet(f"{output}/profiles"), "cluster", "share")
    )
    assert [sum(shares) for shares in shares_by_cluster.values()] == approx(
        [1] * n_profiles
    )


def test_injected_anomalies_get_top_recount_priority(spark, tables):
    build_synthetic_election(tables)
    tables.votes("3-1", {"Ana": 5, "Eva": 290, "Luis": 5}, locales_c="3", minute=999)
    tables.turnout("8-2", 400, 200, locales_c="8", minute=999)
    for table in range(4):
        tables.votes(
            f"5-{table}", {"Ana": 295, "Luis": 5}, locales_c="5", ronda="sv", minute=999
        )
    ranked_df = table_anomaly_model(spark, tables.save())
    first_round = to_sorted_rows(
        ranked_df.filter("ronda = 'pv' AND priority <= 2"), "mesas_c", "reason"
    )
    assert first_round == [("3-1", "Eva"), ("8-2", "ballots against voters")]
    runoff = to_sorted_rows(
        ranked_df.filter("ronda = 'sv' AND priority <= 8"), "mesas_c"
    )
    assert {(f"5-{table}",) for table in range(4)} <= set(runoff)


def test_ideal_points_predict_held_out_roll_calls(spark):
    rng, roll_calls = np.random.default_rng(1), {}
    true_positions = rng.normal(size=60)
    for committee in range(20):
        members = rng.choice(60, 15, replace=False)
        for call in range(16):
            voted_yes = (
                rng.choice([-1, 1]) * (true_positions[members] - rng.normal(0, 0.6))
                + rng.normal(0, 0.2, 15)
                > 0
            )
            roll_calls[str(committee), call] = [
                (f"m{n}", "Si" if yes else "No") for n, yes in zip(members, voted_yes)
            ]
    train_rows = [
        (code, str(call), *vote)
        for (code, call), votes in roll_calls.items()
        if call >= 4
        for vote in votes
    ]

    def fit_positions(rows):
        votes_df = spark.createDataFrame(
            rows, ["comision_id", "votacion_id", "convencional", "opcion"]
        )
        return dict(
            to_sorted_rows(estimate_ideal_points(votes_df), "convencional", "position")
        )

    positions = fit_positions(train_rows)
    assert (
        compute_misclassification_ratio(
            [votes for (_, call), votes in roll_calls.items() if call < 4], positions
        )
        < 0.3
    )
    assert fit_positions(train_rows[::-1]) == positions


def test_ideal_point_signs_are_consistent_across_long_committee_chain(spark):
    # Consecutive committees share one member from each side.
    votes_by_side = {"left": ("Si", "No"), "right": ("No", "Si")}
    ballots = [
        (f"c{committee * 7 % 20}", str(call), f"{side} {seat}", votes[call])
        for committee in range(20)
        for seat in (committee, committee + 1)
        for side, votes in votes_by_side.items()
        for call in range(2)
    ]
    votes_df = spark.createDataFrame(
        ballots, ["comision_id", "votacion_id", "convencional", "opcion"]
    )
    signs = {
        (name.split()[0], np.sign(position))
        for name, position in to_sorted_rows(
            estimate_ideal_points(votes_df), "convencional", "position"
        )
    }
    assert signs in ({("left", -1), ("right", 1)}, {("left", 1), ("right", -1)})


def test_logs_non_convergence_when_max_steps_is_reached(caplog):
    x, y = np.random.default_rng(1).dirichlet(np.ones(3), (2, 50))
    fit_transfer_rates(x.T @ x, x.T @ y, (y**2).sum(), max_steps=1)
    assert "not converged" in caplog.text
