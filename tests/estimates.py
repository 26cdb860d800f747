"""Validate approximate results and model outputs against exact values.

Each check takes the result rows and the input data directory. With `realistic`, it also enforces
accuracy thresholds that a model can only meet on realistic election data.
"""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
from pytest import approx

from tests.brute_force import group_by_key, roll_calls, select


def candidate_votes(data_dir) -> pd.DataFrame:
    columns = [
        "ronda",
        "regiones_c",
        "comunas_c",
        "locales_c",
        "mesas_c",
        "opcion",
        "landed_at",
    ]
    rows = select(
        data_dir,
        f"SELECT {', '.join(columns)}, coalesce(votos, 0) FROM standing_votes WHERE is_candidate",
    )
    return pd.DataFrame(rows, columns=[*columns, "votos"]).astype({"votos": float})


def compute_profiles(votes: pd.DataFrame, ronda: str) -> pd.DataFrame:
    totals = (
        votes[votes.ronda == ronda]
        .groupby(["locales_c", "opcion"])
        .votos.sum()
        .unstack(fill_value=0)
    )
    return totals.div(totals.sum(axis=1), axis=0).dropna()


def load_votes_and_profiles(data_dir):
    votes = candidate_votes(data_dir)
    votes = votes[
        votes.locales_c.isin(
            compute_profiles(votes, "pv").index.intersection(
                compute_profiles(votes, "sv").index
            )
        )
    ]
    return votes, compute_profiles(votes, "pv"), compute_profiles(votes, "sv")


def vote_transfers(rows, data_dir, realistic):
    _, first_round, runoff = load_votes_and_profiles(data_dir)
    assert sorted(row[:2] for row in rows) == [
        (source, target) for source in first_round for target in runoff
    ]
    if rows:
        assert {row[3] for row in rows} == {len(first_round)}
        rates = np.array([row[2] for row in sorted(rows)]).reshape(
            first_round.shape[1], -1
        )
        assert rates.min() >= 0 and rates.sum(axis=1) == approx(1)
        residuals = first_round.values @ rates - runoff.values
        gradient = 2 * first_round.values.T @ residuals
        duality_gap = (gradient * rates).sum() - gradient.min(axis=1).sum()
        assert duality_gap <= 0.001 * (residuals**2).sum() + 1e-6


def runoff_share_model(rows, data_dir, realistic):
    votes, first_round, runoff = load_votes_and_profiles(data_dir)
    assert sorted(row[0] for row in rows) == list(first_round.index)
    if rows:
        actual = runoff[
            votes[votes.ronda == "sv"].groupby("opcion").votos.sum().idxmax()
        ].values
        centred = first_round.values - first_round.values.mean(axis=0)
        design_matrix = np.vstack(
            [centred, math.sqrt(1e-4 * len(first_round)) * np.eye(first_round.shape[1])]
        )
        weights = np.linalg.lstsq(
            design_matrix,
            np.pad(actual - actual.mean(), (0, first_round.shape[1])),
            rcond=None,
        )[0]
        assert [row[1] for row in sorted(rows)] == approx(actual)
        assert [row[2] for row in sorted(rows)] == approx(
            centred @ weights + actual.mean(), abs=1e-8
        )


def night_projection(rows, data_dir, realistic):
    votes = candidate_votes(data_dir).query("ronda == 'sv'")
    assert sorted(row[0] for row in rows) == sorted(set(votes.opcion))
    arrival_times = votes.groupby("locales_c").landed_at.max()
    for opcion, n_early, early_share, projected_share, final_share in rows:
        early_places = arrival_times.index[
            arrival_times
            <= sorted(arrival_times)[math.ceil(len(arrival_times) / 2) - 1]
        ]
        assert n_early == len(early_places)
        for share, subset in (
            (early_share, votes[votes.locales_c.isin(early_places)]),
            (final_share, votes),
        ):
            total = subset.votos.sum()
            assert share == (
                approx(subset.votos[subset.opcion == opcion].sum() / total)
                if total
                else None
            )
        assert 0 <= projected_share <= 1 and sum(row[3] for row in rows) == approx(1)
        assert (
            not realistic or n_early < 80 or abs(projected_share - final_share) <= 0.015
        )


def turnout_quantiles(rows, data_dir, realistic):
    turnout_sql = "SELECT ronda, regiones_c, voters / electors FROM standing_turnout WHERE voters >= 0 AND electors > 0"
    turnout_by_region = group_by_key(
        (row[:2], row[2]) for row in select(data_dir, turnout_sql)
    )
    expected = [
        (*region, percentile)
        for region in sorted(turnout_by_region)
        for percentile in (5, 25, 50, 75, 95)
    ]
    assert sorted(row[:3] for row in rows) == expected
    for ronda, region, percentile, n_tables, turnout in rows:
        ranks = [
            rank
            for rank, value in enumerate(sorted(turnout_by_region[ronda, region]), 1)
            if value == turnout
        ]
        assert n_tables == len(turnout_by_region[ronda, region])
        assert (
            min(abs(rank - n_tables * percentile / 100) for rank in ranks)
            <= 0.01 * n_tables + 1
        )
    assert all(
        lower[4] <= upper[4]
        for lower, upper in pairwise(sorted(rows))
        if lower[:2] == upper[:2]
    )


def quick_count(rows, data_dir, realistic):
    votes = candidate_votes(data_dir)
    assert sorted(row[:2] for row in rows) == sorted(
        set(zip(votes.ronda, votes.opcion))
    )
    for ronda, opcion, n_tables, n_sampled, share in rows:
        round_votes = votes[votes.ronda == ronda]
        stratum_sizes = round_votes.groupby("regiones_c").mesas_c.nunique()
        assert (n_tables, n_sampled) == (
            stratum_sizes.sum(),
            sum(min(n, max(30, math.ceil(n / 10))) for n in stratum_sizes),
        )
        if round_votes.votos.any():
            assert abs(
                share
                - round_votes.votos[round_votes.opcion == opcion].sum()
                / round_votes.votos.sum()
            ) <= 1.5 / math.sqrt(n_sampled)
            assert sum(row[4] for row in rows if row[0] == ronda) == approx(1)
        else:
            assert share is None


def distinct_documents_by_hour(rows, data_dir, realistic):
    requests = select(
        data_dir,
        """SELECT ronda, epoch_us(fetched_at) // 3600000000 * 3600000000, address
        FROM json_downloads WHERE source != 'menu_docs'""",
    )
    paths_by_hour = group_by_key((row[:2], row[2]) for row in requests)
    seen = {}
    assert sorted(row[:2] for row in rows) == sorted(paths_by_hour)
    for ronda, hour, hourly_count, cumulative_count in sorted(rows):
        seen.setdefault(ronda, set()).update(paths_by_hour[ronda, hour])
        assert hourly_count == approx(
            len(set(paths_by_hour[ronda, hour])), rel=0.05, abs=3
        )
        assert cumulative_count == approx(len(seen[ronda]), rel=0.05, abs=3)


def neighbour_recall(
    rows, points: pd.DataFrame, groups: pd.Series, k: int = 5
) -> float:
    """Validate neighbour lists and return recall@k, the share of neighbours within the true k-th nearest distance."""
    neighbours = group_by_key((row[0], row[1:]) for row in sorted(rows))
    hits = []
    matrix = points.values
    groups = pd.factorize(groups[points.index])[0]
    assert set(neighbours) <= set(points.index)
    for idx, point_id in enumerate(points.index):
        distances = np.linalg.norm(matrix - matrix[idx], axis=1)
        top_k_distances = np.sort(distances[groups != groups[idx]])[:k]
        assert [rank for rank, _, _ in neighbours[point_id]] == list(
            range(1, len(top_k_distances) + 1)
        )
        assert all(
            (a[2], a[1]) < (b[2], b[1]) for a, b in pairwise(neighbours[point_id])
        )
        for _, neighbour, distance in neighbours[point_id]:
            neighbour_idx = points.index.get_loc(neighbour)
            assert (
                groups[neighbour_idx] != groups[idx]
                and abs(distance - distances[neighbour_idx]) < 1e-12
            )
            hits.append(distance <= top_k_distances[-1] + 1e-12)
    return np.mean(hits) if hits else 1.0


def similar_places(rows, data_dir, realistic):
    votes = candidate_votes(data_dir).query("ronda == 'pv'")
    assert (
        neighbour_recall(
            rows,
            compute_profiles(votes, "pv"),
            votes.groupby("locales_c").comunas_c.min(),
        )
        >= 0.95
    )


def place_clusters(rows, data_dir, realistic):
    votes = candidate_votes(data_dir).query("ronda == 'pv'")
    points = compute_profiles(votes, "pv")
    assert sorted(row[:2] for row in rows) == list(
        votes.groupby("locales_c").votos.sum()[points.index].items()
    )
    if rows:
        clusters, distances = (
            np.array([row[n] for row in sorted(rows)]) for n in (2, 3)
        )
        assert set(clusters) <= set(range(6)) and len(set(clusters)) == min(
            6, len(points.drop_duplicates())
        )
        centroids = points.groupby(clusters).mean()
        assert distances == approx(
            np.linalg.norm(points.values - centroids.loc[clusters].values, axis=1),
            abs=1e-9,
        )
        min_distances = np.linalg.norm(
            points.values[:, None] - centroids.values, axis=2
        ).min(axis=1)
        assert np.mean(distances <= min_distances + 1e-9) >= 0.98
        assert (
            not realistic
            or (distances**2).sum()
            <= 0.4 * ((points - points.mean()).values ** 2).sum()
        )


def compute_misclassification_ratio(roll_call_votes, ideal_points) -> float:
    """Return the ratio of ballots misclassified at each roll call's optimal cutpoint to minority ballots."""
    n_misclassified = n_minority = 0
    for votes in roll_call_votes:
        positions = np.array([ideal_points[name] for name, _ in votes])
        voted_yes = np.array([vote == "Si" for _, vote in votes])
        error_counts = ((positions >= positions[:, None]) != voted_yes).sum(axis=1)
        n_misclassified += min(error_counts.min(), len(votes) - error_counts.max())
        n_minority += min(voted_yes.sum(), (~voted_yes).sum())
    return n_misclassified / n_minority


def member_ideal_points(rows, data_dir, realistic):
    roll_call_votes = roll_calls(data_dir, ("Si", "No")).values()
    assert sorted(row[:2] for row in rows) == sorted(
        Counter(name for votes in roll_call_votes for name, _ in votes).items()
    )
    assert all(math.isfinite(row[2]) for row in rows)
    assert (
        not realistic
        or compute_misclassification_ratio(
            roll_call_votes, {name: position for name, _, position in rows}
        )
        <= 0.4
    )


def table_anomaly_model(rows, data_dir, realistic):
    polling_tables_sql = """SELECT DISTINCT ronda, mesas_c FROM standing_votes
        WHERE ronda IN ('pv', 'sv') AND opcion NOT IN ('Válidamente Emitidos', 'Total Votación')"""
    assert sorted((row[0], row[2]) for row in rows) == sorted(
        select(data_dir, polling_tables_sql)
    )
    for ranking in group_by_key((row[0], (row[-1], row[4])) for row in rows).values():
        priorities, scores = zip(*sorted(ranking))
        assert priorities == tuple(range(1, len(ranking) + 1))
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )


def raw_election_export(rows, data_dir, realistic):
    leaf_rows_sql = "SELECT ronda, election, COLUMNS('_[cd]$'), pos, is_summary, labels, cells FROM leaf_rows"
    expected = {
        tuple(row_key): sorted(
            cell for label, cell in zip(labels, cells) if label and cell is not None
        )
        for *row_key, labels, cells in select(
            data_dir, f"{leaf_rows_sql} WHERE election = 'elecciones_presidente'"
        )
    }
    assert len(rows) == len(expected)
    assert {
        row[:18]: sorted(cell for cell in row[18:] if cell is not None) for row in rows
    } == expected


CHECKS = {
    check.__name__: check
    for check in (
        vote_transfers,
        runoff_share_model,
        night_projection,
        turnout_quantiles,
        quick_count,
        distinct_documents_by_hour,
        similar_places,
        place_clusters,
        member_ideal_points,
        table_anomaly_model,
        raw_election_export,
    )
}
