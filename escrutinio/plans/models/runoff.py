"""Linear models that predict each polling place's runoff results from its first-ballot results."""

import itertools
import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, run_concurrently
from escrutinio.functions.numbers import share, total
from escrutinio.operators.groups import lower_median
from escrutinio.operators.profiles import (
    candidates_by_round,
    cross_products,
    dot,
    literal_array,
    divide_vector,
    vector_sum,
    vector_totals,
    votes_vector,
)
from escrutinio.operators.standing import get_latest_candidate_votes
from escrutinio.sinks.exports import create_small_table, write_table
from escrutinio.sources.tables import read_table
from escrutinio.vocabulary import FIRST_BALLOT, RUNOFF

log = logging.getLogger(__name__)

# Strength of the projection's prior, as a pseudo-count of first-ballot voters per source candidate.
_PRIOR_VOTERS = 20.0


@dataclass(frozen=True)
class _Places:
    """Per-place features: the `first` and `runoff` vote vectors, their sums, and the runoff's `reported_at` time."""

    rows: DataFrame
    sources: list[str]
    targets: list[str]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "_Places":
        vote_rows = read_table(spark, data_dir, "vote_rows").filter(
            F.col("ronda").isin(FIRST_BALLOT, RUNOFF)
        )
        candidates = candidates_by_round(vote_rows)
        sources = candidates.get(FIRST_BALLOT, [])
        targets = candidates.get(RUNOFF, [])
        by_candidate = get_latest_candidate_votes(vote_rows).groupBy(
            "locales_c", "ronda", "opcion"
        )
        candidate_totals = by_candidate.agg(
            total("votos").alias("votos"), F.max("landed_at").alias("landed_at")
        )
        in_runoff = F.col("ronda") == RUNOFF
        rows = candidate_totals.groupBy("locales_c").agg(
            votes_vector(sources, ~in_runoff).alias("first"),
            votes_vector(targets, in_runoff).alias("runoff"),
            F.max(F.when(in_runoff, F.col("landed_at"))).alias("reported_at"),
        )
        sums = {
            "first_votes": vector_sum("first"),
            "runoff_votes": vector_sum("runoff"),
        }
        return cls(materialize(rows.withColumns(sums)), sources, targets)

    @property
    def first_target(self) -> int:
        """Index of the first runoff candidate in the `share_products` matrix."""
        return 1 + len(self.sources)

    def voted_twice(self) -> DataFrame:
        """Return the polling places with candidate votes in both rounds."""
        return self.rows.filter("first_votes > 0 AND runoff_votes > 0")

    def share_products(self) -> np.ndarray:
        """Compute the Gram matrix of the intercept term, the first-ballot shares and the runoff shares."""
        vector = F.concat(
            F.array(F.lit(1.0)),
            divide_vector("first", "first_votes"),
            divide_vector("runoff", "runoff_votes"),
        )
        return cross_products(
            self.voted_twice(), vector, self.first_target + len(self.targets)
        )


def _project_onto_simplex(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix whose rows are non-negative and sum to 1."""
    thresholds = (np.cumsum(-np.sort(-matrix, axis=1), axis=1) - 1) / np.arange(
        1, matrix.shape[1] + 1
    )
    return np.maximum(matrix - thresholds.max(axis=1, keepdims=True), 0)


def fit_transfer_rates(
    xx: np.ndarray, xy: np.ndarray, yy: float, max_steps: int = 200_000
) -> np.ndarray:
    """Fit Y = X R by least squares with rows of R on the simplex, given X'X, X'Y and the trace of Y'Y.

    Uses accelerated projected gradient descent and stops once the duality gap is within tolerance.
    """
    rates = lookahead = np.full(xy.shape, 1 / xy.shape[1])
    step_size = 1 / np.linalg.eigvalsh(xx)[-1]
    momentum = 0
    for _ in range(max_steps):
        prev_rates = rates
        rates = _project_onto_simplex(lookahead - step_size * (xx @ lookahead - xy))
        momentum = (
            0
            if ((lookahead - rates) * (rates - prev_rates)).sum() > 0
            else momentum + 1
        )
        lookahead = rates + momentum / (momentum + 3) * (rates - prev_rates)
        gradient = 2 * (xx @ rates - xy)
        loss = yy + (rates * (xx @ rates - 2 * xy)).sum()
        if (gradient * rates).sum() - gradient.min(axis=1).sum() <= 1e-7 * loss + 1e-9:
            return rates
    log.warning("The transfer rates have not converged in %d steps", max_steps)
    return rates


def vote_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vote transfer `rate` from each first-ballot candidate to each runoff candidate.

    The rates are fitted to predict each polling place's runoff shares from its first-ballot shares,
    and are constrained to be non-negative and to sum to 1 per source candidate.
    """
    places = _Places.read(spark, data_dir)
    gram, rows = places.share_products(), []
    # Map each candidate to its Gram matrix index, skipping those absent from every place (NaN on the diagonal).
    sources = {
        name: i for i, name in enumerate(places.sources, 1) if not np.isnan(gram[i, i])
    }
    targets = {
        name: i
        for i, name in enumerate(places.targets, places.first_target)
        if not np.isnan(gram[i, i])
    }
    if sources:
        gram, x_idx, y_idx = (
            np.nan_to_num(gram),
            list(sources.values()),
            list(targets.values()),
        )
        rates = fit_transfer_rates(
            gram[np.ix_(x_idx, x_idx)],
            gram[np.ix_(x_idx, y_idx)],
            gram[y_idx, y_idx].sum(),
        )
        n_places = round(gram[0, 0])
        rows = [
            (*pair, rate, n_places)
            for pair, rate in zip(itertools.product(sources, targets), rates.flat)
        ]
    return create_small_table(
        spark, rows, "source string, target string, rate double, n_places bigint"
    )


def runoff_share_model(
    spark: SparkSession, data_dir: str, output: str | None = None, penalty: float = 1e-4
) -> DataFrame:
    """Return the runoff leader's `actual` and `predicted` vote share for each polling place.

    Predictions come from a ridge regression on the first-ballot shares, so a large residual indicates
    an outlier. The model is saved to `<output>/coefficients`.
    """
    places = _Places.read(spark, data_dir)
    gram, votes = run_concurrently(
        spark,
        lambda: np.nan_to_num(places.share_products()),
        lambda: vector_totals(
            places.voted_twice(), F.col("runoff"), len(places.targets)
        ),
    )
    n_terms = places.first_target
    leader_idx, weights, coef_rows = 0, np.zeros(n_terms), []
    if n_places := gram[0, 0]:
        leader_idx = int(votes.argmax())
        shrinkage = np.diag([0.0] + [penalty * n_places] * len(places.sources))
        weights = np.linalg.solve(
            gram[:n_terms, :n_terms] + shrinkage, gram[:n_terms, n_terms + leader_idx]
        )
        named_weights = zip([None, *places.sources], weights)
        coef_rows = [
            (places.targets[leader_idx], name, name is None, weight)
            for name, weight in named_weights
        ]
    coefficients = create_small_table(
        spark,
        coef_rows,
        "leader string, opcion string, is_intercept boolean, coefficient double",
    )
    write_table(coefficients, f"{resolve_output_dir(spark, output)}/coefficients")
    return places.voted_twice().select(
        "locales_c",
        share(F.zeroifnull(F.get("runoff", leader_idx)), "runoff_votes").alias(
            "actual"
        ),
        (
            dot(divide_vector("first", "first_votes"), literal_array(weights[1:]))
            + float(weights[0])
        ).alias("predicted"),
    )


def _compute_shares(votes: np.ndarray) -> list[float | None]:
    return list(votes / votes.sum()) if votes.sum() > 0 else [None] * len(votes)


def _project_late_votes(
    early: DataFrame, late: DataFrame, n_sources: int, n_targets: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the number of early places, their runoff votes, and the projected runoff votes of the late places."""
    # Scale by 1 / sqrt(size) so that each place is weighted in proportion to its number of voters.
    weighted = divide_vector(F.concat("first", "runoff"), F.sqrt("first_votes"))
    one = F.array(F.lit(1))
    missing_flag = F.array((F.col("first_votes") == 0).cast("int"))
    gram, (n_early, *early_votes), (n_missing, *late_first_votes) = run_concurrently(
        early.sparkSession,
        lambda: np.nan_to_num(cross_products(early, weighted, n_sources + n_targets)),
        lambda: vector_totals(early, F.concat(one, "runoff"), 1 + n_targets),
        lambda: vector_totals(late, F.concat(missing_flag, "first"), 1 + n_sources),
    )
    xx = gram[:n_sources, :n_sources]
    xy = gram[:n_sources, n_sources:]
    # Shrink towards the pooled rates when a source candidate has few voters in the early places.
    pooled_rates = xy.sum(axis=0) / max(xx.sum(), 1)
    rates = np.linalg.solve(
        xx + _PRIOR_VOTERS * np.eye(n_sources), xy + _PRIOR_VOTERS * pooled_rates
    )
    early_votes = np.array(early_votes)
    mean_votes = early_votes / max(n_early, 1)
    return (
        int(n_early),
        early_votes,
        np.maximum(np.array(late_first_votes) @ rates, 0) + n_missing * mean_votes,
    )


def night_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the runoff from the first half of polling places to report, and compare it with the final result.

    Early places are not representative, so their shares are biased. They are used to fit transfer rates
    from first-ballot to runoff votes, which are then applied to the late places' first-ballot votes. A
    late place with no first-ballot votes is imputed with the mean of the early places.
    """
    places = _Places.read(spark, data_dir)
    reported = places.rows.filter("reported_at IS NOT NULL").withColumn(
        "micros", F.unix_micros("reported_at")
    )
    cutoff = F.lit(lower_median(reported, "micros"))
    early = reported.filter(F.col("micros") <= cutoff)
    late = reported.filter(F.col("micros") > cutoff)
    (n_early, early_votes, late_votes), final_votes = run_concurrently(
        spark,
        lambda: _project_late_votes(
            early,
            late.select("first", "first_votes"),
            len(places.sources),
            len(places.targets),
        ),
        lambda: vector_totals(reported, F.col("runoff"), len(places.targets)),
    )
    projected = (
        early_votes + late_votes if early_votes.any() else np.ones(len(places.targets))
    )
    shares = zip(
        places.targets,
        _compute_shares(early_votes),
        _compute_shares(projected),
        _compute_shares(final_votes),
    )
    schema = "opcion string, n_early bigint, early_share double, projected_share double, final_share double"
    return create_small_table(
        spark, [(name, n_early, *values) for name, *values in shares], schema
    )
