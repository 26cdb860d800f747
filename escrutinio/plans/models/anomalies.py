"""Detect anomalous polling tables and rank them by their regression residuals.

Two linear regressions predict each table's features. One uses the other tables at its polling place,
which detects a single anomalous table. The other uses the same place in the other ronda, which also
detects an entire anomalous place. This avoids flagging partisan neighbourhoods or nationwide swings.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, run_concurrently
from escrutinio.operators.batches import as_matrix, sum_over_batches
from escrutinio.operators.groups import join_summary, with_rank
from escrutinio.operators.profiles import candidates_by_round
from escrutinio.operators.traits import (
    N_EXTRA_PREDICTORS,
    TURNOUT_FEATURES,
    aggregate_place_counts,
    build_design_matrix,
    compute_table_counts,
    get_feature_names,
    compute_features,
)
from escrutinio.plans.inputs import read_turnout, read_votes
from escrutinio.sinks.exports import create_small_table, write_table
from escrutinio.sources.tables import read_table
from escrutinio.vocabulary import FIRST_BALLOT, RUNOFF

_OTHER_RONDA = {FIRST_BALLOT: RUNOFF, RUNOFF: FIRST_BALLOT}
_TABLE_COLUMNS = ("ronda", "locales_c", "mesas_c", "ballots")

# The ballot count at which a table's sampling variance equals the true variance between tables.
_TYPICAL_BALLOTS = 400
# Most tables have exactly as many ballots as voters, and a scale of 0 would give any gap an infinite score.
_MIN_RESIDUAL_SCALE = 0.005
# Tables with a standardized residual at least this large in the first fit are excluded from the second.
_OUTLIER_THRESHOLD = 4.0
_RIDGE_PENALTY = 0.01


class _RegressionModel(NamedTuple):
    """Coefficients and residual scale of each feature, regressed on the baseline in column `against`."""

    against: str
    coefficients: np.ndarray
    spreads: np.ndarray

    def departures(self, features: np.ndarray, predictors: np.ndarray) -> np.ndarray:
        """Return each feature's absolute standardized residual, or 0 where the feature is missing."""
        return (
            np.nan_to_num(np.abs(features - predictors @ self.coefficients.T))
            / self.spreads
        )


def _compute_weighted_features(
    counts: pa.Array, baseline_counts: pa.Array, ballots: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Compute features and predictors for a batch of tables, down-weighting noisy tables with few ballots."""
    n_ballots = ballots.to_numpy()[:, None]
    weights = np.sqrt((n_ballots + 1) / (n_ballots + _TYPICAL_BALLOTS))
    return (
        compute_features(as_matrix(counts)) * weights,
        build_design_matrix(compute_features(as_matrix(baseline_counts))) * weights,
    )


def _build_training_data(
    tables: DataFrame, other_ronda_tables: DataFrame, n_other_features: int
) -> DataFrame:
    """Add the baseline counts `other_tables` and `other_ronda` to one ronda's polling tables."""
    place_counts = aggregate_place_counts(tables, "here")
    other_ronda_counts = aggregate_place_counts(other_ronda_tables, "there")
    training_df = join_summary(
        tables,
        place_counts.join(other_ronda_counts, "locales_c", "left"),
        ["locales_c"],
    ).selectExpr(
        *_TABLE_COLUMNS,
        "figures",
        "zip_with(here, figures, (place, own) -> place - own) AS other_tables",
        f"ifnull(there, array_repeat(0L, {n_other_features + 1})) AS other_ronda",
    )
    return materialize(training_df)


def _solve_normal_equations(
    gram: np.ndarray, n_predictors: int, target_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ridge coefficients and residual scales for the features at `target_indices` in the Gram matrix."""
    xx = gram[:n_predictors, :n_predictors]
    xy = gram[:n_predictors, target_indices]
    coefficients = np.linalg.solve(xx + _RIDGE_PENALTY * np.eye(n_predictors), xy)
    rss = gram[target_indices, target_indices] + (
        coefficients * (xx @ coefficients - 2 * xy)
    ).sum(axis=0)
    return coefficients.T, np.sqrt(
        np.maximum(rss / max(gram[-1, -1], 1), _MIN_RESIDUAL_SCALE**2)
    )


def _refit(training_df: DataFrame, model: _RegressionModel) -> _RegressionModel:
    """Fit all features at once by weighted least squares, excluding tables that `model` flags as outliers.

    Turnout features are fitted only on tables with electoral roll data.
    """
    n_features, n_predictors = model.coefficients.shape

    def compute_gram_matrices(batch: pa.RecordBatch) -> np.ndarray:
        features, predictors = _compute_weighted_features(*batch.columns)
        is_inlier = (
            model.departures(features, predictors).max(axis=1) < _OUTLIER_THRESHOLD
        )
        terms = np.column_stack(
            [predictors, np.nan_to_num(features), np.ones(len(features))]
        )
        return np.stack(
            [
                terms[mask].T @ terms[mask]
                for mask in (is_inlier, is_inlier & ~np.isnan(features[:, -1]))
            ]
        )

    n_terms = n_predictors + n_features + 1
    input_df = training_df.select("figures", model.against, "ballots")
    vote_gram, turnout_gram = sum_over_batches(
        input_df, compute_gram_matrices, (2, n_terms, n_terms)
    )
    vote_indices, turnout_indices = np.split(
        np.arange(n_predictors, n_terms - 1), [-len(TURNOUT_FEATURES)]
    )
    fits = _solve_normal_equations(
        vote_gram, n_predictors, vote_indices
    ), _solve_normal_equations(turnout_gram, n_predictors, turnout_indices)
    return _RegressionModel(model.against, *map(np.concatenate, zip(*fits)))


def _fit_robust_model(
    training_df: DataFrame, baseline_col: str, n_features: int, n_baseline_features: int
) -> _RegressionModel:
    """Fit on all tables, then refit without the outliers, which would otherwise inflate the residual scales."""
    zero_coefficients = np.zeros((n_features, N_EXTRA_PREDICTORS + n_baseline_features))
    initial_model = _RegressionModel(
        baseline_col, zero_coefficients, np.full(n_features, np.inf)
    )
    return _refit(training_df, _refit(training_df, initial_model))


def _build_anomaly_score(model: _RegressionModel, names: list[str]) -> Column:
    """Build a struct of a table's anomaly `score`, its most anomalous feature as `reason`, and `against`."""

    def score_batch(
        counts: pa.Array, baseline_counts: pa.Array, ballots: pa.Array
    ) -> pa.Array:
        residuals = model.departures(
            *_compute_weighted_features(counts, baseline_counts, ballots)
        )
        scores = np.linalg.norm(residuals, axis=1).round(6)
        reasons = pa.array(names).take(residuals.argmax(axis=1))
        fields = [pa.array(scores), reasons, pa.repeat(model.against, len(scores))]
        return pa.StructArray.from_arrays(fields, ["score", "reason", "against"])

    return F.arrow_udf(score_batch, "score double, reason string, against string")(
        "figures", model.against, "ballots"
    )


def _score_tables(
    ronda: str, tables: dict[str, DataFrame], names: dict[str, list[str]]
) -> tuple[DataFrame, list[tuple]]:
    """Return one ronda's tables with the higher of their two anomaly scores, and the models as rows to save."""
    other_ronda = _OTHER_RONDA[ronda]
    n_features = len(names[ronda])
    n_other_features = len(names[other_ronda])
    training_df = _build_training_data(
        tables[ronda], tables[other_ronda], n_other_features
    )
    models = run_concurrently(
        training_df.sparkSession,
        lambda: _fit_robust_model(training_df, "other_tables", n_features, n_features),
        lambda: _fit_robust_model(
            training_df, "other_ronda", n_features, n_other_features
        ),
    )
    scored = training_df.withColumn(
        "worse",
        F.greatest(*(_build_anomaly_score(model, names[ronda]) for model in models)),
    )
    model_rows = [
        (ronda, model.against, *row)
        for model in models
        for row in zip(names[ronda], model.spreads, model.coefficients.tolist())
    ]
    return materialize(scored.select(*_TABLE_COLUMNS, "worse.*")), model_rows


def table_anomaly_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each ronda's polling tables for recount; `priority` 1 is the most anomalous.

    `score` is the Euclidean norm of the table's standardized residuals. `reason` is the feature or
    candidate with the largest one, and `against` names the baseline used for the prediction. The
    models are saved to `<output>/model`.
    """
    candidates = candidates_by_round(
        read_table(spark, data_dir, "vote_rows").filter(
            F.col("ronda").isin(*_OTHER_RONDA)
        )
    )
    votes = read_votes(spark, data_dir)
    turnout = read_turnout(spark, data_dir)

    def compute_ronda_counts(ronda: str) -> DataFrame:
        ronda_filter = F.col("ronda") == ronda
        return materialize(
            compute_table_counts(
                votes.filter(ronda_filter),
                turnout.filter(ronda_filter),
                candidates.get(ronda, []),
            )
        )

    feature_names = {
        ronda: get_feature_names(candidates.get(ronda, [])) for ronda in _OTHER_RONDA
    }
    tables = dict(
        zip(
            feature_names,
            run_concurrently(
                spark,
                *(partial(compute_ronda_counts, ronda) for ronda in feature_names),
            ),
        )
    )
    scored, model_rows = zip(
        *run_concurrently(
            spark,
            *(
                partial(_score_tables, ronda, tables, feature_names)
                for ronda in feature_names
            ),
        )
    )

    schema = "ronda string, against string, trait string, spread double, coefficients array<double>"
    model_df = create_small_table(
        spark, [row for rows in model_rows for row in rows], schema
    )
    write_table(model_df, f"{resolve_output_dir(spark, output)}/model")
    score_bucket = -F.floor(1_000 * F.log1p("score"))
    ranked = with_rank(
        reduce(DataFrame.union, scored),
        ["ronda"],
        score_bucket,
        [F.desc("score"), "mesas_c"],
    )
    return ranked.withColumnRenamed("rank", "priority").drop("group_size")
