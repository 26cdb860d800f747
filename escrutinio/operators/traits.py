"""Compute ratio features for a polling table and its neighbours.

The features are each candidate's share, the share of invalid ballots, and two that require the electoral
roll: turnout and the gap between ballots and voters. Each polling table keeps the underlying counts in
`figures`, so the features of any group of tables can be computed from their sums.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.numbers import total
from escrutinio.functions.text import is_candidate
from escrutinio.operators.groups import join_summary
from escrutinio.operators.profiles import fill_vector_nulls, votes_vector
from escrutinio.operators.standing import INGESTION_ORDER
from escrutinio.operators.turnout_join import TABLE_KEY
from escrutinio.vocabulary import BLANK, SPOILT, TOTAL, VALID

TURNOUT_FEATURES = ("turnout", "ballots against voters")

# Predictors added to the features: an intercept, and indicators for missing shares and a missing electoral roll.
N_EXTRA_PREDICTORS = 3


def get_feature_names(candidates: Sequence[str]) -> list[str]:
    """Return the ordered feature names for a round with the given candidates."""
    return [*candidates, "invalid ballots", *TURNOUT_FEATURES]


def compute_table_counts(
    votes: DataFrame, turnout: DataFrame, candidates: Sequence[str]
) -> DataFrame:
    """Compute `ballots` and `figures` for each polling table from one round's deduplicated rows.

    `figures` holds the numerator of each feature, followed by the number of electors. Elements that
    require the electoral roll are 0 for a table without one.
    """
    invalid_votes = total(F.when(F.col("opcion").isin(SPOILT, BLANK), F.col("votos")))
    vote_counts = F.array_append(
        fill_vector_nulls(votes_vector(candidates, is_candidate())), invalid_votes
    )
    location = F.struct("circ_electoral_c", "locales_c", F.col("mesas_d").alias("mesa"))
    location = F.max_by(location, F.struct(*INGESTION_ORDER))
    tables = (
        votes.filter(~F.col("opcion").isin(VALID, TOTAL))
        .groupBy("mesas_c", "ronda")
        .agg(
            location.alias("location"),
            total("votos").alias("ballots"),
            vote_counts.alias("votes"),
        )
        .select("ronda", "mesas_c", "location.*", "ballots", "votes")
    )
    valid_turnout = turnout.filter("electors > 0").select(
        *TABLE_KEY, "electors", "voters"
    )
    turnout_counts_sql = "array(ballots, zeroifnull(ballots - voters), electors)"
    return join_summary(tables, valid_turnout, TABLE_KEY, "left").selectExpr(
        "ronda",
        "locales_c",
        "mesas_c",
        "ballots",
        f"concat(votes, if(electors > 0, {turnout_counts_sql}, array(0, 0, 0))) AS figures",
    )


def aggregate_place_counts(tables: DataFrame, output_col: str) -> DataFrame:
    """Sum `figures` element-wise by polling place into `output_col`."""
    exploded = tables.select("locales_c", F.posexplode("figures"))
    sums = exploded.groupBy("locales_c", "pos").agg(total("col").alias("sum"))
    return sums.groupBy("locales_c").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias(output_col)
    )


def compute_features(counts: np.ndarray) -> np.ndarray:
    """Compute the features for each row of counts, with NaN for missing values.

    Shares use the arcsine square root transform to stabilize their variance.
    """
    votes, turnout_counts, electors = np.split(
        counts, [-len(TURNOUT_FEATURES) - 1, -1], axis=1
    )
    with np.errstate(invalid="ignore"):
        return np.hstack(
            [
                np.arcsin(np.sqrt(votes / votes.sum(axis=1, keepdims=True))),
                turnout_counts / electors,
            ]
        )


def build_design_matrix(features: np.ndarray) -> np.ndarray:
    """Stack an intercept, missing-value indicators and the features, zero-filled and clipped to [-2, 2]."""
    is_missing = np.isnan(features[:, [0, -1]])
    return np.column_stack(
        [np.ones(len(features)), is_missing, np.nan_to_num(features).clip(-2, 2)]
    )
