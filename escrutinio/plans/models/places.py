"""Compare polling places by profile: the vector of candidate vote shares in the first round."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir
from escrutinio.functions.numbers import total
from escrutinio.operators.neighbours import nearest_in_other_groups
from escrutinio.operators.profiles import (
    candidates_by_round,
    distance,
    fill_vector_nulls,
    literal_array,
    divide_vector,
    votes_vector,
)
from escrutinio.operators.standing import get_latest_candidate_votes
from escrutinio.sinks.exports import create_small_table, write_table
from escrutinio.sources.tables import read_table
from escrutinio.vocabulary import FIRST_BALLOT

log = logging.getLogger(__name__)

_PLACES_PER_TASK, _MOST_TASKS = 10_000, 10_000


def _build_place_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the places with valid votes, each with its `profile`, and the candidates in vector order."""
    vote_rows = read_table(spark, data_dir, "vote_rows").filter(
        F.col("ronda") == FIRST_BALLOT
    )
    candidates = candidates_by_round(vote_rows).get(FIRST_BALLOT, [])
    agg_exprs = F.min("comunas_c").alias("comunas_c"), total("votos").alias("votos")
    candidate_totals = (
        get_latest_candidate_votes(vote_rows)
        .groupBy("locales_c", "opcion")
        .agg(*agg_exprs)
    )
    places = candidate_totals.groupBy("locales_c").agg(
        *agg_exprs, votes_vector(candidates).alias("profile")
    )
    places = places.withColumnRenamed("votos", "valid_votes")
    places = places.filter("valid_votes > 0").withColumn(
        "profile", fill_vector_nulls(divide_vector("profile", "valid_votes"))
    )
    return materialize(places), candidates


def similar_places(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1
) -> DataFrame:
    """Find each place's `k` approximate nearest neighbours by profile in other comunas, for use as controls."""
    places, candidates = _build_place_profiles(spark, data_dir)
    points = places.selectExpr(
        "locales_c AS id", "comunas_c AS group", "profile AS point"
    )
    # Use more space-filling curves in higher dimensions, where neighbours are more often far apart on a curve.
    n_curves = min(max(len(candidates) + 1, 4), 64)
    return nearest_in_other_groups(points, k, n_curves, seed=seed).withColumnRenamed(
        "id", "locales_c"
    )


def k_means(places: DataFrame, k: int, seed: int, max_iter: int = 100) -> DataFrame:
    """Assign each `profile` a `cluster`, using all `k` clusters if there are enough distinct profiles."""
    n_places = places.count()
    if not n_places:
        return places.withColumn("cluster", F.lit(0))
    # Centroid initialization samples by partition and row position, so make both depend only on the data.
    n_partitions = min(n_places // _PLACES_PER_TASK + 1, _MOST_TASKS)
    training_df = places.repartition(n_partitions, "locales_c").sortWithinPartitions(
        "locales_c"
    )
    training_df = materialize(
        training_df.withColumn("features", array_to_vector("profile"))
    )

    def fit(init_steps: int):
        estimator = KMeans(
            k=k,
            seed=seed,
            initSteps=init_steps,
            maxIter=max_iter,
            predictionCol="cluster",
        )
        return estimator.fit(training_df)

    model = fit(3)
    for init_steps in (8, 20, 50):
        n_nonempty = np.count_nonzero(model.summary.clusterSizes)
        if (
            n_nonempty == k
            or n_nonempty == places.select("profile").distinct().limit(k).count()
        ):
            break
        model = fit(init_steps)
    if model.summary.numIter >= max_iter:
        log.warning("The clusters have not settled in %d steps", max_iter)
    return model.transform(training_df).drop("features")


def place_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Fit `k` clusters by k-means, and return each place's cluster and `distance` from its centroid.

    The centroids (mean profiles) are saved to `<output>/profiles`.
    """
    places, candidates = _build_place_profiles(spark, data_dir)
    clustered = k_means(places, k, seed)
    mean_shares = (
        clustered.select("cluster", F.posexplode("profile"))
        .groupBy("cluster", "pos")
        .avg("col")
        .collect()
    )
    centroids = np.zeros((k, len(candidates)))
    for cluster, position, mean in mean_shares:
        centroids[cluster, position] = mean
    centroid_rows = [
        (cluster, candidates[position], mean)
        for cluster, position, mean in sorted(mean_shares)
    ]
    centroid_df = create_small_table(
        spark, centroid_rows, "cluster int, opcion string, share double"
    )
    write_table(centroid_df, f"{resolve_output_dir(spark, output)}/profiles")
    centroid_distance = distance("profile", F.get(literal_array(centroids), "cluster"))
    return clustered.select(
        "locales_c", "valid_votes", "cluster", centroid_distance.alias("distance")
    )
