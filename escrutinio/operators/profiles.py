"""Vote vectors in ballot order, and the cross-product sums used to fit linear models.

Spark aggregates any number of polling places into one small matrix, so only the final solve runs on the driver.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.columns import ColumnOrName, collection_literal
from escrutinio.functions.numbers import share, total
from escrutinio.functions.text import is_candidate
from escrutinio.operators.batches import as_matrix, sum_over_batches


def candidates_by_round(vote_rows: DataFrame) -> dict[str, list[str]]:
    """Return the sorted candidate names for each round that has a non-null `opcion`."""
    candidates = (
        vote_rows.filter("opcion IS NOT NULL")
        .select("ronda", F.when(is_candidate(), F.col("opcion")))
        .distinct()
    )
    return dict(
        candidates.toDF("ronda", "name")
        .groupBy("ronda")
        .agg(F.sort_array(F.collect_list("name")))
        .collect()
    )


def votes_vector(candidates: Sequence[str], condition: Column | None = None) -> Column:
    """Aggregate `votos` into an array ordered by candidate name, with null for candidates that have no row.

    Only rows matching `condition` are included (all by default), and their `opcion` values must be distinct.
    The result is a single expression regardless of the number of candidates.
    """
    entry = F.struct("opcion", "votos")
    votes_by_option = F.map_from_entries(
        F.collect_list(entry if condition is None else F.when(condition, entry))
    )
    candidate_map = collection_literal(dict.fromkeys(candidates), "map<string, bigint>")
    return F.sort_array(
        F.map_entries(
            F.map_zip_with(
                candidate_map, votes_by_option, lambda _name, _, votes: votes
            )
        )
    )["value"]


def vector_sum(vector: ColumnOrName) -> Column:
    """Sum the elements of a vector, treating nulls as 0."""
    return F.aggregate(
        vector, F.lit(0.0), lambda acc, element: acc + F.zeroifnull(element)
    )


def divide_vector(vector: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide a vector by a scalar, preserving nulls."""
    return F.transform(vector, lambda element: share(element, divisor))


def fill_vector_nulls(vector: ColumnOrName) -> Column:
    """Replace the null elements of a vector with 0."""
    return F.transform(vector, lambda element: F.zeroifnull(element))


def literal_array(values: np.ndarray) -> Column:
    """Convert a small vector or matrix of model parameters to an array literal."""
    return collection_literal(
        values.tolist(), "array<" * values.ndim + "double" + ">" * values.ndim
    )


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two vectors, treating nulls as 0."""
    return vector_sum(F.zip_with(left, right, lambda a, b: a * b))


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.sqrt(vector_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def vector_totals(df: DataFrame, vector: Column, size: int) -> np.ndarray:
    """Return the element-wise sum over all rows of a vector column of length `size`."""
    totals = np.zeros(size)
    for position, value in (
        df.select(F.posexplode(vector)).groupBy("pos").agg(total("col")).collect()
    ):
        totals[position] = value
    return totals


def cross_products(df: DataFrame, vector: Column, size: int) -> np.ndarray:
    """Compute the Gram matrix: each vector's outer product with itself, summed over all rows.

    Null elements count as 0. An element that is null in every row gets NaN on the diagonal.
    """

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        vectors = as_matrix(batch[0])
        filled = np.nan_to_num(vectors)
        return np.vstack([filled.T @ filled, (~np.isnan(vectors)).sum(axis=0)])

    sums = sum_over_batches(
        df.select(vector.cast("array<double>").alias("vector")),
        compute_partial_sums,
        (size + 1, size),
    )
    all_null_indices = np.flatnonzero(sums[size] == 0)
    sums[all_null_indices, all_null_indices] = np.nan
    return sums[:size]
