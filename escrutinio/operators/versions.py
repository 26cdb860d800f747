"""Deduplicate records that were fetched or ingested more than once, keeping the latest version."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escrutinio.cluster import materialize

DOCUMENT_KEY = ("ronda", "address")
FETCH_ORDER = ("fetched_at", "fetch_id")


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the latest row for each key, according to the `order_by` columns.

    Spark also applies the window group limit before the shuffle, so even a frequently polled key
    shuffles only one row per input partition.
    """
    latest_first = Window.partitionBy(*key).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("recency", F.row_number().over(latest_first))
        .filter("recency = 1")
        .drop("recency")
    )


def current(
    fetches: DataFrame,
    key: Sequence[str] = DOCUMENT_KEY,
    order_by: Sequence[str] = FETCH_ORDER,
) -> DataFrame:
    """Return the latest readable fetch for each key. The fetches must already be validated."""
    return get_latest_records(fetches.filter("readable"), key, order_by)


class FetchSplit(NamedTuple):
    """Validated fetches, split into the latest readable versions and the unreadable ones to quarantine."""

    current: DataFrame
    unreadable: DataFrame


def deduplicate_fetches(
    fetches: DataFrame,
    key: Sequence[str] = DOCUMENT_KEY,
    order_by: Sequence[str] = FETCH_ORDER,
    keep_bodies: bool = False,
) -> DataFrame:
    """Keep each key's latest readable fetch and all distinct unreadable ones, using one parse and one shuffle.

    The last `order_by` column identifies a fetch. The `body` of readable fetches is nulled unless `keep_bodies` is set.
    """
    is_unreadable = ~F.col("readable")
    if not keep_bodies:
        fetches = fetches.withColumn("body", F.when(is_unreadable, F.col("body")))
    fetches = fetches.withColumn("failure", F.when(is_unreadable, F.col(order_by[-1])))
    return get_latest_records(fetches, [*key, "failure"], order_by).drop("failure")


def split_fetches(
    fetches: DataFrame,
    key: Sequence[str] = DOCUMENT_KEY,
    order_by: Sequence[str] = FETCH_ORDER,
    keep_bodies: bool = False,
) -> FetchSplit:
    """Split the output of `deduplicate_fetches` into readable and unreadable fetches, materialized for reuse."""
    deduplicated = materialize(deduplicate_fetches(fetches, key, order_by, keep_bodies))
    return FetchSplit(
        deduplicated.filter("readable"), deduplicated.filter("NOT readable")
    )
