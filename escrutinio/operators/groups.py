"""Joins and grouped operations for large inputs and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def broadcast_if_small(keys_df: DataFrame, bound: int = 10_000) -> DataFrame:
    """Return the join keys, with a broadcast hint if their actual row count is at most `bound`.

    Spark overestimates the size of a small key set derived from a large table. It would shuffle the
    entire other side before adaptive execution corrected the estimate.
    """
    head = keys_df.limit(bound + 1).toArrow()
    return (
        F.broadcast(keys_df.sparkSession.createDataFrame(head, keys_df.schema))
        if len(head) <= bound
        else keys_df
    )


def key_pushdown_filter(keys_df: DataFrame, bound: int = 500) -> Column:
    """Build a predicate matching a superset of the values in single-column `keys_df`; follow it with an exact join.

    Up to `bound` values are inlined in an IN list so that Parquet can skip pages. A longer list would prune little.
    """
    (key_column,) = keys_df.columns
    values = [value for (value,) in keys_df.distinct().limit(bound + 1).collect()]
    return (
        F.col(key_column).isin(values)
        if len(values) <= bound and None not in values
        else F.lit(True)
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input whose size Spark greatly underestimates, such as parsed or exploded rows."""
    return df.hint("merge")


def join_tiles(
    left: DataFrame, right: DataFrame, tile_keys: Sequence[str]
) -> DataFrame:
    """Join large groups that were split into tiles, for work that is compute-heavy relative to its input size.

    Adaptive execution coalesces by bytes and would put all tiles in one task, so the partition count is fixed.
    """
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(n_partitions, *tile_keys).join(
        disable_broadcast(right), list(tile_keys)
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a summary with one or a few rows per key, using null-safe key equality.

    Adaptive execution splits a skewed key only when both sides come directly from a shuffle. Joining
    on the keys packed in a struct keeps Spark from fusing the summary's aggregation into the join.
    """
    keyed_summary = summary.withColumn("summary_key", F.struct(*keys)).drop(*keys)
    return df.join(keyed_summary, F.struct(*keys) == F.col("summary_key"), how).drop(
        "summary_key"
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row with a join. A window would process each group in a single task."""
    totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_summary(df, totals, keys)


def with_rank(
    df: DataFrame, keys: Sequence[str], bucket: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based `rank` within its group, and the `group_size`.

    `bucket` splits a group into ranges and must be non-decreasing in `order_by`. Rows are sorted
    only within a bucket, and their ranks are offset by the sizes of the preceding buckets.
    """
    bucketed = df.withColumn("band", bucket)
    group_window = Window.partitionBy(*keys)
    bucket_stats = bucketed.groupBy(*keys, "band").count()
    bucket_stats = bucket_stats.select(
        *keys,
        "band",
        (F.sum("count").over(group_window.orderBy("band")) - F.col("count")).alias(
            "rows_before"
        ),
        F.sum("count").over(group_window).alias("group_size"),
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*keys, "band").orderBy(*order_by)
    )
    rank = F.col("rows_before") + rank_in_bucket
    return bucketed.join(bucket_stats, [*keys, "band"]).select(
        *df.columns, rank.alias("rank"), "group_size"
    )


def lower_median(df: DataFrame, column: str, bins: int = 4_096) -> int | None:
    """Return the exact lower median (rank ceil(n/2)) of an integer column, or None if there are no rows.

    Each pass builds an equal-width histogram and narrows the range to the bin containing the target
    rank, which avoids sorting or collecting the values in a single task.
    """
    value = F.col(column)
    stats = [F.count(value), F.min(value), F.max(value)]
    count, low, high = df.agg(*stats).first()
    rank = (count + 1) // 2
    while low != high:
        bin_index = F.expr(f"({column} - {low}L) DIV {(high - low) // bins + 1}L")
        for _, count, low, high in sorted(
            df.filter(value.between(low, high)).groupBy(bin_index).agg(*stats).collect()
        ):
            if rank <= count:
                break
            rank -= count
    return low
