"""Join results with turnout by polling table, and report rows that the join drops or duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.numbers import total

# Turnout is published without polling table codes, so the join key uses the polling place and exact label.
TABLE_KEY = ("locales_c", "mesa", "circ_electoral_c", "ronda")


def join_turnout(results: DataFrame, turnout: DataFrame, *columns: str) -> DataFrame:
    """Inner join results with turnout, adding `mesa` and the turnout `columns`; one row per matching pair."""
    return results.withColumn("mesa", F.col("mesas_d")).join(
        turnout.select(*TABLE_KEY, *columns), list(TABLE_KEY)
    )


def count_join_matches(results: DataFrame, turnout: DataFrame) -> DataFrame:
    """Count each polling table's rows in both inputs and in the join output, and flag any `problem`.

    Both inputs are counted in one aggregation, so the join itself is never run.
    """
    combined = results.withColumn("mesa", F.col("mesas_d")).select(
        *TABLE_KEY, F.lit(True).alias("is_result")
    )
    combined = combined.union(turnout.select(*TABLE_KEY, F.lit(False)))
    counts = combined.groupBy(*TABLE_KEY).agg(
        F.count_if("is_result").alias("n_results"),
        F.count_if(~F.col("is_result")).alias("n_turnout"),
    )
    has_null_label = F.col("mesa").isNull()
    n_results = F.col("n_results")
    n_turnout = F.col("n_turnout")
    problem = (
        F.when(has_null_label, "null_label")
        .when(n_turnout == 0, "no_turnout")
        .when(n_results == 0, "no_results")
        .when(n_turnout > 1, "many_turnout")
    )
    n_joined = F.when(has_null_label, 0).otherwise(n_results * n_turnout)
    return counts.withColumns({"problem": problem, "n_joined": n_joined}).select(
        "ronda",
        "circ_electoral_c",
        "locales_c",
        "mesa",
        "problem",
        "n_results",
        "n_turnout",
        "n_joined",
    )


def summarize_join_checks(counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_join_matches` by round.

    `rows_equal` only compares row counts, so dropped and duplicated rows can cancel out. `passed`
    means that every result row has exactly one match.
    """
    return (
        counts.groupBy("ronda")
        .agg(
            total("n_results").alias("n_results"),
            total("n_joined").alias("n_joined"),
            F.count_if(F.expr("n_joined < n_results")).alias("unmatched_tables"),
            F.count_if(F.expr("n_joined > n_results")).alias("multiplied_tables"),
        )
        .selectExpr(
            "*",
            "n_joined = n_results AS rows_equal",
            "unmatched_tables + multiplied_tables = 0 AS passed",
        )
    )
