"""Clean the stacked rows and join results with turnout. Duplicates and rows from earlier loads are retained."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir, run_concurrently
from escrutinio.functions.text import count_of
from escrutinio.operators.cleaning import clean
from escrutinio.operators.turnout_join import join_turnout
from escrutinio.sinks.exports import write_table
from escrutinio.sinks.join_report import write_join_check
from escrutinio.sources.tables import read_table
from escrutinio.vocabulary import PRESIDENT, TURNOUT


def _read_cleaned_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    results = read_table(spark, data_dir, "vote_rows")
    turnout = read_table(spark, data_dir, "turnout_rows")
    return clean(results, PRESIDENT), clean(turnout, TURNOUT)


def clean_stacked_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the cleaning rules to results and turnout, and write each to `<output>/cleaned/<election>`.

    Returns their union, where `amount` holds votes for result rows and electors for turnout rows.
    """
    output = resolve_output_dir(spark, output)
    writes = (
        partial(write_table, df, f"{output}/cleaned/{election}")
        for election, df in zip(
            (PRESIDENT, TURNOUT), _read_cleaned_rows(spark, data_dir)
        )
    )
    results, turnout = run_concurrently(spark, *writes)
    output_columns = [
        "election",
        "row_id",
        "ronda",
        "locales_c",
        "mesa",
        "opcion",
        "amount",
        "tipo_mesa",
        "reg_cod",
    ]
    results = results.withColumns(
        {
            "election": F.lit(PRESIDENT),
            "mesa": F.col("mesas_d"),
            "amount": count_of("votos"),
        }
    )
    turnout = turnout.withColumns(
        {
            "election": F.lit(TURNOUT),
            "opcion": F.lit(None),
            "amount": count_of("total_electores"),
        }
    )
    return results.select(*output_columns).union(turnout.select(*output_columns))


def stacked_turnout_join(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Join results with each polling table's elector count and write them to `<output>/joined`.

    Also writes the same validation report as `join_check`.
    """
    output = resolve_output_dir(spark, output)
    results, turnout = _read_cleaned_rows(spark, data_dir)
    electors = turnout.withColumns(
        {
            "turnout_row_id": F.col("row_id"),
            "total_electores": count_of("total_electores"),
        }
    )
    joined = join_turnout(
        results.withColumn("votos", count_of("votos")),
        electors,
        "turnout_row_id",
        "total_electores",
    )
    table_columns = [
        "ronda",
        "comunas_c",
        "circ_electoral_c",
        "locales_c",
        "mesas_c",
        "mesas_d",
    ]
    joined = joined.select(
        "row_id", "turnout_row_id", *table_columns, "opcion", "votos", "total_electores"
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: write_table(joined, f"{output}/joined", ["ronda"]),
        lambda: write_join_check(results, turnout, output, strict),
    )
    return written_df


def join_check(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Report, per polling table, why joining results with turnout drops or duplicates rows.

    A round passes in `<output>/join_verdict` only if each of its result rows has exactly one match.
    If `strict` is set, a failing round raises `JoinMismatchError`.
    """
    match_counts = write_join_check(
        *_read_cleaned_rows(spark, data_dir), resolve_output_dir(spark, output), strict
    )
    return match_counts.filter("problem IS NOT NULL")
