"""Export results by polling table in the layouts used by downstream consumers."""

from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, run_concurrently
from escrutinio.functions.columns import quoted
from escrutinio.functions.text import first_booth, region_number
from escrutinio.operators.labelled import unique_names
from escrutinio.operators.profiles import candidates_by_round
from escrutinio.operators.standing import get_latest_tallies
from escrutinio.plans.inputs import read_votes
from escrutinio.sinks.exports import write_table
from escrutinio.sources.tables import create_empty_table, read_table
from escrutinio.vocabulary import TOTAL, VALID

# Column headings of the official report.
REPORT_HEADINGS = {
    "nro_region": "Nro.Región",
    "region": "Región",
    "comuna": "Comuna",
    "circ_electoral": "Circ.Electoral",
    "local_nombre": "Local",
    "mesa": "Mesa",
    "mesas_fusionadas": "Mesas Fusionadas",
    "votos": "Votos TRICEL",
}


def fused_table_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    official_headings: bool = False,
) -> DataFrame:
    """Write the results to `<output>/report` in the official layout, partitioned by round.

    The layout identifies a polling table of merged booths by its first booth and also includes the full label.
    """
    report = (
        read_votes(spark, data_dir)
        .filter(~F.col("opcion").isin(VALID, TOTAL))
        .select(
            "ronda",
            "mesas_c",
            "opcion",
            region_number().alias("nro_region"),
            F.col("regiones_d").alias("region"),
            F.col("comunas_d").alias("comuna"),
            F.col("circ_electoral_d").alias("circ_electoral"),
            F.col("locales_d").alias("local_nombre"),
            first_booth("mesas_d").alias("mesa"),
            F.col("mesas_d").alias("mesas_fusionadas"),
            "votos",
        )
    )
    if official_headings:
        report = report.withColumnsRenamed(REPORT_HEADINGS)
    return write_table(report, f"{resolve_output_dir(spark, output)}/report", ["ronda"])


def table_vote_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reshape the results to one row per round and polling table, with an array of votes in ballot order.

    Also writes the same rows to `<output>/matrix/ronda=<ronda>` in wide format, with one column per candidate.
    """
    output, vote_rows = resolve_output_dir(spark, output), read_table(
        spark, data_dir, "vote_rows"
    )

    def export_round(ronda: str, candidates: list[str]) -> DataFrame:
        tallies = materialize(
            get_latest_tallies(vote_rows.filter(F.col("ronda") == ronda), candidates)
        )
        column_names = unique_names(candidates, ["ronda", "mesas_c", "spoilt", "blank"])
        vote_exprs = (
            f"votos[{i}] AS {quoted(name)}" for i, name in enumerate(column_names)
        )
        wide_df = tallies.selectExpr("mesas_c", *vote_exprs, "spoilt", "blank")
        write_table(wide_df, f"{output}/matrix/ronda={quote(ronda, safe='')}")
        return tallies.select(F.lit(ronda), "*")

    round_dfs = run_concurrently(
        spark,
        *(
            partial(export_round, *item)
            for item in candidates_by_round(vote_rows).items()
        ),
    )
    schema = (
        "ronda string, mesas_c string, votos array<bigint>, spoilt bigint, blank bigint"
    )
    return reduce(DataFrame.union, round_dfs, create_empty_table(spark, schema))
