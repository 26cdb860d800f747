"""Aggregate council results from candidate votes per polling table and reconcile them with published values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrutinio.functions.numbers import array_sum, share, total
from escrutinio.functions.text import count_of
from escrutinio.operators.groups import disable_broadcast
from escrutinio.operators.legacy import legacy_fetches, pact_candidates, runners_of
from escrutinio.operators.versions import current
from escrutinio.plans.inputs import build_election_scope, read_hierarchy
from escrutinio.sources.tables import read_documents
from escrutinio.vocabulary import COMUNA, COUNCIL, TABLE

_COMUNA_KEY = ["ronda", "cod_com"]
_ELECTED_MARK = "*"


def _sum_candidate_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each named candidate's `votos` by comuna; `marked` is true if any table flags them as elected."""
    paths = read_hierarchy(spark, data_dir, build_election_scope(COUNCIL)).paths(
        TABLE, top=COMUNA
    )
    tables = paths.selectExpr("ronda", "comunas_c AS cod_com", "mesas_c").distinct()
    fetches = legacy_fetches(read_documents(spark, data_dir, "legacy_docs"), COUNCIL)
    table_key = ["mesas_c", "ronda"]
    documents = current(fetches.withColumn("runners", pact_candidates()), table_key)
    return (
        tables.join(disable_broadcast(documents), table_key)
        .select(*_COMUNA_KEY, F.inline("runners"))
        .dropna(subset=["pacto", "nombre"])
        .groupBy(*_COMUNA_KEY, "pacto", "nombre")
        .agg(
            total(count_of("votos")).alias("votos"),
            F.bool_or(F.col("mark").eqNullSafe(_ELECTED_MARK)).alias("marked"),
        )
    )


def council_pact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum council votes by comuna and pact, ignoring the site's published subtotals."""
    pact_totals = (
        _sum_candidate_votes(spark, data_dir)
        .repartition(*_COMUNA_KEY)
        .groupBy(*_COMUNA_KEY, "pacto")
        .agg(
            F.sum("votos").alias("votos"),
            F.count("*").alias("n_runners"),
            F.count_if("marked").alias("n_marked"),
        )
    )
    return pact_totals.withColumn(
        "share", share("votos", F.sum("votos").over(Window.partitionBy(*_COMUNA_KEY)))
    )


def council_pact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each pact's published total at each polling table with the sum of its candidates' votes.

    The exports omit pact totals, so a mismatch indicates votes that are missing from them.
    """

    def parse_pact(pact: Column, pos: Column) -> Column:
        return F.struct(
            pos.alias("pos"),
            pact["a"].alias("pacto"),
            count_of(pact["c"]).alias("printed"),
            F.transform(
                runners_of(pact), lambda candidate: count_of(candidate["votos"])
            ).alias("votes"),
        )

    fetches = legacy_fetches(read_documents(spark, data_dir, "legacy_docs"), COUNCIL)
    return (
        current(fetches.withColumn("pacts", F.transform("doc.data", parse_pact)))
        .select("ronda", "mesas_c", F.inline("pacts"))
        .withColumns({"n_runners": F.size("votes"), "summed": array_sum("votes")})
        .withColumn("agrees", F.col("printed") == F.col("summed"))
        .drop("votes")
    )


def allocate_seats(candidates: DataFrame) -> DataFrame:
    """Add a `wins` flag using the D'Hondt method, with one seat per `marked` candidate in each comuna.

    A pact's k-th candidate gets the quotient of the pact's votes divided by k, and the highest
    quotients win, so no iteration is needed. Quotients are compared by integer part and then by
    fractional part, which keeps them exact for totals beyond double precision. Each window
    partition holds at most one comuna's candidates.
    """
    comuna_window = Window.partitionBy(*_COMUNA_KEY)
    pact_window = Window.partitionBy(*_COMUNA_KEY, "pacto")
    with_divisors = candidates.withColumn(
        "seats", F.count_if("marked").over(comuna_window)
    ).withColumns(
        {
            "pact_votes": F.sum("votos").over(pact_window),
            "divisor": F.row_number().over(
                pact_window.orderBy(F.desc("votos"), "nombre")
            ),
        }
    )
    integer_part = F.expr("pact_votes DIV divisor")
    fractional_part = F.expr("(pact_votes % divisor) / divisor")
    quotient_window = comuna_window.orderBy(
        integer_part.desc(),
        fractional_part.desc(),
        F.desc("pact_votes"),
        "pacto",
        "divisor",
    )
    return with_divisors.select(
        *candidates.columns,
        (F.row_number().over(quotient_window) <= F.col("seats")).alias("wins")
    )


def council_seat_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute council seat winners alongside the published flags, which may come from an early count."""
    return allocate_seats(_sum_candidate_votes(spark, data_dir))
