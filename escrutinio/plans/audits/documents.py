"""Consistency checks within and across the published documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, run_concurrently
from escrutinio.functions.addresses import leaf_level
from escrutinio.functions.numbers import array_sum, total
from escrutinio.operators.documents import (
    candidate_tally_lines,
    first_vote_count,
    place_turnouts,
    table_tallies,
    with_tally,
)
from escrutinio.operators.groups import disable_broadcast
from escrutinio.operators.hierarchy import NODE_KEY
from escrutinio.operators.landing import UNIT_KEY
from escrutinio.operators.versions import current
from escrutinio.plans.inputs import build_election_scope, read_hierarchy, read_results
from escrutinio.sources.tables import read_documents
from escrutinio.vocabulary import (
    BLANK,
    COUNTRY,
    COUNTRY_CODE,
    LEVELS,
    PLACE,
    PRESIDENT,
    REGION,
    SPOILT,
    TABLE,
    TOTAL,
    TURNOUT,
    TURNOUT_TOTAL,
    UNIT,
    VALID,
    path_columns,
)


class HeaderMismatchError(ValueError):
    """Raised when the documents of a unit do not all have the same header."""


def header_consensus(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each unit's most frequent header and the number of documents that use it.

    A unit's documents can only be safely unioned by position when `n_headers` is 1. With `strict`,
    a unit with multiple headers raises `HeaderMismatchError`.
    """
    hierarchy = read_hierarchy(spark, data_dir)
    leaves = (
        hierarchy.leaves(hierarchy.listed(), REGION)
        .select(*NODE_KEY, f"{UNIT}_c")
        .distinct()
    )
    fetches = read_results(spark, data_dir, F.col("level") == leaf_level())
    documents = current(
        fetches.withColumn("header", F.array_join("labels", "|", "")), NODE_KEY[::-1]
    )
    header_counts = (
        leaves.join(documents, list(NODE_KEY[::-1]))
        .groupBy(*UNIT_KEY, "header")
        .count()
    )
    units = header_counts.groupBy(*UNIT_KEY).agg(
        F.sum("count").alias("n_documents"),
        F.count("*").alias("n_headers"),
        F.min_by("header", F.struct(-F.col("count"), "header")).alias("header"),
        F.max("count").alias("n_agreeing"),
    )
    if strict:
        units = materialize(units)
        if mismatch := units.filter("n_headers > 1").orderBy(*UNIT_KEY).first():
            unit_id = " ".join(mismatch[name] for name in UNIT_KEY)
            raise HeaderMismatchError(
                f"The documents of unit {unit_id} have {mismatch.n_headers} different headers"
            )
    return units


def _sum_votes_by_area(paths: DataFrame, tallies: DataFrame) -> DataFrame:
    """Aggregate votes over the distinct polling tables of each area into a `summed` column.

    Tables with the same set of paths, such as those of one place, are pre-aggregated before being rolled
    up to their areas. A table with multiple parents is grouped separately, so it counts once per area.
    """
    path_codes = F.struct(*(f"{level}_c" for level in LEVELS[:-1]))
    table_paths = paths.groupBy("mesas_c", "ronda").agg(
        F.sort_array(F.collect_set(path_codes)).alias("paths")
    )
    codes_by_level = [F.lit(COUNTRY), F.lit([COUNTRY_CODE])]
    codes_by_level += [
        expr
        for level in LEVELS[:-1]
        for expr in (F.lit(level), F.array_distinct(f"paths.{level}_c"))
    ]
    return (
        table_paths.join(
            tallies.selectExpr("ronda", "code AS mesas_c", "tally"),
            ["mesas_c", "ronda"],
        )
        .select("ronda", "paths", F.inline("tally"))
        .groupBy("ronda", "paths", "opcion")
        .agg(total("votos").alias("votos"))
        .select(
            "ronda",
            "opcion",
            "votos",
            F.explode(F.create_map(*codes_by_level)).alias("level", "codes"),
        )
        .withColumn("code", F.explode("codes"))
        .groupBy("ronda", "level", "code", "opcion")
        .agg(total("votos").alias("summed"))
    )


def published_totals_check(
    spark: SparkSession, data_dir: str, election: str = PRESIDENT
) -> DataFrame:
    """Reconcile each area's published totals, from place to country, with the sum of its polling tables."""
    scope = build_election_scope(election)
    fetches = with_tally(
        read_results(spark, data_dir, scope & F.col("level").isin(COUNTRY, *LEVELS))
    )
    area_key = ["ronda", "level", "code"]
    hierarchy, documents = run_concurrently(
        spark,
        lambda: read_hierarchy(spark, data_dir, scope),
        lambda: materialize(current(fetches).select(*area_key, "tally")),
    )
    table_docs = documents.filter(F.col("level") == TABLE)
    area_docs = documents.filter(F.col("level") != TABLE)

    # A national total covers all polling tables, regardless of the code it is published under.
    normalized_code = F.when(F.col("level") == COUNTRY, COUNTRY_CODE).otherwise(
        F.col("code")
    )
    areas = area_docs.select(*area_key, normalized_code.alias("covered"))
    summed = _sum_votes_by_area(hierarchy.paths(TABLE), table_docs).withColumnRenamed(
        "code", "covered"
    )
    summed = summed.join(areas, ["ronda", "level", "covered"]).selectExpr(
        *area_key, "opcion", "0L AS published", "summed"
    )
    published = area_docs.select(*area_key, F.inline("tally"))
    published = published.selectExpr(
        *area_key, "opcion", "votos AS published", "0L AS summed"
    )
    sum_exprs = (total(name).alias(name) for name in ("published", "summed"))
    totals = published.union(summed).groupBy(*area_key, "opcion").agg(*sum_exprs)
    return totals.withColumn("difference", F.expr("published - summed"))


def tally_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling table documents with missing or inconsistent vote counts.

    Candidate votes must sum to the valid votes, and valid, spoilt and blank votes must sum to the total.
    """
    summary_options = {"valid": VALID, "spoilt": SPOILT, "blank": BLANK, "total": TOTAL}
    summary_counts = {
        name: first_vote_count(option) for name, option in summary_options.items()
    }
    has_missing_votes = (F.size("candidates") == 0) | F.exists(
        "candidates", lambda line: line["votos"].isNull()
    )
    problem = (
        F.when(
            F.expr("uncounted OR valid + spoilt + blank + total IS NULL"), "incomplete"
        )
        .when(F.expr("candidate_sum != valid"), "valid_differs")
        .when(F.expr("valid + spoilt + blank != total"), "total_differs")
    )
    fetches = (
        table_tallies(read_documents(spark, data_dir, "result_docs"))
        .withColumn("candidates", candidate_tally_lines())
        .withColumns(
            {
                "candidate_sum": array_sum("candidates.votos"),
                "uncounted": has_missing_votes,
                **summary_counts,
            }
        )
    )
    tables = current(fetches).withColumnRenamed("code", "mesas_c")
    tables = tables.select(
        "ronda", "mesas_c", problem.alias("problem"), "candidate_sum", *summary_counts
    )
    return tables.filter("problem IS NOT NULL")


def place_turnout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each polling place's published turnout with the sum of its polling tables.

    The published values come from the document's first `TOTAL` line, which cleaning drops. `agrees` is
    null if either published count is missing. A place listed under two units is returned once for each.
    """
    total_lines = F.filter("turnout", lambda line: line["mesa"] == TURNOUT_TOTAL)
    table_lines = F.filter(
        "turnout", lambda line: ~line["mesa"].eqNullSafe(TURNOUT_TOTAL)
    )
    metrics = {
        name: F.col("published")[name]
        for name in ("total_electores", "total_votantes", "participacion")
    } | {
        "n_lines": F.size("tables").cast("bigint"),
        "summed_electores": array_sum("tables.total_electores"),
        "summed_votantes": array_sum("tables.total_votantes"),
    }
    place_key = ["locales_c", "ronda"]
    fetches = place_turnouts(read_documents(spark, data_dir, "result_docs"))
    fetches = fetches.withColumns(
        {"published": F.get(total_lines, 0), "tables": table_lines}
    ).withColumns(metrics)
    documents = current(fetches, place_key).select(*place_key, *metrics)
    totals_match = F.when(
        F.expr("total_electores IS NOT NULL AND total_votantes IS NOT NULL"),
        F.expr(
            "total_electores = summed_electores AND total_votantes = summed_votantes"
        ),
    )
    paths = read_hierarchy(spark, data_dir, build_election_scope(TURNOUT)).paths(PLACE)
    joined = paths.join(disable_broadcast(documents), place_key)
    return joined.select(
        "ronda", *path_columns(PLACE), *metrics, totals_match.alias("agrees")
    )
