"""Report the outstanding vote and whether it could change the leader."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrutinio.functions.numbers import total
from escrutinio.operators.documents import (
    candidate_tally_lines,
    place_turnouts,
    table_tallies,
)
from escrutinio.operators.groups import disable_broadcast
from escrutinio.operators.versions import current
from escrutinio.plans.inputs import build_election_scope, read_hierarchy
from escrutinio.sources.tables import read_documents
from escrutinio.vocabulary import (
    COMUNA,
    COUNTRY,
    COUNTRY_CODE,
    PRESIDENT,
    REGION,
    TABLE,
)

_TABLE_KEY = ["mesas_c", "ronda"]
_AREA_KEY = ["ronda", "level", "code"]
_PROGRESS_COLUMNS = ["n_tables", "n_pending", "n_unknown", "pending_electors"]


def _build_polling_tables(paths: DataFrame, result_docs: DataFrame) -> DataFrame:
    """Return one row per polling table, with its `areas` (codes by level) and maximum `electors` across places."""
    join_key = ["mesas_d", "locales_c", "ronda"]
    elector_counts = (
        current(place_turnouts(result_docs))
        .select("locales_c", "ronda", F.inline("turnout"))
        .select(F.col("mesa").alias("mesas_d"), "locales_c", "ronda", "total_electores")
        .groupBy(*join_key)
        .agg(F.max("total_electores").alias("electors"))
    )
    map_args = [
        arg
        for level in (REGION, COMUNA)
        for arg in (F.lit(level), F.sort_array(F.collect_set(f"{level}_c")))
    ]
    areas = F.map_entries(
        F.create_map(F.lit(COUNTRY), F.lit([COUNTRY_CODE]), *map_args)
    )
    by_table = paths.join(disable_broadcast(elector_counts), join_key, "left").groupBy(
        *_TABLE_KEY
    )
    return by_table.agg(areas.alias("areas"), F.max("electors").alias("electors"))


def _get_counted_tables(result_docs: DataFrame) -> DataFrame:
    """Return the `candidates` of each polling table whose current document has at least one candidate vote."""
    fetches = table_tallies(result_docs).withColumns(
        {"mesas_c": F.col("code"), "candidates": candidate_tally_lines()}
    )
    has_votes = F.exists("candidates", lambda line: line["votos"] > 0)
    return (
        current(fetches, _TABLE_KEY).filter(has_votes).select(*_TABLE_KEY, "candidates")
    )


def _aggregate_by_area(tables: DataFrame) -> DataFrame:
    """Sum `votos` by area and candidate, plus one row per area with a null `opcion` for the progress metrics.

    Polling tables that share the same areas are pre-aggregated before the areas are exploded.
    """
    sentinel_line = F.expr("array(struct(string(null) AS opcion, 0L AS votos))")
    is_sentinel = F.col("opcion").isNull()
    is_pending = F.col("pending")
    return (
        tables.withColumn("pending", F.col("candidates").isNull())
        .select(
            "*", F.inline(F.concat(sentinel_line, F.coalesce("candidates", F.array())))
        )
        .groupBy("ronda", "areas", "opcion")
        .agg(
            total("votos").alias("votos"),
            F.count_if(is_sentinel).alias("n_tables"),
            F.count_if(is_pending).alias("n_pending"),
            F.count_if(is_pending & F.col("electors").isNull()).alias("n_unknown"),
            total(F.when(is_pending, F.col("electors"))).alias("pending_electors"),
        )
        .select("*", F.inline("areas").alias("level", "codes"))
        .withColumn("code", F.explode("codes"))
        .groupBy(*_AREA_KEY, "opcion")
        .agg(*(total(name).alias(name) for name in ("votos", *_PROGRESS_COLUMNS)))
    )


def outstanding_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether uncounted polling tables could overturn the lead in each comuna, each region and the country.

    A table is pending until its current document has a candidate vote. Its elector count is looked up by table
    label in its polling place's turnout document; `n_unknown` counts the pending tables without one. An area
    is `decided` if `n_unknown` is 0 and the lead exceeds `pending_electors`. Ties are broken by name in
    ascending order. An area where every table is pending has no leader and a lead of 0. A table
    with multiple parents is counted once per area.
    """
    result_docs = read_documents(spark, data_dir, "result_docs")
    tables = _build_polling_tables(
        read_hierarchy(spark, data_dir, build_election_scope(PRESIDENT)).paths(TABLE),
        result_docs,
    )
    area_totals = _aggregate_by_area(
        tables.join(
            disable_broadcast(_get_counted_tables(result_docs)), _TABLE_KEY, "left"
        )
    )
    rank_window = Window.partitionBy(*_AREA_KEY).orderBy(
        F.desc("votos"), F.asc_nulls_last("opcion")
    )
    return (
        area_totals.withColumn("place", F.row_number().over(rank_window))
        .groupBy(*_AREA_KEY)
        .agg(
            *(total(name).alias(name) for name in _PROGRESS_COLUMNS),
            F.min_by("opcion", "place").alias("leader"),
            total(F.expr("CASE place WHEN 1 THEN votos WHEN 2 THEN -votos END")).alias(
                "lead_votes"
            ),
        )
        .withColumn(
            "decided", F.expr("n_unknown = 0 AND lead_votes > pending_electors")
        )
    )
