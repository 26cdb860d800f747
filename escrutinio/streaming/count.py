"""Track the vote count as polling table documents arrive. The hierarchy lists are a static input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, staged, run_concurrently
from escrutinio.functions.numbers import total
from escrutinio.operators.documents import candidate_votes, table_tallies
from escrutinio.operators.groups import key_pushdown_filter
from escrutinio.operators.versions import FETCH_ORDER, split_fetches
from escrutinio.plans.inputs import build_election_scope, read_hierarchy
from escrutinio.sinks.quarantine import rejects
from escrutinio.sinks.stored_table import StoredTable
from escrutinio.sources.tables import read_stream
from escrutinio.streaming.runner import (
    get_quarantine_store,
    run_stream,
    repartition_batch,
)
from escrutinio.vocabulary import PRESIDENT, TABLE

_TABLE_KEY = ["mesas_c", "ronda"]
_TABLE_REGION_KEY = [*_TABLE_KEY, "regiones_c"]
_PLACE_KEY = ["ronda", "locales_c"]
_TABLE_PLACE_KEY = [*_TABLE_KEY, "locales_c"]
_TALLY_SCHEMA = "array<struct<opcion: string, votos: bigint>>"


def _find_tally_updates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming tallies that are new or supersede a stored one, with the previous tally in `replaced`."""
    previous = existing.select(
        *_TABLE_REGION_KEY,
        F.struct(*FETCH_ORDER).alias("stood"),
        F.col("tally").alias("replaced"),
    )
    is_newer = F.col("stood").isNull() | (F.struct(*FETCH_ORDER) > F.col("stood"))
    return incoming.join(previous, _TABLE_REGION_KEY, "left").filter(is_newer)


def _apply_tally_updates(totals: DataFrame, updates: DataFrame) -> DataFrame:
    """Update the totals by adding each new tally and subtracting the one it replaced."""
    group_keys = ["ronda", "regiones_c", "opcion"]
    deltas = (
        updates.selectExpr(
            "ronda", "regiones_c", "stack(2, tally, 1, replaced, -1) AS (lines, sign)"
        )
        .select("*", F.posexplode("lines"))
        .selectExpr(
            "ronda",
            "regiones_c",
            "col.opcion",
            "sign * col.votos AS votos",
            "if(array_position(lines.opcion, col.opcion) = pos + 1, sign, 0) AS n_tables",
        )
    )
    aggregations = (total(metric).alias(metric) for metric in ("votos", "n_tables"))
    updated_totals = deltas.unionByName(totals).groupBy(*group_keys).agg(*aggregations)
    return updated_totals.filter("n_tables > 0")


def stream_live_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each region's vote totals in `<output>/totals`; a corrected tally replaces the earlier one.

    `<output>/tables` holds the latest tally for each polling table. Each batch reads both stores as
    they were before that batch, so replaying it after a restart is idempotent. A small batch looks up
    only its own polling tables.
    """
    output = resolve_output_dir(spark, output)
    paths = read_hierarchy(spark, data_dir, build_election_scope(PRESIDENT)).paths(
        TABLE
    )
    region_lookup = staged(
        paths.select(*_TABLE_REGION_KEY).distinct(), sorted_by="mesas_c"
    )
    tallies_schema = f"""ronda string, regiones_c string, mesas_c string, fetched_at timestamp, fetch_id bigint,
        tally {_TALLY_SCHEMA}, replaced {_TALLY_SCHEMA}"""
    tallies = StoredTable(
        spark,
        f"{output}/tables",
        tallies_schema,
        _TABLE_REGION_KEY,
        sorted_by="mesas_c",
    )
    totals_schema = (
        "ronda string, regiones_c string, opcion string, votos bigint, n_tables bigint"
    )
    totals = StoredTable(spark, f"{output}/totals", totals_schema)
    quarantine = get_quarantine_store(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        fetches = split_fetches(
            table_tallies(repartition_batch(batch)).withColumnRenamed(
                "code", "mesas_c"
            ),
            _TABLE_KEY,
        )
        table_filter = key_pushdown_filter(fetches.current.select("mesas_c"))
        incoming = region_lookup.filter(table_filter).join(fetches.current, _TABLE_KEY)
        updates, _ = run_concurrently(
            spark,
            lambda: tallies.commit(
                _find_tally_updates(incoming, tallies.read(batch_id, table_filter)),
                batch_id,
            ),
            lambda: quarantine.commit(
                rejects(fetches.unreadable, "result_docs"), batch_id
            ),
        )
        totals.replace(
            _apply_tally_updates(totals.read(before=batch_id), updates), batch_id
        )

    downloads = read_stream(spark, data_dir, "result_docs", files_per_batch)
    run_stream(downloads.writeStream.foreachBatch(process_batch), output, every)
    return totals.read()


def _compute_place_status(polling_tables: DataFrame, reports: DataFrame) -> DataFrame:
    n_tables = F.count("*")
    n_reported = F.count("reported_at")
    return (
        polling_tables.join(reports, _TABLE_PLACE_KEY, "left")
        .groupBy(*_PLACE_KEY)
        .agg(
            n_tables.alias("n_tables"),
            n_reported.alias("n_reported"),
            F.min("reported_at").alias("first_at"),
            F.when(n_reported == n_tables, F.max("reported_at")).alias("completed_at"),
        )
    )


def stream_place_completion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each polling place's number of reported tables and completion time in `<output>/status`.

    A polling table's report time is that of its earliest document with candidate votes. Each batch upserts
    only the affected places, and a small batch reads only those. On startup, only changed places are written.
    """
    output = resolve_output_dir(spark, output)
    nodes = read_hierarchy(
        spark, data_dir, build_election_scope(PRESIDENT) & (F.col("level") == TABLE)
    ).nodes
    polling_tables = nodes.selectExpr(
        "ronda", "parent_code AS locales_c", "code AS mesas_c"
    )
    report_schema = (
        "ronda string, locales_c string, mesas_c string, reported_at timestamp"
    )
    reports = StoredTable(
        spark,
        f"{output}/reports",
        report_schema,
        _TABLE_PLACE_KEY,
        sorted_by="locales_c",
    )
    status_schema = """ronda string, locales_c string, n_tables bigint, n_reported bigint,
        first_at timestamp, completed_at timestamp"""
    status = StoredTable(spark, f"{output}/status", status_schema, _PLACE_KEY)
    lookup_by_table, lookup_by_place, _ = run_concurrently(
        spark,
        lambda: staged(polling_tables, sorted_by="mesas_c"),
        lambda: staged(polling_tables, sorted_by="locales_c"),
        lambda: status.commit(
            _compute_place_status(polling_tables, reports.read()).subtract(
                status.read()
            )
        ),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tallies_with_votes = table_tallies(repartition_batch(batch)).filter(
            F.col("readable") & (candidate_votes() > 0)
        )
        grouped_by_table = tallies_with_votes.groupBy(
            F.col("code").alias("mesas_c"), "ronda"
        )
        earliest = materialize(
            grouped_by_table.agg(F.min("fetched_at").alias("reported_at"))
        )
        incoming = lookup_by_table.filter(
            key_pushdown_filter(earliest.select("mesas_c"))
        ).join(earliest, _TABLE_KEY)
        place_filter = key_pushdown_filter(incoming.select("locales_c"))
        existing = reports.read(batch_id, place_filter).withColumnRenamed(
            "reported_at", "stood"
        )
        updates = incoming.join(existing, _TABLE_PLACE_KEY, "left").filter(
            "stood IS NULL OR reported_at < stood"
        )
        affected_places = lookup_by_place.filter(place_filter).join(
            reports.commit(updates, batch_id), _PLACE_KEY, "left_semi"
        )
        status.commit(
            _compute_place_status(affected_places, reports.read(only=place_filter))
        )

    downloads = read_stream(spark, data_dir, "result_docs", files_per_batch)
    run_stream(downloads.writeStream.foreachBatch(process_batch), output, every)
    return status.read()
