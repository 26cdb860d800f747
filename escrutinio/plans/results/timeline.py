"""Vote count history across election night and subsequent corrections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir
from escrutinio.functions.numbers import period_start, share, total
from escrutinio.operators.documents import (
    candidate_tally_lines,
    deduplicated_tally,
    table_tallies,
)
from escrutinio.operators.versions import FETCH_ORDER, get_latest_records
from escrutinio.sinks.stored_table import StoredTable
from escrutinio.sources.tables import read_documents

_TABLE_KEY = ["mesas_c", "ronda"]
_SERIES_KEY = [*_TABLE_KEY, "opcion"]


def _extract_tally_snapshots(result_docs: DataFrame, tally: Column) -> DataFrame:
    fetches = table_tallies(result_docs).filter("readable")
    return fetches.select(
        "ronda", F.col("code").alias("mesas_c"), *FETCH_ORDER, tally.alias("tally")
    )


def _drop_consecutive_duplicates(
    df: DataFrame, column: str, window: WindowSpec
) -> DataFrame:
    """Keep the first row of each window partition and any row whose `column` differs from the previous row."""
    value = F.struct(column)
    return df.withColumn("repeats", F.lag(value).over(window).eqNullSafe(value)).filter(
        "NOT repeats"
    )


def build_count_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of vote counts per polling table and option.

    Consecutive duplicate tallies are first dropped within each minute to limit skew. This spreads a
    heavily polled table across many tasks, so little more than its changes reaches the final window.
    """
    minute_window = Window.partitionBy(
        *_TABLE_KEY, period_start("fetched_at", 1)
    ).orderBy(*FETCH_ORDER)
    counts = _drop_consecutive_duplicates(snapshots, "tally", minute_window).select(
        *_TABLE_KEY, *FETCH_ORDER, F.inline("tally")
    )
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy(*FETCH_ORDER)
    return _drop_consecutive_duplicates(counts, "votos", series_window).select(
        "ronda",
        "mesas_c",
        "opcion",
        F.row_number().over(series_window).alias("version"),
        "votos",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(series_window).alias("valid_to"),
    )


def get_history_store(spark: SparkSession, output: str) -> StoredTable:
    """Return the table at `<output>/history` that `merge_history` maintains."""
    schema = """ronda string, mesas_c string, opcion string, version int, votos bigint,
        valid_from timestamp, valid_to timestamp"""
    return StoredTable(spark, f"{output}/history", schema, _TABLE_KEY)


def merge_history(result_docs: DataFrame, output: str) -> DataFrame:
    """Merge fetches, including late or duplicate ones, into the stored history and return the full history.

    A late fetch can split a validity interval, so snapshots are also stored and used to rebuild the
    history of only the affected polling tables. Snapshots are committed last, so an interrupted merge
    is fully reprocessed on the next run.
    """
    spark = result_docs.sparkSession
    schema = """ronda string, mesas_c string, fetched_at timestamp, fetch_id bigint,
        tally array<struct<opcion: string, votos: bigint>>"""
    snapshot_store = StoredTable(spark, f"{output}/readings", schema)
    history_store = get_history_store(spark, output)
    existing_snapshots = snapshot_store.read()
    new_snapshots = materialize(
        _extract_tally_snapshots(result_docs, deduplicated_tally())
        .distinct()
        .join(existing_snapshots, "fetch_id", "left_anti")
    )
    affected_snapshots = existing_snapshots.join(
        new_snapshots.select(*_TABLE_KEY).distinct(), _TABLE_KEY, "left_semi"
    )
    history_store.commit(
        build_count_history(new_snapshots.unionByName(affected_snapshots))
    )
    snapshot_store.commit(new_snapshots)
    return history_store.read()


def result_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every count published for each polling table, with its version number and validity interval."""
    return merge_history(
        read_documents(spark, data_dir, "result_docs"),
        resolve_output_dir(spark, output),
    )


def count_progress(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Compute each candidate's national total at the end of every `minutes`-long interval that has data.

    A polling table's latest snapshot in an interval is added at the interval's end and subtracted when
    superseded. Running sums of these deltas give all totals without joining polling tables to timestamps.
    """
    snapshots = _extract_tally_snapshots(
        read_documents(spark, data_dir, "result_docs"), candidate_tally_lines()
    )
    snapshots = materialize(
        snapshots.withColumn("as_of", period_start("fetched_at", minutes, ahead=1))
    )
    replaced_at = F.lead("as_of").over(Window.partitionBy(*_TABLE_KEY).orderBy("as_of"))
    latest_snapshots = get_latest_records(snapshots, [*_TABLE_KEY, "as_of"]).withColumn(
        "replaced_at", replaced_at
    )
    signed_tallies = latest_snapshots.selectExpr(
        "ronda", "tally", "stack(2, as_of, 1, replaced_at, -1) AS (as_of, sign)"
    )

    # Append a sentinel entry with a null `opcion` to count polling tables in the same aggregation.
    tally_with_sentinel = F.array_append(
        "tally", F.expr("struct(string(null) AS opcion, 1L AS votos)")
    )
    deltas = (
        signed_tallies.filter("as_of IS NOT NULL")
        .select("ronda", "as_of", "sign", F.inline(tally_with_sentinel))
        .groupBy("ronda", "as_of", "opcion")
        .agg(total(F.expr("sign * votos")).alias("step"))
    )
    deltas = materialize(deltas)

    def running_total(*keys: str) -> Column:
        return F.sum(F.zeroifnull("step")).over(
            Window.partitionBy(*keys).orderBy("as_of")
        )

    table_counts = deltas.filter("opcion IS NULL").select(
        "ronda", "as_of", running_total("ronda").alias("n_tables")
    )
    candidates = snapshots.select(
        "ronda", F.explode("tally.opcion").alias("opcion")
    ).distinct()
    totals = (
        table_counts.join(candidates, "ronda")
        .join(deltas, ["ronda", "as_of", "opcion"], "left")
        .select(
            "ronda",
            "as_of",
            "opcion",
            running_total("ronda", "opcion").alias("votos"),
            "n_tables",
        )
    )
    return totals.withColumn(
        "share",
        share("votos", F.sum("votos").over(Window.partitionBy("ronda", "as_of"))),
    )
