"""Ingest unit files, vote rows and turnout rows as they land."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, run_concurrently
from escrutinio.functions.numbers import total
from escrutinio.functions.text import count_of
from escrutinio.operators.cleaning import RULES, clean
from escrutinio.operators.hierarchy import TREE_KEY
from escrutinio.operators.landing import FILE_KEY, PATH, file_rows, votes_or_voters
from escrutinio.operators.turnout_join import TABLE_KEY
from escrutinio.sinks.quarantine import get_damaged_files
from escrutinio.sinks.stored_table import StoredTable
from escrutinio.sources.csv_files import parse_csv_files
from escrutinio.sources.tables import read_stream, build_string_schema
from escrutinio.streaming.runner import (
    get_quarantine_store,
    run_stream,
    repartition_batch,
)
from escrutinio.vocabulary import FIELD_LABELS, PRESIDENT, TURNOUT

_MICROS_PER_HOUR = 3_600_000_000


def get_records_store(spark: SparkSession, output: str) -> StoredTable:
    """Return the store of cleaned unit file records at `<output>/records`, partitioned by ronda and election.

    The hierarchy path and known fields are columns; any extra fields are kept in `labels` and `cells`.
    """
    schema = f"""{build_string_schema(*FILE_KEY, *PATH, *FIELD_LABELS)},
        pos int, labels array<string>, cells array<string>, tipo_mesa string, reg_cod int"""
    return StoredTable(spark, f"{output}/records", schema, partition_by=TREE_KEY)


def stream_unit_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean and append each unit file exactly once, then aggregate the ingested records by comuna.

    `total` is the sum of votes for presidential records, or of voters for turnout records.
    """
    output = resolve_output_dir(spark, output)
    records = get_records_store(spark, output)
    quarantine = get_quarantine_store(spark, output)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        files = materialize(
            parse_csv_files(
                repartition_batch(batch).filter(F.col("election").isin(*RULES))
            )
        )
        rows = file_rows(files, *PATH, *FIELD_LABELS)
        cleaned = (
            clean(rows.filter(F.col("election") == election), election)
            for election in RULES
        )
        run_concurrently(
            spark,
            lambda: records.commit(reduce(DataFrame.union, cleaned), batch_id),
            lambda: quarantine.commit(get_damaged_files(files), batch_id),
        )

    input_stream = read_stream(spark, data_dir, "unit_files", files_per_batch)
    run_stream(input_stream.writeStream.foreachBatch(append_batch), output, every)
    comuna_key = [*TREE_KEY, "comunas_c"]
    return (
        records.read()
        .groupBy(*comuna_key, "file_name")
        .agg(F.count("*").alias("n_records"), total(votes_or_voters()).alias("total"))
        .groupBy(*comuna_key)
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_records").alias("n_records"),
            F.sum("total").alias("total"),
        )
    )


def _union_join_inputs(vote_rows: DataFrame, turnout_rows: DataFrame) -> DataFrame:
    """Clean and union the joinable rows; `amount` holds votes for result rows and electors for turnout rows."""
    results = clean(vote_rows, PRESIDENT).withColumns(
        {
            "is_result": F.lit(True),
            "mesa": F.col("mesas_d"),
            "amount": count_of("votos"),
        }
    )
    turnout = clean(turnout_rows, TURNOUT).withColumns(
        {"is_result": F.lit(False), "amount": count_of("total_electores")}
    )
    rows = results.unionByName(turnout, allowMissingColumns=True).filter(
        "mesa IS NOT NULL"
    )
    # Parquet row group skipping works on numeric columns, but not on Spark's default timestamp encoding.
    landed_micros = F.unix_micros("landed_at").alias("micros")
    return rows.select(
        "is_result", "row_id", landed_micros, *TABLE_KEY, "mesas_c", "opcion", "amount"
    )


def _find_new_pairs(
    incoming: DataFrame, existing: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Join result and turnout rows at most `tolerance_micros` apart, keeping pairs with at least one new row."""
    lower_bound, upper_bound = incoming.agg(
        F.min("micros") - tolerance_micros, F.max("micros") + tolerance_micros
    ).first()
    existing_in_range = existing.filter(
        F.col("micros").between(lower_bound, upper_bound)
    )
    join_candidates = existing_in_range.join(
        incoming.select(*TABLE_KEY).distinct(), list(TABLE_KEY), "left_semi"
    )
    rows = (
        incoming.withColumn("is_new", F.lit(True))
        .unionByName(join_candidates.withColumn("is_new", F.lit(False)))
        .groupBy(*incoming.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    turnout = rows.filter("NOT is_result").selectExpr(
        *TABLE_KEY, "struct(row_id, micros, amount, is_new) AS roll"
    )
    return (
        rows.filter("is_result")
        .join(turnout, list(TABLE_KEY))
        .filter(
            f"(is_new OR roll.is_new) AND abs(micros - roll.micros) <= {tolerance_micros}"
        )
        .selectExpr(
            "*",
            "roll.row_id AS turnout_row_id",
            "amount AS votos",
            "roll.amount AS total_electores",
        )
    )


def stream_turnout_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    hours: int = 12,
) -> DataFrame:
    """Join each polling table's result and turnout rows that landed at most `hours` apart, into `<output>/pairs`.

    Either side may arrive first and arbitrarily late, so no watermark could evict a stream-stream join's
    state. The rows are stored in `<output>/rows` instead of executor memory. Each batch reads back the
    rows for its own time range and polling tables, and joins them with adaptive skew handling.
    """
    output = resolve_output_dir(spark, output)
    input_stream = _union_join_inputs(
        read_stream(spark, data_dir, "vote_rows", files_per_batch),
        read_stream(spark, data_dir, "turnout_rows", files_per_batch),
    )
    join_state = StoredTable(spark, f"{output}/rows", input_stream.schema.toDDL())
    pair_schema = """row_id bigint, turnout_row_id bigint, ronda string, mesas_c string, opcion string,
        votos bigint, total_electores bigint"""
    pairs = StoredTable(spark, f"{output}/pairs", pair_schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = join_state.commit(batch, batch_id)
        pairs.commit(
            _find_new_pairs(
                incoming, join_state.read(before=batch_id), hours * _MICROS_PER_HOUR
            ),
            batch_id,
        )

    run_stream(input_stream.writeStream.foreachBatch(append_batch), output, every)
    return pairs.read()
