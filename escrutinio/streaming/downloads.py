"""Streaming jobs that track the latest result documents and download health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, run_concurrently
from escrutinio.functions.numbers import period_start, share, total
from escrutinio.operators.documents import has_overlong_entries, result_fetches
from escrutinio.operators.groups import key_pushdown_filter
from escrutinio.operators.versions import DOCUMENT_KEY, FETCH_ORDER, split_fetches
from escrutinio.sinks.quarantine import rejects
from escrutinio.sinks.stored_table import StoredTable
from escrutinio.sources.tables import read_stream
from escrutinio.streaming.runner import (
    get_quarantine_store,
    run_stream,
    repartition_batch,
)


def get_documents_store(spark: SparkSession, output: str) -> StoredTable:
    """Return the store of current documents, including their bodies, at `<output>/documents`."""
    schema = "ronda string, address string, fetch_id bigint, fetched_at timestamp, n_lines int, body string"
    return StoredTable(
        spark, f"{output}/documents", schema, DOCUMENT_KEY, newest_by=FETCH_ORDER
    )


def stream_current_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest readable version of every result document.

    The stored table resolves each key to its latest version, so batches are stateless, need no lookup
    of existing rows, and never hold bodies in executor memory between batches.
    """
    output = resolve_output_dir(spark, output)
    documents = get_documents_store(spark, output)
    quarantine = get_quarantine_store(spark, output)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        fetches = split_fetches(
            result_fetches(repartition_batch(batch)).drop("labels", "entries"),
            keep_bodies=True,
        )
        run_concurrently(
            spark,
            lambda: documents.commit(fetches.current, batch_id),
            lambda: quarantine.commit(
                rejects(fetches.unreadable, "result_docs"), batch_id
            ),
        )

    downloads = read_stream(spark, data_dir, "result_docs", files_per_batch)
    run_stream(downloads.writeStream.foreachBatch(upsert_batch), output, every)
    return documents.read().drop("body")


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain download counts and the failure rate per 15-minute window in `<output>/health`.

    No Spark streaming state is used. Each batch is deduplicated against the fetch ids in `<output>/seen`,
    reading only its own windows, so late or redelivered downloads are counted exactly once.
    """
    output = resolve_output_dir(spark, output)
    # Parquet page skipping works on numeric columns, but not on Spark's default timestamp encoding.
    window_key = ["micros", "ronda"]
    count_columns = ["n_fetches", "n_unreadable", "n_overlong"]
    common_fields = ", ".join(
        ["micros bigint, ronda string", *(f"{name} bigint" for name in count_columns)]
    )
    seen = StoredTable(
        spark, f"{output}/seen", f"{common_fields}, fetch_id bigint", sorted_by="micros"
    )
    health_schema = f"{common_fields}, window_start timestamp, failure_rate double"
    health = StoredTable(
        spark, f"{output}/health", health_schema, window_key, sorted_by="micros"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        flags = (
            F.lit(True),
            ~F.col("readable"),
            F.col("readable") & has_overlong_entries(),
        )
        fetches = result_fetches(repartition_batch(batch)).select(
            F.unix_micros(period_start("fetched_at", 15)).alias("micros"),
            "ronda",
            "fetch_id",
            *(
                flag.cast("bigint").alias(name)
                for name, flag in zip(count_columns, flags)
            ),
        )
        incoming = materialize(fetches.distinct())
        window_filter = key_pushdown_filter(incoming.select("micros"))
        new_fetches = seen.commit(
            incoming.join(seen.read(batch_id, window_filter), "fetch_id", "left_anti"),
            batch_id,
        )
        existing = health.read(batch_id, window_filter).join(
            new_fetches.select(*window_key).distinct(), window_key, "left_semi"
        )
        combined = new_fetches.unionByName(existing, allowMissingColumns=True)
        totals = combined.groupBy(*window_key).agg(
            *(total(name).alias(name) for name in count_columns)
        )
        derived = {
            "window_start": F.timestamp_micros("micros"),
            "failure_rate": share("n_unreadable", "n_fetches"),
        }
        health.commit(totals.withColumns(derived), batch_id)

    downloads = read_stream(spark, data_dir, "result_docs", files_per_batch)
    run_stream(downloads.writeStream.foreachBatch(process_batch), output, every)
    return health.read().select("ronda", "window_start", *count_columns, "failure_rate")
