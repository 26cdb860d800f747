"""Start a checkpointed streaming query and wait for it to terminate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from escrutinio.sinks.quarantine import QUARANTINE_SCHEMA
from escrutinio.sinks.stored_table import StoredTable


def run_stream(
    writer: DataStreamWriter, output: str, trigger_interval: str | None = None
) -> None:
    """Run a stream checkpointed at `<output>/progress`, over the available data or indefinitely at an interval."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{output}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def repartition_batch(batch: DataFrame) -> DataFrame:
    """Rebalance a batch by data size before parsing, unless it already has more partitions than cores."""
    needs_rebalance = (
        batch.rdd.getNumPartitions()
        <= batch.sparkSession.sparkContext.defaultParallelism
    )
    return batch.hint("rebalance") if needs_rebalance else batch


def get_quarantine_store(spark: SparkSession, output: str) -> StoredTable:
    """Return a stream's quarantine store at `<output>/quarantine`. Items are deduplicated by key."""
    key_columns = ("source", "ronda", "kind", "origin", "item_id")
    return StoredTable(spark, f"{output}/quarantine", QUARANTINE_SCHEMA, key_columns)
