"""Build a Spark session with settings tuned for this project's jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Documents are shuffled whole and compress well, so even a small partition holds many rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A document can reach 1 MB, so the default batch of 4,096 rows would not fit in a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Tables are partitioned by only a few rounds or levels, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit.

    These settings do not affect job results, so any session can be used instead.
    """
    builder = SparkSession.builder.appName("escrutinio").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
