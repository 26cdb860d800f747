"""Cluster utilities for shared storage, durable intermediate results and concurrent actions."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from escrutinio.file_system import create_temp_dir
from escrutinio.functions.columns import quoted

log = logging.getLogger(__name__)

_SETTINGS_LOCK = threading.Lock()

# Compressed bytes each task reads from files or from a shuffle under `small_tasks`.
_FILE_BYTES_PER_TASK = 16 * 2**20
_SHUFFLE_BYTES_PER_TASK = 8 * 2**20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on one machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="escrutinio-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a unique path under the checkpoint directory."""
    output_dir = (
        str(output)
        if output
        else f"{get_checkpoint_dir(spark)}/escrutinio-{uuid.uuid4().hex}"
    )
    log.info("Writing below %s", output_dir)
    return output_dir


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If callers overlap, only the one that changed the value restores it."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            with _SETTINGS_LOCK:
                spark.conf.set(name, previous_value)


def _capped_size_setting(
    spark: SparkSession, name: str, max_bytes: int
) -> tuple[str, str]:
    """Return the name and current value of a size config, with the value capped at `max_bytes`."""
    current_value = spark.conf.get(name)
    current_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            current_value
        )
    )
    return name, current_value if current_bytes <= max_bytes else str(max_bytes)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Use smaller partitions for actions in this context, for data that is much larger in memory than on disk.

    Spark sizes tasks by compressed bytes. Rows with low-cardinality names and codes need about 20x that to sort.
    """
    with (
        setting(
            spark,
            *_capped_size_setting(
                spark, "spark.sql.files.maxPartitionBytes", _FILE_BYTES_PER_TASK
            ),
        ),
        setting(
            spark,
            *_capped_size_setting(
                spark,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                _SHUFFLE_BYTES_PER_TASK,
            ),
        ),
    ):
        yield


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches sent to Python. A batch ends with the row that reaches `max_bytes`; rows are never split.

    The limit remains set on the session because Spark only reads it when an action runs.
    """
    spark.conf.set(
        *_capped_size_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", max_bytes
        )
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sorted_writer(df: DataFrame, sort_column: str | None) -> DataFrameWriter:
    """Return a writer. With `sort_column`, files are sorted and use small Parquet pages that lookups can skip."""
    if sort_column is None:
        return df.write
    return df.sortWithinPartitions(sort_column).write.option(
        "parquet.page.row.count.limit", 2_000
    )


def staged(
    df: DataFrame, partition_by: Sequence[str] = (), sorted_by: str | None = None
) -> DataFrame:
    """Like `materialize`, but write Parquet so that downstream reads benefit from column and partition pruning.

    Upstream shuffle files are cleaned up immediately. The table is deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{create_temp_dir(spark, get_checkpoint_dir(spark))}/rows"
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        sorted_writer(df, sorted_by).parquet(
            path, partitionBy=list(partition_by), compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path).select(*map(quoted, df.columns))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
