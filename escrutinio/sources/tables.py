"""Schemas and readers for the landing tables. Each is a Parquet file or folder at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.file_system import get_content_summary
from escrutinio.vocabulary import PLACE, TABLE, UNIT_LIST_COLUMNS, path_columns

# Compressed input size that justifies a separate parsing task.
_BYTES_PER_PARSING_TASK = 128 * 2**10
# Spark does not split a file that is smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20


def build_string_schema(*names: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in names)


_DOWNLOAD_SCHEMA = (
    "fetch_id bigint, ronda string, url string, fetched_at timestamp, body string"
)
_VOTE_FIELDS = build_string_schema(
    *path_columns(TABLE), "opcion", "partido", "votos", "porcentaje", "electo"
)
_TURNOUT_FIELDS = build_string_schema(
    *path_columns(PLACE), "mesa", "total_electores", "total_votantes", "participacion"
)

SCHEMAS = {
    "menu_docs": _DOWNLOAD_SCHEMA,
    "list_docs": _DOWNLOAD_SCHEMA,
    "result_docs": _DOWNLOAD_SCHEMA,
    "legacy_docs": _DOWNLOAD_SCHEMA,
    "result_pages": "page_id bigint, chosen array<string>, fetched_at timestamp, html string",
    "level_cache": build_string_schema("ronda", "election", *UNIT_LIST_COLUMNS),
    "unit_files": "file_name string, ronda string, election string, written_at timestamp, csv_text string",
    "vote_rows": f"row_id bigint, ronda string, {_VOTE_FIELDS}, landed_at timestamp",
    "turnout_rows": f"row_id bigint, ronda string, {_TURNOUT_FIELDS}, landed_at timestamp",
    "assembly_lists": "fetch_id bigint, kind string, fetched_at timestamp, body string",
    "committee_docs": "fetch_id bigint, kind string, comision_id string, fetched_at timestamp, body string",
}


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a landing table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a stream of the Parquet files that are added to it."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path would have to be a folder; a glob may also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition the documents read from `path` if needed, since parsing costs far more than reading.

    A table with too few files and row groups to use more than half of the cores is repartitioned evenly
    across them. Otherwise it is returned unchanged to avoid a shuffle.
    """
    spark = df.sparkSession
    n_bytes, n_splits = get_content_summary(spark, path)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_PARSING_TASK
    )
    if 2 * n_splits <= target_partitions < 2 * n_bytes / _MIN_SPLIT_BYTES:
        # The files are few but large, so count the splits that contain a row group. This reads no columns.
        n_splits = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(target_partitions)
        if 0 < 2 * n_splits <= target_partitions
        else df
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table of raw documents, repartitioning it for parsing if needed."""
    return repartition_for_parsing(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )
