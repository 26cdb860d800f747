"""Write Parquet and CSV datasets in overwrite mode."""

import logging
import re
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from escrutinio.file_system import list_directory, commit_file
from escrutinio.functions.columns import quoted

log = logging.getLogger(__name__)

# UTF-8 with a header and quotes escaped by doubling. Whitespace and line breaks in values are preserved.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Set `nullValue` to a sentinel that never occurs; otherwise Spark also reads quoted empty strings as null.
_CSV_READ_OPTIONS = CSV_FORMAT | {"multiLine": True, "nullValue": "\uffff"}

# File names are limited to 255 bytes, and the checksum file's name adds five. Hadoop file systems reject colons.
_MAX_FILE_NAME_LENGTH = 250
_INVALID_FILE_NAME_CHARS = re.compile("[/:\0]")


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model parameters."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back. Partition columns must be non-null strings."""
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    log.info("Wrote %s", path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    if not partition_by:
        return written_df
    # On read, Spark moves partition columns to the end and converts their empty strings to null. Undo both.
    return written_df.selectExpr(
        *(
            f"ifnull({name}, '') AS {name}" if name in partition_by else quoted(name)
            for name in rows.columns
        )
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV dataset written by `write_csv`."""
    return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a CSV dataset and read it back. Empty input produces only a header.

    With `partition_by`, only the partitions present in `rows` are overwritten.
    """
    writer = rows.write.options(
        **CSV_FORMAT, partitionOverwriteMode="dynamic"
    ).partitionBy(*partition_by)
    writer.csv(path, mode="overwrite")
    log.info("Wrote %s", path)
    return read_csv(rows.sparkSession, path, rows.schema)


def safe_file_name(name: str) -> str:
    """Return `name` if it is a valid file name; otherwise sanitize it, truncate it and add a hash suffix."""
    if (
        name.strip(".")
        and len(name.encode()) <= _MAX_FILE_NAME_LENGTH
        and not _INVALID_FILE_NAME_CHARS.search(name)
    ):
        return name
    stem = name.removesuffix(".csv")
    suffix = f"-{sha256(name.encode()).hexdigest()[:16]}{name[len(stem) :]}"
    return (
        _INVALID_FILE_NAME_CHARS.sub("+", stem)
        .encode()[: _MAX_FILE_NAME_LENGTH - len(suffix)]
        .decode(errors="ignore")
        + suffix
    )


def write_csv_file(rows: DataFrame, directory: str, name: str) -> str:
    """Write a small DataFrame to one named CSV file and return its path. The write runs in a single task."""
    spark = rows.sparkSession
    staging_dir = f"{directory}/_staging"
    target_path = f"{directory}/{safe_file_name(name)}"
    rows.coalesce(1).write.options(**CSV_FORMAT).csv(staging_dir, mode="overwrite")
    (part_file,) = (
        file_name
        for file_name in list_directory(spark, staging_dir)
        if file_name.endswith(".csv")
    )
    commit_file(spark, f"{staging_dir}/{part_file}", target_path)
    log.info("Wrote %s", target_path)
    return target_path
