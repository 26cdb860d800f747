"""Read folders of downloaded files into DataFrames that match the landing table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.sources.tables import build_string_schema
from escrutinio.vocabulary import UNIT_LIST_COLUMNS


def _read_text_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(
        "path",
        F.xxhash64("path", "modificationTime").alias("fetch_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def read_csv_folder(
    spark: SparkSession, folder: str, ronda: str, election: str
) -> DataFrame:
    """Recursively read the `*.csv` files in a folder into the `unit_files` schema."""
    return _read_text_files(spark, folder, "*.csv").select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.lit(ronda).alias("ronda"),
        F.lit(election).alias("election"),
        F.col("fetched_at").alias("written_at"),
        F.col("body").alias("csv_text"),
    )


def read_level_file(
    spark: SparkSession, path: str, ronda: str, election: str
) -> DataFrame:
    """Read a CSV list of units into the `level_cache` schema. A header mismatch fails the read."""
    options = {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"'}
    units = spark.read.csv(path, build_string_schema(*UNIT_LIST_COLUMNS), **options)
    return units.select(
        F.lit(ronda).alias("ronda"), F.lit(election).alias("election"), "*"
    )


def read_site_mirror(
    spark: SparkSession, folder: str, ronda: str, host: str
) -> DataFrame:
    """Read the `*.json` files of a mirrored site into the schema of `list_docs` and `result_docs`.

    Each URL is built from the file's path, starting at the last folder named `data` or `modules`.
    """
    url_path = F.regexp_extract("path", r"\A.*(/(?:data|modules)/.*)\z", 1)
    return _read_text_files(spark, folder, "*.json").select(
        "fetch_id",
        F.lit(ronda).alias("ronda"),
        F.concat(F.lit(f"https://{host}"), url_path).alias("url"),
        "fetched_at",
        "body",
    )


def read_committee_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read files named `<committee id>.xml` into the `committee_docs` schema."""
    return _read_text_files(spark, folder, "*.xml").select(
        "fetch_id",
        F.lit(kind).alias("kind"),
        F.regexp_extract("path", r"([^/]*)\.xml\z", 1).alias("comision_id"),
        "fetched_at",
        "body",
    )
