"""Read corpus tables stored at `<data_dir>/<name>.parquet`, as a single Parquet file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from escrutinio.sources.tables import repartition_for_parsing, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table and repartition it for text processing, so that even a single file uses all cores."""
    return repartition_for_parsing(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )
