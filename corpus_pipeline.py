"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output and the corpus directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir
from escrutinio.llm.bpe import encode_and_decode
from escrutinio.llm.decontamination import drop_contaminated
from escrutinio.llm.jobs import load_vocabulary
from escrutinio.llm.line_dedup import dedup_lines
from escrutinio.llm.quality_rules import apply_policy, evaluate_rules
from escrutinio.llm.rows import apply_preserving_columns
from escrutinio.llm.simhash import drop_near_duplicates
from escrutinio.llm.tables import read_table, read_texts


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return apply_preserving_columns(
        docs, lambda df: apply_policy(evaluate_rules(df)).filter("kept")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document and recompute `n_chars`. Null text becomes empty."""
    deduped_df = apply_preserving_columns(docs, dedup_lines)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group. Texts with no words form one group, as do duplicate rows."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to its text. Null text is treated as empty."""
    return encode_and_decode(docs, load_vocabulary()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", drop_shared_lines),
    ("simhash_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus. Each result is written to a new `<output>/<name>` directory and read back."""
    output = resolve_output_dir(spark, output)
    docs = read_texts(spark, data_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, data_dir)
        stage_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output}/{name}")
    return docs
