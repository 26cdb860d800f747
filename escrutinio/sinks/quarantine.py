"""Write rejected records and their raw content to a quarantine table with a common schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.operators.documents import has_overlong_entries, overlong_entries
from escrutinio.operators.versions import deduplicate_fetches
from escrutinio.sinks.exports import write_table

# Maps each quarantine column to its data type and candidate source columns, in priority order.
_COLUMN_SPECS = {
    "reason": ("string", ["reason"]),
    "ronda": ("string", ["ronda"]),
    "kind": ("string", ["kind", "election"]),
    "origin": ("string", ["url", "file_name", "comision_id", "chosen"]),
    "item_id": ("bigint", ["fetch_id", "page_id"]),
    "landed_at": ("timestamp", ["fetched_at", "written_at"]),
    "pos": ("int", ["pos"]),
    "content": ("string", ["content", "body", "csv_text"]),
}
QUARANTINE_SCHEMA = "source string, " + ", ".join(
    f"{name} {data_type}" for name, (data_type, _) in _COLUMN_SPECS.items()
)


def rejects(df: DataFrame, source: str, reason: str | None = None) -> DataFrame:
    """Convert rows from the `source` table to the quarantine schema.

    If `reason` is omitted, the existing `reason` column is used. Labelled rows are serialized as JSON.
    """
    if reason:
        df = df.withColumn("reason", F.lit(reason))
    if "cells" in df.columns:
        df = df.withColumn("content", F.to_json(F.struct("labels", "cells")))
    input_columns = set(df.columns)
    select_exprs = [
        f"cast({next((c for c in source_columns if c in input_columns), 'null')} AS {data_type}) AS {name}"
        for name, (data_type, source_columns) in _COLUMN_SPECS.items()
    ]
    return df.withColumn("source", F.lit(source)).selectExpr("source", *select_exprs)


def get_unreadable_fetches(fetches: DataFrame, source: str) -> DataFrame:
    """Return the distinct fetches flagged as unreadable, in the quarantine schema."""
    return rejects(fetches.filter("NOT readable"), source).distinct()


def split_documents_and_rejects(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fetches into current result documents and rejects (unreadable fetches and overlong entries).

    Documents are staged in partitions by `verdict`, so partition pruning avoids a full scan for the few rejects.
    """
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(has_overlong_entries(), "overlong")
        .otherwise("sound")
    )
    staged_df = staged(
        deduplicate_fetches(fetches).withColumn("verdict", status),
        partition_by=["verdict"],
    )
    overlong_df = rejects(
        overlong_entries(staged_df.filter("verdict = 'overlong'")),
        "result_docs",
        "overlong",
    )
    unreadable_df = rejects(staged_df.filter("verdict = 'unreadable'"), "result_docs")
    return staged_df.filter("verdict != 'unreadable'"), unreadable_df.union(overlong_df)


def get_damaged_files(parsed_files: DataFrame) -> DataFrame:
    """Return the unit files that could not be parsed, in the quarantine schema."""
    return rejects(parsed_files.filter("status = 'damaged'"), "unit_files", "damaged")


def write_quarantine(output: str, *rejected_dfs: DataFrame) -> DataFrame:
    """Write all of a job's rejected records to `<output>/quarantine`."""
    return write_table(
        reduce(DataFrame.union, rejected_dfs).hint("rebalance"), f"{output}/quarantine"
    )
