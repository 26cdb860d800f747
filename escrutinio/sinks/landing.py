"""Landing store for raw records, committed in whole units so that an interrupted run can resume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.operators.documents import lines
from escrutinio.operators.hierarchy import TREE_KEY
from escrutinio.operators.labelled import Layout
from escrutinio.operators.landing import FILE_KEY, LANDED_SCHEMA, PATH
from escrutinio.sinks.stored_table import StoredTable

N_BUCKETS = 4


def get_landing_store(
    spark: SparkSession, output: str, key: Sequence[str] = FILE_KEY
) -> StoredTable:
    """Return the table of sheets at `<output>/landing`, partitioned by round and election and upserted by unit.

    Each Parquet file holds many units, since one file per unit would create millions of small files.
    """
    return StoredTable(
        spark, f"{output}/landing", LANDED_SCHEMA, key, partition_by=TREE_KEY
    )


def land_sheets(store: StoredTable, sheets: DataFrame, mode: str = "add") -> DataFrame:
    """Hash sheets into buckets by unit, commit each bucket independently and return the stored rows.

    Sheets are staged by bucket first to avoid recomputing the input. `mode` is passed to `commit_in_parts`.
    """
    bucket = F.pmod(F.xxhash64(*store.key), F.lit(N_BUCKETS))
    # Rebalancing co-locates each unit's rows and splits units that are too large for one task.
    staged_df = staged(
        sheets.hint("rebalance", *store.key).withColumn("bucket", bucket),
        partition_by=["bucket"],
    )
    parts = [
        staged_df.filter(F.col("bucket") == bucket_id).sortWithinPartitions(*store.key)
        for bucket_id in range(N_BUCKETS)
    ]
    return store.commit_in_parts(parts, mode)


def read_landed_rows(store: StoredTable) -> DataFrame:
    """Read a landing store as one row per sheet line, with its hierarchy path and one column per label."""
    sheets = store.read()
    layout = Layout.of(sheets, named_only=False)
    return layout.widen(lines(layout.locate(sheets)), [*FILE_KEY, *PATH])
