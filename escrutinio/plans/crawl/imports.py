"""Ingest folders of downloaded files into the landing tables that all other jobs read.

Each import creates any missing tables, appends only new rows, and returns the number of rows added
to each table. Imports are idempotent, so they can be rerun while a download is still in progress.
"""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from escrutinio.cluster import materialize, run_concurrently
from escrutinio.file_system import list_directory, exists
from escrutinio.functions.addresses import classify_address, address_of
from escrutinio.operators.assembly import ATTENDANCE, TAGS, VOTES
from escrutinio.operators.hierarchy import TREE_KEY
from escrutinio.operators.landing import FILE_KEY
from escrutinio.sinks.exports import create_small_table
from escrutinio.sources.folders import (
    read_committee_folder,
    read_csv_folder,
    read_level_file,
    read_site_mirror,
)
from escrutinio.sources.tables import (
    SCHEMAS,
    create_empty_table,
    read_table,
    table_path,
)
from escrutinio.vocabulary import OLD_SITE

# Keys used to detect new rows in the tables that have no `fetch_id`.
_TABLE_KEYS = {"unit_files": FILE_KEY, "level_cache": TREE_KEY}


def _create_table(spark: SparkSession, data_dir: str, name: str) -> None:
    if not exists(spark, table_path(data_dir, name)):
        create_empty_table(spark, SCHEMAS[name]).write.parquet(
            table_path(data_dir, name)
        )


def _append_to_tables(
    spark: SparkSession, data_dir: str, batches: list[tuple[str, DataFrame]]
) -> DataFrame:
    run_concurrently(
        spark, *(partial(_create_table, spark, data_dir, name) for name in SCHEMAS)
    )
    added_counts = Counter()
    for name, batch in batches:
        existing = read_table(spark, data_dir, name)
        key = list(_TABLE_KEYS.get(name, ["fetch_id"]))
        new_rows = materialize(
            batch.join(existing.select(*key).distinct(), key, "left_anti").select(
                *existing.columns
            )
        )
        new_rows.hint("rebalance").write.parquet(
            table_path(data_dir, name), mode="append"
        )
        added_counts[name] += new_rows.count()
    return create_small_table(
        spark, list(added_counts.items()), "table string, n_added bigint"
    )


def import_site_mirror(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    ronda: str,
    host: str = "results.example",
) -> DataFrame:
    """Import the menus, lists and results of a mirrored site. A modified file is treated as a new fetch."""
    fetches = read_site_mirror(spark, folder, ronda, host)
    action = classify_address(address_of())["action"]
    batches = [
        ("menu_docs", fetches.filter(address_of().startswith("/modules/menu/"))),
        ("list_docs", fetches.filter(action == "filtro")),
        (
            "legacy_docs" if ronda == OLD_SITE else "result_docs",
            fetches.filter(action == "computo"),
        ),
    ]
    return _append_to_tables(spark, data_dir, batches)


def import_earlier_run(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    ronda: str,
    election: str,
    level_file: str | None = None,
) -> DataFrame:
    """Import a previous run's folder of unit CSV files and, if given, its saved unit list."""
    batches = [("unit_files", read_csv_folder(spark, folder, ronda, election))]
    if level_file:
        batches.append(
            ("level_cache", read_level_file(spark, level_file, ronda, election))
        )
    return _append_to_tables(spark, data_dir, batches)


def import_assembly_downloads(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Import the assembly's XML from subfolders named by document kind.

    `committees`, `members` and `sessions` contain the pages of those lists. `votes` and `attendance`
    contain one `<committee id>.xml` file per committee.
    """
    batches = []
    for kind in sorted(TAGS.keys() & list_directory(spark, folder)):
        table = "committee_docs" if kind in (VOTES, ATTENDANCE) else "assembly_lists"
        batches.append((table, read_committee_folder(spark, f"{folder}/{kind}", kind)))
    return _append_to_tables(spark, data_dir, batches)
