"""Build, cache and refresh the unit list that every run starts from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, run_concurrently
from escrutinio.file_system import exists
from escrutinio.operators.hierarchy import TREE_KEY, Hierarchy, paths_to_unit_list
from escrutinio.plans.inputs import get_election_scope, read_lists
from escrutinio.sinks.exports import read_csv, write_csv
from escrutinio.sinks.stored_table import StoredTable
from escrutinio.sources.tables import SCHEMAS, read_table
from escrutinio.vocabulary import REGION, UNIT, UNIT_LIST_COLUMNS, levels_between

_CODE_COLUMNS = [*TREE_KEY, *UNIT_LIST_COLUMNS[0::2]]
_NAME_COLUMNS = UNIT_LIST_COLUMNS[1::2]


def save_levels(unit_list: DataFrame, output: str) -> None:
    """Write a unit list to `<output>/levels` as CSV, partitioned by ronda and election."""
    rebalanced = unit_list.select(*TREE_KEY, *UNIT_LIST_COLUMNS).hint(
        "rebalance", *TREE_KEY
    )
    write_csv(rebalanced, f"{output}/levels", partition_by=TREE_KEY)


def read_levels(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `save_levels`. All columns are strings, so codes keep their leading zeros."""
    return read_csv(spark, f"{output}/levels", SCHEMAS["level_cache"]).select(
        *TREE_KEY, *UNIT_LIST_COLUMNS
    )


def _exclude_covered_elections(df: DataFrame, covered: DataFrame) -> DataFrame:
    """Return the rows whose (ronda, election) pair does not appear in `covered`."""
    return df.join(get_election_scope(covered), list(TREE_KEY), "left_anti")


def _build_unit_list(lists: DataFrame) -> DataFrame:
    upper_level_lists = lists.filter(F.col("level").isin(*levels_between(REGION, UNIT)))
    return paths_to_unit_list(Hierarchy.of(upper_level_lists).paths(UNIT))


def levels_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """List the units of every ronda and election, traversing the hierarchy for those not cached.

    `level_cache` takes precedence, and a previous run's list in `output` supplies any missing elections.
    With `overwrite`, both are ignored and every list is rebuilt. `source` is `cache` or `walk`.
    """
    output = resolve_output_dir(spark, output)
    cached = read_table(spark, data_dir, "level_cache").distinct()
    if overwrite:
        cached = cached.limit(0)
    elif exists(spark, f"{output}/levels"):
        cached = cached.unionByName(
            _exclude_covered_elections(read_levels(spark, output), cached)
        )
    rebuilt = _build_unit_list(
        _exclude_covered_elections(read_lists(spark, data_dir), cached)
    ).withColumn("source", F.lit("walk"))
    units = materialize(
        cached.withColumn("source", F.lit("cache")).unionByName(rebuilt)
    )
    save_levels(units, output)
    return units


def diff_unit_lists(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare two unit lists by their five codes. The returned names come from `rebuilt`."""
    names = F.struct(*_NAME_COLUMNS)
    stored_names = stored.groupBy(*_CODE_COLUMNS).agg(
        F.min(names).alias("lowest"), F.max(names).alias("highest")
    )
    change_type = (
        F.when(F.col("lowest").isNull(), "added")
        .when(F.col("is_walked").isNull(), "removed")
        .when((F.col("lowest") == names) & (F.col("highest") == names), "unchanged")
        .otherwise("renamed")
    )
    joined = rebuilt.withColumn("is_walked", F.lit(True)).join(
        stored_names, _CODE_COLUMNS, "full"
    )
    return joined.select(*TREE_KEY, *UNIT_LIST_COLUMNS, change_type.alias("change"))


def get_levels_store(spark: SparkSession, output: str) -> StoredTable:
    """Return the stored unit list that `levels_refresh` maintains in `<output>/stored_levels`."""
    return StoredTable(
        spark, f"{output}/stored_levels", SCHEMAS["level_cache"], _CODE_COLUMNS
    )


def levels_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the unit list from the hierarchy, merge it into the store, and return each unit's change type.

    The store is initialised from `level_cache`. A unit is `added`, `removed`, `renamed` or `unchanged`; a moved
    unit is both removed and added. The write is skipped if there are no changes and no duplicate keys in the store.
    """
    store = get_levels_store(spark, resolve_output_dir(spark, output))
    stored, rebuilt = run_concurrently(
        spark,
        lambda: (
            store.read()
            if store.commits()
            else store.replace(read_table(spark, data_dir, "level_cache"))
        ),
        lambda: _build_unit_list(read_lists(spark, data_dir)),
    )
    changes = materialize(diff_unit_lists(stored, rebuilt))
    duplicate_keys = (
        stored.groupBy(*_CODE_COLUMNS)
        .count()
        .filter("count > 1")
        .select(*_CODE_COLUMNS)
    )
    if (
        not changes.filter("change != 'unchanged'")
        .select(*_CODE_COLUMNS)
        .union(duplicate_keys)
        .isEmpty()
    ):
        store.replace(changes.filter("change != 'removed'"))
    return changes
