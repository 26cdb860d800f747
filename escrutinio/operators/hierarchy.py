"""Parse list documents into hierarchy nodes and traverse them top-down between any two levels using joins."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.functions.addresses import (
    address_of,
    leaf_level,
    list_address_parts,
    unit_file_name,
)
from escrutinio.functions.columns import with_columns_evaluated_once
from escrutinio.operators.groups import disable_broadcast
from escrutinio.operators.versions import FetchSplit
from escrutinio.sources.json_documents import LIST, validate_json
from escrutinio.vocabulary import (
    COUNTRY,
    COUNTRY_CODE,
    PLACE,
    REGION,
    TABLE,
    UNIT,
    UNIT_LIST_COLUMNS,
    levels_between,
    path_columns,
)

# Each (ronda, election) pair has its own hierarchy. Codes are not unique across levels.
TREE_KEY = ("ronda", "election")
NODE_KEY = (*TREE_KEY, "level", "code")

# Levels up to this size are broadcast in traversal joins; larger levels are shuffled.
BROADCAST_BYTES = 8 * 2**20
_ROW_OVERHEAD = 64


def list_fetches(list_docs: DataFrame) -> DataFrame:
    """Validate fetched list documents and add `address`, `election`, `level` and `parent_code` columns.

    Filters on these columns are applied before any response body is parsed.
    """
    return validate_json(
        with_columns_evaluated_once(
            list_docs.withColumn("address", address_of()), **list_address_parts()
        ),
        LIST,
    )


def _latest_name_agg() -> Column:
    """Return an aggregate expression that selects a node's name from its first entry in the latest fetch."""
    return F.max_by("entry.d", F.struct("fetched_at", "fetch_id", -F.col("pos"))).alias(
        "name"
    )


def _merge_partial_lists(fetches: DataFrame) -> DataFrame:
    """Aggregate entries across fetches by list and code. Each unreadable fetch forms a separate `failure` group."""
    failure = F.when(
        ~F.col("readable"), F.struct("fetch_id", "url", "fetched_at", "body", "reason")
    )
    return (
        fetches.withColumn("failure", failure)
        .select("*", F.posexplode_outer("doc").alias("pos", "entry"))
        .filter("NOT readable OR (level IS NOT NULL AND entry.c IS NOT NULL)")
        .groupBy(
            F.col("entry.c").alias("code"), *TREE_KEY, "level", "parent_code", "failure"
        )
        .agg(
            _latest_name_agg(),
            F.any_value("address").alias("address"),
            F.min("fetched_at").alias("first_seen"),
        )
    )


def list_nodes(fetches: DataFrame) -> DataFrame:
    """Return one row per list and `code`, with its latest `name` and its `first_seen` timestamp.

    The site returns partial responses for long lists, so all readable fetches are merged, not just the latest.
    """
    return _merge_partial_lists(fetches.filter("readable")).drop("failure")


def listed_names(fetches: DataFrame) -> DataFrame:
    """Return the distinct current node names from all list addresses, including those no traversal would request."""
    entries = fetches.filter("readable").select(
        "*", F.posexplode("doc").alias("pos", "entry")
    )
    nodes = (
        entries.filter("entry.c IS NOT NULL")
        .groupBy("entry.c", "ronda", "address")
        .agg(_latest_name_agg())
    )
    return nodes.select("name").dropna().distinct()


def triage_lists(fetches: DataFrame, *columns: str) -> FetchSplit:
    """Materialize the given `columns` of `list_nodes` and the distinct unreadable fetches, parsing only once.

    The output is partitioned by level, with failures in the null partition, so reads can prune the other partitions.
    """
    merged = _merge_partial_lists(fetches).withColumn(
        "level", F.expr("if(failure IS NULL, level, null)")
    )
    merged = staged(merged.select(*columns, "failure"), partition_by=["level"])
    unreadable = merged.filter("level IS NULL").select(*TREE_KEY, "failure.*")
    return FetchSplit(merged.filter("level IS NOT NULL").drop("failure"), unreadable)


def areas(*levels: str) -> Column:
    """Return a generator column that explodes a path into one (`level`, `code`) row for each of `levels`."""
    code_exprs = {
        level: f"'{COUNTRY_CODE}'" if level == COUNTRY else f"{level}_c"
        for level in levels
    }
    area_structs = (
        F.expr(f"struct('{level}' AS level, {code} AS code)")
        for level, code in code_exprs.items()
    )
    return F.inline(F.array(*area_structs))


def paths_to_unit_list(paths: DataFrame) -> DataFrame:
    """Rename the columns of unit-level paths to match the saved unit list schema."""
    return paths.withColumnsRenamed(dict(zip(path_columns(UNIT), UNIT_LIST_COLUMNS)))


def unit_list_to_paths(unit_list: DataFrame) -> DataFrame:
    """Deduplicate a saved unit list and convert it to unit-level paths."""
    units = unit_list.select(*TREE_KEY, *UNIT_LIST_COLUMNS).distinct()
    return units.toDF(*TREE_KEY, *path_columns(UNIT))


@dataclass(frozen=True)
class Hierarchy:
    """Hierarchy nodes (`ronda`, `election`, `level`, `code`, `name`, `parent_code`) with traversal methods.

    A path has a code and a name column for each level. A node with two parents appears in two paths.
    `unreadable` holds the fetches that produced no nodes because they could not be parsed.
    """

    nodes: DataFrame
    unreadable: DataFrame
    small_levels: frozenset[str]

    @classmethod
    def of(cls, fetches: DataFrame) -> "Hierarchy":
        """Build a hierarchy by parsing `list_fetches` once; each traversal join then reads the materialized nodes."""
        return cls.measured(*triage_lists(fetches, *NODE_KEY, "name", "parent_code"))

    @classmethod
    def measured(cls, nodes: DataFrame, unreadable: DataFrame) -> "Hierarchy":
        """Build a hierarchy from stored nodes, measuring each level because Spark cannot estimate the parsed size."""
        level_sizes = nodes.groupBy("level").agg(
            F.sum(_ROW_OVERHEAD + F.expr("octet_length(concat_ws('', *))"))
        )
        return cls(
            nodes,
            unreadable,
            frozenset(
                level
                for level, size in level_sizes.collect()
                if size <= BROADCAST_BYTES
            ),
        )

    def listed(self, level: str = REGION, parent_code: str | None = None) -> DataFrame:
        """Return the nodes at `level` under `parent_code` (or in the root list if None) as single-level paths."""
        nodes = self.nodes.filter(
            (F.col("level") == level) & F.col("parent_code").eqNullSafe(parent_code)
        )
        return nodes.selectExpr(*TREE_KEY, f"code AS {level}_c", f"name AS {level}_d")

    def for_join(self, nodes: DataFrame, level: str) -> DataFrame:
        """Mark `nodes` for a broadcast or shuffle join based on the measured size of `level`."""
        return (
            F.broadcast(nodes)
            if level in self.small_levels
            else disable_broadcast(nodes)
        )

    def _step(
        self,
        paths: DataFrame,
        parent_level: str,
        level: str,
        how: str,
        only: Column | None = None,
    ) -> DataFrame:
        """Join paths ending at `parent_level` to their children at `level`. `only` limits which paths can match.

        The join key includes the level, so a single broadcast can be reused for all small levels.
        """
        levels = sorted(self.small_levels) if level in self.small_levels else [level]
        children = self.nodes.filter(F.col("level").isin(levels)).selectExpr(
            *TREE_KEY,
            "concat(parent_code, '/', level) AS list",
            f"code AS {level}_c",
            f"name AS {level}_d",
        )
        target_level = F.lit(level) if only is None else F.when(only, level)
        # Unlike `concat`, `concat_ws` is never null, so Spark infers no filter that would prevent broadcast reuse.
        parents = paths.withColumn(
            "list", F.concat_ws("/", f"{parent_level}_c", target_level)
        )
        return parents.join(
            self.for_join(children, level), ["list", *TREE_KEY], how
        ).drop("list")

    def descend(
        self, paths: DataFrame, top: str, leaf: str, how: str = "inner"
    ) -> DataFrame:
        """Extend paths ending at `top` down to `leaf`. Paths with no children are kept only with a `left` join."""
        for parent_level, level in pairwise(levels_between(top, leaf)):
            paths = self._step(paths, parent_level, level, how)
        return paths

    def paths(self, leaf: str, top: str = REGION) -> DataFrame:
        """Return all paths from the root list of `top` down to `leaf`."""
        columns = path_columns(leaf, top)
        return self.descend(self.listed(top), top, leaf).select(*TREE_KEY, *columns)

    def units(self) -> DataFrame:
        """Return all unit-level paths with each unit's `file_name`."""
        return self.paths(UNIT).withColumn("file_name", unit_file_name())

    def leaves(
        self, paths: DataFrame, top: str = UNIT, leaf: str | None = None
    ) -> DataFrame:
        """Extend paths to the leaf nodes whose documents are required, adding their `level` and `code`.

        If `leaf` is omitted, each election is traversed to its lowest published level.
        """
        if leaf:
            return self.descend(paths, top, leaf).withColumns(
                {"level": F.lit(leaf), "code": F.col(f"{leaf}_c")}
            )
        is_table_level = leaf_level() == TABLE
        paths = self._step(
            self.descend(paths, top, PLACE), PLACE, TABLE, "left", only=is_table_level
        )
        leaf_code = F.when(is_table_level, F.col(f"{TABLE}_c")).otherwise(
            F.col(f"{PLACE}_c")
        )
        return paths.withColumns({"level": leaf_level(), "code": leaf_code}).filter(
            "code IS NOT NULL"
        )

    def reached(self) -> DataFrame:
        """Return the distinct nodes at all levels that are reachable from the regions."""
        place_paths = self.descend(self.listed(), REGION, PLACE, "left")
        non_table_nodes = place_paths.select(
            *TREE_KEY, areas(*levels_between(REGION, PLACE))
        ).filter("code IS NOT NULL")
        return non_table_nodes.union(
            self.paths(TABLE).select(*TREE_KEY, areas(TABLE))
        ).distinct()
