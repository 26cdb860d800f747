"""Deduplicate lines across documents, using an index that supports incremental inserts and deletes.

A line's key is the line with surrounding whitespace trimmed and A-Z lower-cased. A key is *shared* if it
meets the minimum length and occurs in two or more documents. Its lines are kept only in its owner, the
document with the smallest id. Keys are stored as 128-bit BLAKE2 digests, so the index never shuffles text.

The index stores exact reference counts and, for each key shard, a cuckoo filter of the shared keys.
Most lines are not shared; the filters prune them, and only the remaining candidates are joined with the counts.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import staged
from escrutinio.functions.columns import collection_literal
from escrutinio.llm.cuckoo import CuckooFilter
from escrutinio.llm.rows import (
    apply_batched,
    row_key,
    unused_column_name,
    join_on_row_key,
)
from escrutinio.llm.texts import WHITESPACE
from escrutinio.sources.tables import create_empty_table

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id bigint",
    "counts": "key binary, n_docs bigint, owner bigint",
    "filters": "shard int, filter binary",
}
_SETTINGS_SCHEMA = "n_shards int, min_chars int"


def _hash_lines(texts: pa.Array, min_chars: int) -> list[pa.Array]:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim(lines.flatten(), WHITESPACE)
    digests = [
        hashlib.blake2b(key, digest_size=16).digest()
        for key in keys.cast(pa.binary()).to_numpy(False)
    ]
    too_short = pc.utf8_length(keys).to_numpy() < min_chars
    return [
        pa.ListArray.from_arrays(
            lines.offsets, pa.array(digests, pa.binary(), mask=too_short)
        )
    ]


def _filter_hash() -> Column:
    return F.xxhash64("key").alias("hash")


def _filter_row(shard: tuple[pa.Scalar], shard_filter: CuckooFilter | None) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array(shard),
            "filter": pa.array([shard_filter and shard_filter.to_bytes()], pa.binary()),
        }
    )


def _build_filter(shard: tuple[pa.Scalar], keys: pa.Table) -> pa.Table:
    return _filter_row(shard, CuckooFilter.holding(keys["hash"].to_numpy()))


def _update_filter(
    shard: tuple[pa.Scalar], stored: pa.Table, changes: pa.Table
) -> pa.Table:
    """Update a shard's filter with the keys whose shared status changed. The filter is null on overflow."""
    if not len(stored):
        return _build_filter(shard, changes)
    shard_filter = CuckooFilter(stored["filter"][0].as_py())
    hashes = changes["hash"].to_numpy()
    is_shared = changes["is_shared"].to_numpy()
    shard_filter.delete(hashes[~is_shared])
    return _filter_row(
        shard, shard_filter if shard_filter.insert(hashes[is_shared]) else None
    )


def _probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match the cuckoo filter stored in the partition's first row."""
    shard_filter = None
    for batch in batches:
        if shard_filter is None:
            shard_filter = CuckooFilter(batch["filter"][0].as_py())
            batch = batch.slice(1)
        yield batch.filter(shard_filter.contains(np.asarray(batch["hash"], np.int64)))


@dataclass(frozen=True)
class LineIndex:
    """An inverted index from lines to documents. Updates return a new index and leave this one usable.

    `references` has one row per key and document, `counts` has each key's document count and owner, and
    `filters` has one row per shard that has had a shared key. An update writes only the affected rows
    and the filters. Use `save` to persist an index beyond the Spark application, or to compact it.
    """

    n_shards: int
    min_chars: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, min_chars: int = 10, n_shards: int | None = None
    ) -> "LineIndex":
        """Create an index for keys of at least `min_chars` code points. Defaults to one shard per shuffle partition."""
        n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            n_shards,
            min_chars,
            **{
                name: create_empty_table(spark, schema)
                for name, schema in _TABLE_SCHEMAS.items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by `save`."""
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(
            *spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{path}/settings").first(),
            **tables,
        )

    def save(self, path: str) -> "LineIndex":
        """Write the index to a new directory and reload it. The settings are written last as a commit marker."""
        spark = self.counts.sparkSession
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        spark.createDataFrame(
            [(self.n_shards, self.min_chars)], _SETTINGS_SCHEMA
        ).write.parquet(f"{path}/settings")
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index that includes `docs`. Rows with the same id form one document; null ids are ignored.

        Inserts are idempotent. To replace a document's text, delete the document first.
        """
        incoming_refs = self._lines(docs).select("key", "row_key.doc_id").distinct()
        new_refs = staged(
            incoming_refs.join(self.references, ["key", "doc_id"], "left_anti")
        )
        increments = new_refs.groupBy("key").agg(
            F.count("*").alias("gained"), F.min("doc_id").alias("lowest")
        )
        updates = increments.join(self.counts, "key", "left").selectExpr(
            "key",
            "coalesce(n_docs, 0) AS before",
            "before + gained AS after",
            "least(owner, lowest) AS owner",
        )
        return self._with_changes(self.references.unionByName(new_refs), updates)

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Return a new index as if the given `doc_id`s had never been inserted. Unknown ids are ignored.

        Each line they owned is reassigned to the remaining document with the smallest id that contains it.
        """
        doc_ids = doc_ids.select("doc_id")
        remaining_refs = self.references.join(doc_ids, "doc_id", "left_anti")
        decrements = staged(
            self.references.join(doc_ids, "doc_id", "left_semi").groupBy("key").count()
        )
        new_owners = (
            remaining_refs.join(decrements, "key", "left_semi")
            .groupBy("key")
            .agg(F.min("doc_id").alias("heir"))
        )
        updates = decrements.join(self.counts, "key").join(new_owners, "key", "left")
        updates = updates.selectExpr(
            "key", "n_docs AS before", "n_docs - count AS after", "heir AS owner"
        )
        return self._with_changes(remaining_refs, updates)

    def drop_shared_lines(self, docs: DataFrame) -> DataFrame:
        """Remove shared lines owned by another document from `text`, and add `n_lines` and `n_dropped`.

        Pass the original texts, so that previously dropped lines can be restored after a deletion.
        A null or empty text counts as one empty line and is returned empty. Rows with a null id keep all
        their lines, and duplicate rows get identical results.
        """
        dropped_col = unused_column_name(docs, "dropped")
        shared_lines = self._suspects(self._lines(docs)).join(
            self.counts.filter("n_docs > 1"), "key"
        )
        dropped = (
            shared_lines.filter("owner != row_key.doc_id")
            .groupBy("row_key")
            .agg(F.collect_set("line").alias(dropped_col))
        )
        lines_col = unused_column_name(docs, "lines")
        annotated = join_on_row_key(docs, dropped).withColumns(
            {
                lines_col: F.split(F.coalesce("text", F.lit("")), "\n"),
                dropped_col: F.coalesce(dropped_col, F.array()),
            }
        )
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
        )
        text = F.array_join(
            F.transform(retained_indices, lambda index: F.col(lines_col)[index]), "\n"
        )
        counts = {
            "n_lines": F.size(lines_col).cast("bigint"),
            "n_dropped": F.size(dropped_col).cast("bigint"),
        }
        return annotated.withColumns({"text": text, **counts}).drop(
            lines_col, dropped_col
        )

    def _shard(self) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit("shard"), "key"), F.lit(self.n_shards))
            .cast("int")
            .alias("shard")
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return the `row_key`, `line` number and `key` of every line that meets the minimum length."""
        keys = apply_batched(
            partial(_hash_lines, min_chars=self.min_chars), "keys array<binary>", "text"
        )["keys"]
        keyed = docs.filter("doc_id IS NOT NULL").select(
            row_key().alias("row_key"), keys.alias("keys")
        )
        return keyed.select(
            "row_key", F.posexplode_outer("keys").alias("line", "key")
        ).filter("key IS NOT NULL")

    def _with_changes(self, references: DataFrame, updates: DataFrame) -> "LineIndex":
        """Apply per-key count updates (`before` to `after`). Filters that overflow are rebuilt from the counts."""
        updates = staged(updates)
        upserts = updates.filter("after > 0").selectExpr(
            "key", "after AS n_docs", "owner"
        )
        counts = self.counts.join(updates, "key", "left_anti").unionByName(upserts)
        status_changes = updates.filter("(before > 1) != (after > 1)")
        status_changes = status_changes.select(
            self._shard(), _filter_hash(), F.expr("after > 1 AS is_shared")
        )
        by_shard = self.filters.groupBy("shard").cogroup(
            status_changes.groupBy("shard")
        )
        filters = staged(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        if full_shards := [
            shard
            for (shard,) in filters.filter("filter IS NULL").select("shard").collect()
        ]:
            shared = (
                counts.filter("n_docs > 1")
                .select(self._shard(), _filter_hash())
                .filter(F.col("shard").isin(full_shards))
            )
            rebuilt = staged(
                shared.groupBy("shard").applyInArrow(
                    _build_filter, _TABLE_SCHEMAS["filters"]
                )
            )
            filters = filters.filter("filter IS NOT NULL").unionByName(rebuilt)
        return replace(self, references=references, counts=counts, filters=filters)

    def _suspects(self, lines: DataFrame) -> DataFrame:
        """Return the candidate lines that their shard's filter reports as possibly shared.

        Each task loads one filter. To mitigate skew, a shard gets tasks in proportion to its references, so
        a line that occurs in most documents is probed by many tasks. Shards without a filter get no tasks.
        """
        loads = dict(self.counts.groupBy(self._shard()).sum("n_docs").collect())
        mean_load = max(sum(loads.values()), 1) / self.n_shards
        n_tasks = [0] * self.n_shards
        for (shard,) in self.filters.select("shard").collect():
            n_tasks[shard] = max(round(loads.get(shard, 0) / mean_load), 1)
        task_offsets = collection_literal([0, *accumulate(n_tasks)], "array<int>")
        start = task_offsets[F.col("shard")]
        stop = task_offsets[F.col("shard") + 1]

        filters = self.filters.select(
            F.explode(F.sequence(start, stop - 1)).alias("task"), "filter"
        )
        lines = lines.withColumn("shard", self._shard()).filter(start < stop)
        lines = lines.withColumn(
            "task", start + F.pmod(F.hash("row_key", "line"), stop - start)
        ).drop("shard")
        partitioned = (
            lines.unionByName(filters, allowMissingColumns=True)
            .repartitionById(max(sum(n_tasks), 1), F.col("task"))
            .sortWithinPartitions(F.col("filter").isNull())
            .select("row_key", "line", "key", "filter", _filter_hash())
        )
        return partitioned.mapInArrow(_probe_filter, partitioned.schema).select(
            "row_key", "line", "key"
        )


def dedup_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Index `docs` and deduplicate lines across them; see `LineIndex.drop_shared_lines`."""
    return (
        LineIndex.empty(docs.sparkSession, min_chars)
        .insert(docs)
        .drop_shared_lines(docs)
    )
