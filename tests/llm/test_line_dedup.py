"""Tests that the line index, after inserts and deletes, behaves like one rebuilt from the remaining documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from escrutinio.llm.cuckoo import CuckooFilter
from escrutinio.llm.line_dedup import LineIndex, dedup_lines
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, create_dataframe


def dedup_lines_reference(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    min_id_by_line, result = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_line.update(
            (normalize(line), doc_id)
            for line in (text or "").split("\n")
            if len(normalize(line)) >= 10
        )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or min_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def test_cuckoo_filter_retains_remaining_keys_after_deletes_and_rejects_absent_keys():
    retained_keys, deleted_keys, unseen_keys = np.random.default_rng(1).integers(
        -(2**63), 2**63, (3, 30_000)
    )
    cuckoo_filter = CuckooFilter.holding(retained_keys)
    assert (
        cuckoo_filter.insert(deleted_keys)
        and cuckoo_filter.contains(deleted_keys).all()
    )
    cuckoo_filter.delete(deleted_keys)
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert (
        cuckoo_filter.contains(retained_keys).all()
        and cuckoo_filter.contains(np.append(deleted_keys, unseen_keys)).mean() < 0.001
    )
    assert not cuckoo_filter.insert(np.append(deleted_keys, unseen_keys))


def test_cuckoo_filter_counts_duplicate_keys():
    duplicate_keys = np.array([5, 5])
    cuckoo_filter = CuckooFilter.holding(duplicate_keys)
    cuckoo_filter.delete(duplicate_keys[:1])
    assert cuckoo_filter.contains(duplicate_keys).all()
    cuckoo_filter.delete(duplicate_keys[:1])
    with pytest.raises(KeyError):
        cuckoo_filter.delete(duplicate_keys[:1])


def test_matches_reference_on_edge_case_long_and_duplicate_rows(spark):
    long_text = "\n".join(f"line number {n}" for n in range(60_000))
    texts = [
        "Ten chars!\nnine char\nÉléphant gris\nten chars!",
        " TEN CHARS!\t\r\nnine char\néléphant gris\nten chars!",
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                long_text + "\nlast",
                "ñññññññññ",
                "ñññññññññ",
            ]
        )
    ]
    rows += [
        (None, texts[0]),
        (1, texts[1]),
        (1, "another text\nten chars!"),
        *[(99, "only in this one")] * 2,
    ]
    assert_rows_equal(
        dedup_lines(create_dataframe(spark, rows)), dedup_lines_reference(rows)
    )


def test_insertions_and_deletions_are_reversible(spark, output):
    rng = random.Random(4)
    texts = (
        "\n".join(f"line number {rng.randrange(300)}" for _ in range(6))
        for _ in range(90)
    )
    rows = [(doc_id, f"{text}\nin every text") for doc_id, text in enumerate(texts)]
    initial_index = LineIndex.empty(spark, n_shards=3).insert(
        create_dataframe(spark, rows[80:])
    )
    # This batch exceeds the initial filter capacity, adds lower IDs and reinserts five documents.
    full_index = initial_index.insert(create_dataframe(spark, rows[:85])).save(output)
    assert_rows_equal(
        full_index.drop_shared_lines(create_dataframe(spark, rows)),
        dedup_lines_reference(rows),
    )

    pruned_index = LineIndex.load(spark, output).delete(
        create_dataframe(spark, [*rows[:80], (500, None), (None, None)])
    )
    assert_rows_equal(
        pruned_index.drop_shared_lines(create_dataframe(spark, rows[80:])),
        dedup_lines_reference(rows[80:]),
    )
    assert_rows_equal(pruned_index.counts, initial_index.counts)
    n_entries = sum(
        np.count_nonzero(np.frombuffer(row["filter"], np.uint16))
        for row in pruned_index.filters.collect()
    )
    assert n_entries == pruned_index.counts.filter("n_docs > 1").count()


def test_line_shared_by_all_documents_does_not_skew_probe_partitions(spark):
    docs_df = spark.range(4_000).selectExpr(
        "id AS doc_id", "concat('in every document\\nonly in number ', id) AS text"
    )
    index = LineIndex.empty(spark, n_shards=8).insert(docs_df)
    partition_counts = (
        index._suspects(index._lines(docs_df))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        4_000 <= sum(n for _, n in partition_counts) < 4_010
        and max(n for _, n in partition_counts) < 1_200
    )
    assert (
        index.drop_shared_lines(docs_df).filter("n_dropped = int(doc_id > 0)").count()
        == 4_000
    )
