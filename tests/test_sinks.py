"""Tests for exports, stored tables and the shared checkpoint directory."""

import csv
import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from escrutinio.cluster import (
    materialize,
    resolve_output_dir,
    get_checkpoint_dir,
    run_concurrently,
)
from escrutinio.operators.groups import key_pushdown_filter
from escrutinio.sinks.exports import write_csv, write_csv_file, write_table
from escrutinio.sinks.stored_table import StoredTable
from tests.compare import assert_rows_equal, to_sorted_rows

SCHEMA = "unit string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_csv_round_trip_preserves_arbitrary_text(spark, output):
    rng = random.Random(1)
    values = [
        None,
        "",
        *(
            "".join(rng.choices("añ,\"\n\r\t \\#'", k=rng.randint(1, 6)))
            for _ in range(2_000)
        ),
    ]
    expected = [(text, n, text) for n, text in enumerate(values)]
    assert_rows_equal(
        write_csv(spark.createDataFrame(expected, "a string, n int, b string"), output),
        expected,
    )


def test_empty_dataframe_overwrites_csv_with_header_only(rows, output):
    write_csv(rows(("a", 1)), output)
    assert write_csv(rows(), output).isEmpty()
    assert [part.read_text() for part in Path(output).glob("*.csv")] == ["unit,value\n"]


def test_round_trip_preserves_partition_values(rows, output):
    expected = [("007", 1), ("", 2), ("a/b=c", 3)]
    assert_rows_equal(write_table(rows(*expected), output, ["unit"]), expected)


@pytest.mark.parametrize(
    "name", ["1-Ñuble, L'Alto.csv", "../../a:b\n.csv", "ñ" * 300 + ".csv"]
)
def test_csv_file_name_cannot_escape_output_dir(rows, output, name):
    write_csv_file(rows(("old", 0)), output, name)
    path = Path(write_csv_file(rows(("new", 1)), output, name))
    assert path.parent == Path(output) and path.suffix == ".csv"
    assert list(csv.reader(path.read_text("utf-8").splitlines())) == [
        ["unit", "value"],
        ["new", "1"],
    ]


def test_commit_replaces_all_rows_for_matching_keys(spark, rows, output):
    table = StoredTable(spark, output, SCHEMA, ["unit"])
    assert table.read().isEmpty()
    table.commit(rows(("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 3)))
    table.commit(rows(("a", 4), (None, 5)))
    table.commit(rows(("a", 6)))
    assert_rows_equal(table.read(), [("a", 6), ("b", 2), ("b", 2), (None, 5)])
    assert_rows_equal(table.read(before=2), [("a", 4), ("b", 2), ("b", 2), (None, 5)])
    table.replace(rows(("c", 7)))
    assert_rows_equal(table.read(), [("c", 7)])


def test_partial_writes_are_not_visible_to_readers(spark, rows, output):
    table = StoredTable(spark, output, SCHEMA, ["unit"])
    table.commit(rows(("a", 1)))
    with pytest.raises(PySparkException, match="stopped"):
        table.commit(
            spark.range(8).selectExpr(
                "'a' AS unit", "if(id < 7, 9, raise_error('stopped')) AS value"
            )
        )
    table.commit(rows(("a", 2), ("b", 2)))
    (Path(output) / table.commits()[-1] / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [("a", 1)])
    table.commit(rows(("b", 3)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 3)])


def test_batch_replay_is_idempotent(spark, rows, output):
    table = StoredTable(spark, output, SCHEMA, partition_by=["unit"])
    for batch_id in (0, 1, 1):
        table.commit(rows(("", batch_id)), batch_id)
    assert to_sorted_rows(table.read(), "unit", "value") == [("", 0), ("", 1)]
    with pytest.raises(ValueError, match="another stream"):
        table.commit(rows(), 0)


def test_compaction_keeps_latest_row_per_key(spark, rows, output):
    table = StoredTable(
        spark, output, SCHEMA, ["unit"], newest_by=["value"], compact_after=2
    )
    for value in (3, 9, 1, 2):
        table.commit(rows(("a", value), (f"only {value}", 0)))
    assert len(table.commits()) == 2
    assert_rows_equal(
        table.read(), [("a", 9), *((f"only {value}", 0) for value in (3, 9, 1, 2))]
    )


@pytest.mark.parametrize("key", [["unit"], []])
def test_small_commits_are_compacted_without_rewriting_large_commit(
    spark, rows, output, key
):
    table = StoredTable(spark, output, SCHEMA, key, sorted_by="unit", compact_after=3)
    table.commit(spark.range(50_000).selectExpr("string(id) AS unit", "0 AS value"), 0)
    (large_commit,) = table.commits()
    for batch_id in (1, 2, 3, 3, 4, 5, 5):
        assert to_sorted_rows(table.commit(rows(("7", batch_id)), batch_id)) == [
            ("7", batch_id)
        ]
    assert table.commits()[0] == large_commit and len(table.commits()) == 2
    for before, latest in ((None, 5), (5, 4), (3, 2)):
        expected = [(value,) for value in ([latest] if key else range(latest + 1))]
        assert (
            to_sorted_rows(table.read(before).filter("unit = '7'"), "value") == expected
        )


def test_key_pushdown_limits_rows_scanned(spark, rows, output):
    table = StoredTable(spark, output, SCHEMA, ["unit"], sorted_by="unit")
    table.commit(
        spark.range(0, 400_000, 1, 2).selectExpr(
            "string(id * 7919 % 400000) AS unit", "1 AS value"
        )
    )
    keys_df = rows(("123456", 0), ("77", 0)).select("unit")
    matched_df = table.read(only=key_pushdown_filter(keys_df))
    assert sorted(matched_df.collect()) == [("123456", 1), ("77", 1)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 10_000
    assert table.read(only=key_pushdown_filter(keys_df, bound=1)).count() == 400_000


def test_intermediate_results_and_default_outputs_use_checkpoint_dir(spark):
    materialize(spark.range(3))
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert (
        checkpoint_dir in spark.sparkContext.getCheckpointDir()
        and checkpoint_dir in resolve_output_dir(spark, None)
    )
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://made-up:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
