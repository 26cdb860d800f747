"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from escrutinio.functions.numbers import total
from escrutinio.operators.groups import broadcast_if_small, with_group_totals
from escrutinio.operators.hierarchy import TREE_KEY
from escrutinio.operators.landing import unit_sheets
from escrutinio.plans.assembly.committees import attendance_rates
from escrutinio.plans.audits.documents import (
    published_totals_check,
    tally_arithmetic_check,
)
from escrutinio.plans.hierarchy.nodes import hierarchy_closure, hierarchy_paths
from escrutinio.plans.inputs import build_election_scope, read_site
from escrutinio.plans.landing.files import stale_unit_files
from escrutinio.plans.legacy.pages import page_list_check
from escrutinio.plans.results.combined import combined_results
from escrutinio.plans.stacked.rankings import comuna_winners, round_swing
from escrutinio.plans.stacked.totals import level_totals
from escrutinio.sinks.landing import land_sheets, get_landing_store
from escrutinio.sources.tables import read_documents, read_table, table_path
from escrutinio.vocabulary import TURNOUT


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


def test_documents_are_filtered_by_url_and_parsed_once(spark, sample, plan_of):
    plan = plan_of(tally_arithmetic_check(spark, sample))
    assert plan.count("from_json(") == 1
    assert "elecciones_presidente" in plan[plan.index("from_json(") :]


@pytest.mark.parametrize("job", [page_list_check, attendance_rates])
def test_validation_udf_is_vectorized_and_evaluated_once(spark, sample, plan_of, job):
    plan = plan_of(job(spark, sample))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_versions_are_partially_deduplicated_before_shuffle(spark, sample, plan_of):
    plan = plan_of(comuna_winners(spark, sample))
    assert re.search(r"WindowGroupLimit .*Partial", plan[plan.rindex("Exchange") :])


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample, plan_of):
    plan = plan_of(round_swing(spark, sample), "formatted")
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert set(columns) == {
        "row_id",
        "ronda",
        "comunas_c",
        "mesas_c",
        "opcion",
        "votos",
        "landed_at",
    }
    assert re.search(r"PushedFilters: .*In\(opcion.*In\(ronda", plan)


def test_group_totals_join_splits_skewed_partitions(spark, plan_of):
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    totals_df = with_group_totals(skewed_df, ["key"], sum_of_ids=total("id"))
    assert len(totals_df.collect()) == 100_000
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize(("bound", "is_broadcast"), [(3, True), (2, False)])
def test_keys_are_broadcast_only_within_row_limit(spark, plan_of, bound, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    keys_df = broadcast_if_small(
        session.range(100).selectExpr("id % 3 AS id").distinct(), bound
    )
    unmatched_df = session.range(5).join(keys_df, "id", "left_anti")
    assert ("Broadcast" in plan_of(unmatched_df)) == is_broadcast
    assert sorted(unmatched_df.collect()) == [(3,), (4,)]


def test_parsed_text_is_not_broadcast_even_for_small_files(spark, sample, plan_of):
    assert "Broadcast" not in plan_of(stale_unit_files(spark, sample))


def test_hierarchy_traversal_reuses_one_broadcast_for_small_levels(
    spark, sample, plan_of
):
    paths_df = hierarchy_paths(spark, sample, "mesas", "regiones")
    paths_df.collect()
    final_plan = plan_of(paths_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("BroadcastHashJoin") == 6
        and final_plan.count("ReusedExchange") == 5
    )


@pytest.mark.parametrize("job", [hierarchy_paths, hierarchy_closure])
def test_large_hierarchy_traversal_prunes_each_scan_to_one_level(
    spark, sample, plan_of, monkeypatch, job
):
    monkeypatch.setattr("escrutinio.operators.hierarchy.BROADCAST_BYTES", 0)
    plan = plan_of(job(spark, sample), "formatted")
    assert (
        len(re.findall(r"PartitionFilters: .*\(level#\d+ = \w+\)", plan))
        == plan.count("ReadSchema")
        > 6
    )


def test_partition_pruning_applies_to_landed_data_and_rejects(
    spark, sample, plan_of, output
):
    site = read_site(spark, sample)
    landed_df = land_sheets(
        get_landing_store(spark, output),
        unit_sheets(site.hierarchy.units(), site.hierarchy, site.documents),
    )
    assert re.search(
        r"PartitionFilters: .*= participacion",
        plan_of(landed_df.filter(build_election_scope(TURNOUT)), "formatted"),
    )
    plan = plan_of(site.rejects, "formatted")
    assert (
        len(re.findall(r"PartitionFilters: .*(verdict|level)#", plan))
        == plan.count("ReadSchema")
        == 3
    )


def test_totals_are_aggregated_by_place_before_explode(
    spark, sample, plan_of, monkeypatch
):
    monkeypatch.setattr(
        "escrutinio.plans.stacked.totals.write_table", lambda df, *_: df
    )
    for job, generate_node in (
        (level_totals, "Generate inline"),
        (published_totals_check, "Generate explode(map"),
    ):
        plan = plan_of(job(spark, sample))
        assert "partial_sum(votos" in plan[plan.index(generate_node) :]


def test_combined_results_do_not_aggregate_exploded_rows(
    spark, sample, plan_of, monkeypatch
):
    monkeypatch.setattr(
        "escrutinio.plans.results.combined.write_table", lambda df, *_: df
    )
    groupings = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]", plan_of(combined_results(spark, sample))
    )
    assert {frozenset(re.findall(r"(\w+)#", keys)) for keys in groupings} == {
        frozenset(["mesas_c", *TREE_KEY])
    }


@pytest.mark.parametrize(
    ("own", "used"), [("1g", [str(16 * 2**20), str(8 * 2**20)]), ("1m", ["1m", "1m"])]
)
def test_combined_results_cap_partition_sizes_and_restore_session_config(
    spark, sample, monkeypatch, own, used
):
    session, observed_sizes = spark.newSession(), []
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    for key in config_keys:
        session.conf.set(key, own)

    def record_sizes(*_):
        observed_sizes.extend(map(session.conf.get, config_keys))

    monkeypatch.setattr("escrutinio.plans.results.combined.write_table", record_sizes)
    combined_results(session, sample)
    assert observed_sizes == used
    assert list(map(session.conf.get, config_keys)) == [own, own]


def test_documents_are_repartitioned_only_with_too_few_input_files(
    spark, data_root, plan_of, output
):
    single_file_dir = str(data_root / "sf0.1")
    cores = spark.sparkContext.defaultParallelism
    assert (
        "Exchange" in plan_of(read_documents(spark, single_file_dir, "result_docs"))
    ) == (cores > 1)
    read_table(spark, single_file_dir, "result_docs").repartition(cores).write.parquet(
        table_path(output, "result_docs")
    )
    assert "Exchange" not in plan_of(read_documents(spark, output, "result_docs"))
