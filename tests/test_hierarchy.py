"""Tests for hierarchy traversal and the jobs that maintain the unit list. Malformed downloads are synthetic."""

from pathlib import Path

from escrutinio.plans.crawl.catalog import election_catalog, election_coverage
from escrutinio.plans.crawl.coverage import fetch_frontier
from escrutinio.plans.hierarchy.levels import (
    levels_refresh,
    get_levels_store,
    levels_table,
    read_levels,
)
from escrutinio.plans.hierarchy.linkage import fused_table_groups
from escrutinio.plans.hierarchy.lists import walk_list_check
from escrutinio.plans.hierarchy.nodes import (
    division_nodes,
    hierarchy_closure,
    hierarchy_conflicts,
    hierarchy_paths,
    node_slugs,
)
from escrutinio.plans.inputs import build_election_scope, read_hierarchy
from escrutinio.vocabulary import LEVELS, PRESIDENT, TURNOUT, UNIT, UNIT_LIST_COLUMNS
from tests.builders import after_polls_close
from tests.compare import assert_rows_equal, quarantined, to_sorted_rows


def test_merges_partial_and_mirrored_lists(spark, tables, output):
    tables.listing(
        "regiones",
        None,
        [(301, "Old name"), ("0301", "Other"), (None, "No code")],
        minute=1,
    )
    tables.listing(
        "regiones",
        None,
        [("301", None), (301, "Second entry")],
        minute=2,
        host="b.example",
    )
    tables.listing("regiones", None, '[{"c":301,"d":"cut', minute=3)
    nodes_df = division_nodes(spark, tables.save(), output)
    assert_rows_equal(
        nodes_df.select("code", "name", "first_seen"),
        [("301", None, after_polls_close(1)), ("0301", "Other", after_polls_close(1))],
    )
    assert quarantined(output, "reason", "content") == [
        ("malformed", '[{"c":301,"d":"cut')
    ]


def test_node_with_two_parents_has_two_paths(spark, tables):
    tables.unit("7", {"9": [("1", "1V")], "childless": []})
    tables.unit("8", {"9": []})
    data_dir = tables.save()
    paths_df = hierarchy_paths(spark, data_dir).select(
        "election", "circ_electoral_c", "mesas_c"
    )
    assert_rows_equal(
        paths_df,
        [
            (PRESIDENT, "7", "1"),
            (PRESIDENT, "8", "1"),
            *((TURNOUT, unit, None) for unit in "778"),
        ],
    )
    assert set(
        to_sorted_rows(hierarchy_conflicts(spark, data_dir), "code", "parents")
    ) == {("9", "7,8")}
    ancestors_df = hierarchy_closure(spark, data_dir).filter(
        "level = 'mesas' AND distance <= 3"
    )
    assert to_sorted_rows(ancestors_df, "ancestor_code", "n_chains") == [
        ("0301", 2),
        ("7", 1),
        ("8", 1),
        ("9", 1),
    ]


def test_broadcasts_only_levels_within_size_threshold(spark, tables, monkeypatch):
    tables.unit("7", {"9": [(code, "1V") for code in range(100)]})
    monkeypatch.setattr("escrutinio.operators.hierarchy.BROADCAST_BYTES", 1_000)
    hierarchy = read_hierarchy(spark, tables.save())
    assert hierarchy.small_levels == set(LEVELS[:-1])
    assert hierarchy.paths("mesas").count() == 100


def test_cached_list_takes_precedence_over_traversal_unless_overwritten(
    spark, tables, output
):
    tables.unit("07", {})
    tables.unit("new", {}, saved=False)
    tables.unit("08", {}, ronda="sv", saved=False)
    tables.listing(
        "circ_electoral", "0301", [("08", ' "A",\r\nB ')], ronda="sv", minute=1
    )
    data_dir = tables.save()

    first_run_df = levels_table(spark, data_dir, output)
    assert set(to_sorted_rows(first_run_df, "cod_circ", "source")) == {
        ("07", "cache"),
        ("08", "walk"),
    }
    rerun_df = levels_table(spark, data_dir, output)
    assert set(to_sorted_rows(rerun_df, "source")) == {("cache",)}
    assert_rows_equal(rerun_df.drop("source"), first_run_df.drop("source"))
    assert_rows_equal(read_levels(spark, output), first_run_df.drop("source"))
    assert len(list(Path(output).glob("levels/ronda=*/election=*/*.csv"))) == 4

    levels_table(spark, data_dir, output, overwrite=True)
    assert set(to_sorted_rows(read_levels(spark, output), "cod_circ")) == {
        ("07",),
        ("08",),
        ("new",),
    }


def test_cached_list_with_new_units_takes_precedence_over_previous_output(
    spark, tables, output
):
    tables.unit("07", {})
    levels_table(spark, tables.save(), output)
    tables.unit("08", {})
    assert (
        to_sorted_rows(levels_table(spark, tables.save(), output), "cod_circ")
        == [("07",)] * 2 + [("08",)] * 2
    )


def test_node_slugs_include_names_from_untraversed_lists(spark, tables):
    tables.listing("regiones", None, [("1", "Norte")])
    full_list_path = "/data/concejal/filters/circ_electoral/allcountry.json"
    tables.download(
        "list_docs",
        full_list_path,
        [{"c": 1, "d": "NORTE"}, {"c": 2, "d": "Former"}, {"d": "No code"}],
    )
    tables.download("list_docs", full_list_path, [{"c": 2, "d": "Sur"}], minute=1)
    slugs = to_sorted_rows(node_slugs(spark, tables.save()))
    assert slugs == [("NORTE", "norte", 2), ("Norte", "norte", 2), ("Sur", "sur", 1)]


def test_refresh_syncs_store_with_hierarchy_and_is_idempotent(spark, tables, output):
    for code in ("same", "renamed"):
        tables.unit(code, {})
    tables.unit("added", {}, saved=False)
    tables.listing("circ_electoral", "0301", [("renamed", None)], minute=1)
    tables.add(
        "level_cache",
        election=PRESIDENT,
        **dict.fromkeys(UNIT_LIST_COLUMNS[::2], "removed"),
    )
    data_dir = tables.save()
    store = get_levels_store(spark, output)

    changes_df = levels_refresh(spark, data_dir, output).filter(
        build_election_scope(PRESIDENT)
    )
    expected = {
        "same": "unchanged",
        "renamed": "renamed",
        "added": "added",
        "removed": "removed",
    }
    assert dict(to_sorted_rows(changes_df, "cod_circ", "change")) == expected
    assert_rows_equal(store.read(), hierarchy_paths(spark, data_dir, UNIT))
    commits = store.commits()
    assert set(to_sorted_rows(levels_refresh(spark, data_dir, output), "change")) == {
        ("unchanged",)
    }
    assert store.commits() == commits


def test_crawl_frontier_stops_at_missing_or_unreadable_documents(spark, tables, output):
    tables.unit("7", {"9": [("1", "1V"), ("2", "2V")]})
    tables.listing("locales", "7", [("10", "Never listed")])
    tables.place_turnout("9", [])
    tables.result("1", "")
    tables.result("1", {}, host="b.example")
    tables.add("result_docs", **tables.result("2", "<html>503</html>"))
    tables.result("2", None)
    fetch_frontier(spark, tables.save(), "c.example", output)
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/frontier"), "url", "attempts"
    ) == [
        ("https://c.example/data/elecciones_presidente/computomesas/2.json", 2),
        (
            "https://c.example/data/elecciones_presidente/filters/mesas/bylocales/10.json",
            0,
        ),
    ]


def test_catalog_includes_only_groups_whose_active_flag_is_boolean_true(
    spark, tables, output
):
    groups = [
        {"activo": flag, "data": [{"id": repr(flag)}]}
        for flag in ("true", 1, False, None)
    ]
    groups.append(
        {
            "activo": True,
            "data": [{"id": "e", "activo": False}, {"ID": 2, "ronda": "x"}],
        }
    )
    tables.download("menu_docs", "/menu.json", groups)
    tables.download("menu_docs", "/menu.json", {"error": "busy"}, minute=1)
    catalog_df = election_catalog(spark, tables.save(), output)
    assert to_sorted_rows(catalog_df, "group_pos", "entry_pos", "id") == [
        (4, 0, "e"),
        (4, 1, None),
    ]
    assert len(spark.read.parquet(f"{output}/catalog").columns) == 8
    assert quarantined(output, "reason") == [("shape",)]


def test_election_without_readable_root_list_is_reported_as_not_started(spark, tables):
    tables.download(
        "menu_docs",
        "/menu.json",
        [{"activo": True, "data": [{"id": "new"}, {"id": "walked"}, {}]}],
    )
    tables.listing("regiones", None, [], "walked")
    tables.result("1", {}, election="walked")
    tables.listing("comunas", None, "", "withdrawn", ronda="old")
    assert to_sorted_rows(election_coverage(spark, tables.save())) == [
        ("old", "withdrawn", False, 1, 0, "/data/withdrawn/filters/comunas/all.json"),
        ("pv", "new", True, 0, 0, "/data/new/filters/regiones/all.json"),
        ("pv", "walked", True, 1, 1, None),
    ]


def test_long_chain_of_merged_polling_tables_forms_one_connected_component(
    spark, tables
):
    for booth in range(0, 200, 2):
        tables.votes(f"{booth:03}", {"Ana": 1}, mesas_d=f"{booth}V-{booth + 1}V")
        tables.votes(
            f"{booth:03}", {"Ana": 1}, mesas_d=f"{booth + 1}-{booth + 2}M", ronda="sv"
        )
    tables.votes("unlabelled", {"Ana": 1}, mesas_d=None)
    tables.votes("elsewhere", {"Ana": 1}, mesas_d="1", locales_c="2")
    groups = set(
        to_sorted_rows(
            fused_table_groups(spark, tables.save()), "group_id", "n_tables", "n_booths"
        )
    )
    assert groups == {
        ("pv:000", 200, 201),
        ("pv:unlabelled", 1, 0),
        ("pv:elsewhere", 1, 1),
    }


def test_reconciles_traversal_with_full_and_skip_level_lists(spark, tables, output):
    tables.unit(
        "7", {"9": [("1", "1V")], "10": [("1", "1V"), ("2", "2V")], "dead end": []}
    )
    tables.listing("comunas", None, [("older", "Comuna")])
    tables.listing("circ_electoral", "older", [("8", "Unidad")])
    base_path = f"/data/{PRESIDENT}/filters"
    listings = [
        ("circ_electoral/allchile", ["7", "07", None]),
        ("circ_electoral/allchile", ["7", "8"]),
        ("circ_electoral/byregion/3015", ["7", "8"]),
        ("locales/all", []),
        ("mesas/bycomuna/0301", [1]),
        ("mesas/bycomuna/301", [1]),
        ("comunas/bycomuna/0301", [1]),
        ("comunas/bylocales/9", [1]),
        ("provincias/all", [1]),
    ]
    for name, codes in listings:
        tables.download(
            "list_docs", f"{base_path}/{name}.json", [{"c": code} for code in codes]
        )
    tables.download("list_docs", f"{base_path}/mesas/all.json", "[cut")

    summary_df = walk_list_check(spark, tables.save(), output)
    assert to_sorted_rows(
        summary_df.filter("form != 'child'").drop("ronda", "election", "level")
    ) == [
        (f"{base_path}/circ_electoral/allchile.json", "whole", 3, 1, 0),
        (f"{base_path}/circ_electoral/byregion/3015.json", "skip", 2, 1, 0),
        (f"{base_path}/comunas/all.json", "whole", 1, 0, 1),
        (f"{base_path}/locales/all.json", "whole", 0, 0, 3),
        (f"{base_path}/mesas/bycomuna/0301.json", "skip", 1, 0, 1),
        (f"{base_path}/mesas/bycomuna/301.json", "skip", 1, 1, 0),
        (f"{base_path}/regiones/all.json", "whole", 1, 0, 0),
        (f"/data/{TURNOUT}/filters/regiones/all.json", "whole", 1, 0, 0),
    ]
    differences_df = spark.read.parquet(f"{output}/differences").filter(
        "level = 'mesas' OR form = 'child'"
    )
    assert to_sorted_rows(differences_df, "address", "code", "side") == [
        (f"{base_path}/mesas/bycomuna/0301.json", "2", "walk"),
        (f"{base_path}/mesas/bycomuna/301.json", "1", "list"),
    ]
