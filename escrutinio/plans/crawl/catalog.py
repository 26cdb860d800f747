"""Catalog the elections listed in the site's menu."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir, run_concurrently
from escrutinio.functions.addresses import address_of, root_list_address
from escrutinio.functions.numbers import total
from escrutinio.operators.hierarchy import TREE_KEY
from escrutinio.operators.labelled import Layout
from escrutinio.operators.versions import current, split_fetches
from escrutinio.plans.crawl.coverage import landing_inventory
from escrutinio.plans.inputs import read_lists
from escrutinio.sinks.exports import write_table
from escrutinio.sinks.quarantine import rejects, write_quarantine
from escrutinio.sources.json_documents import MENU, validate_json
from escrutinio.sources.tables import read_table
from escrutinio.vocabulary import COMUNA, OLD_SITE, REGION

_POSITION_COLUMNS = ("fetch_id", "ronda", "group_pos", "entry_pos")
_SUMMARY_KEYS = ("id", "nombre", "ruta", "tipo")


def _read_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_json(
        read_table(spark, data_dir, "menu_docs").withColumn("address", address_of()),
        MENU,
    )


def _extract_active_entries(menus: DataFrame) -> DataFrame:
    """Return one row per `entry` map from the groups whose own `activo` is the JSON boolean true."""
    return (
        menus.select(
            "fetch_id", "ronda", F.posexplode("doc").alias("group_pos", "group")
        )
        .filter(F.to_json("group.activo") == "true")
        .select(
            "fetch_id",
            "ronda",
            "group_pos",
            F.posexplode("group.data").alias("entry_pos", "entry"),
        )
    )


def election_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the elections in the active groups of each current menu.

    A group is active only if its own `activo` is the JSON boolean true. The result has the four main
    keys of each entry; `<output>/catalog` has a column for every key that any entry uses.
    """
    output, menus = resolve_output_dir(spark, output), split_fetches(
        _read_menus(spark, data_dir)
    )
    entries = _extract_active_entries(menus.current)

    def write_catalog() -> None:
        labelled_entries = entries.withColumns(
            {"labels": F.map_keys("entry"), "cells": F.map_values("entry")}
        )
        layout = Layout.of(labelled_entries, named_only=False)
        write_table(
            layout.widen(layout.locate(labelled_entries), _POSITION_COLUMNS),
            f"{output}/catalog",
        )

    run_concurrently(
        spark,
        write_catalog,
        lambda: write_quarantine(output, rejects(menus.unreadable, "menu_docs")),
    )
    return entries.select(
        *_POSITION_COLUMNS,
        *(F.try_element_at("entry", F.lit(key)).alias(key) for key in _SUMMARY_KEYS),
    )


def election_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the elections in the menu with those already downloaded, to show which to crawl next.

    `n_lists` and `n_results` count the requested addresses. An election without a readable root list
    cannot be traversed, so its `start_address` is set to the address of that list.
    """
    menu_elections = _extract_active_entries(
        current(_read_menus(spark, data_dir))
    ).select(
        "ronda",
        F.try_element_at("entry", F.lit("id")).alias("election"),
        F.lit("offered").alias("action"),
    )
    root_lists = read_lists(
        spark, data_dir, F.expr("level IS NOT NULL AND parent_code IS NULL")
    ).filter("readable")
    election_actions = (
        landing_inventory(spark, data_dir)
        .select(*TREE_KEY, "action", "n_addresses")
        .unionByName(
            menu_elections.union(root_lists.select(*TREE_KEY, F.lit("started"))),
            allowMissingColumns=True,
        )
        .filter("election != ''")
    )
    action = F.col("action")
    root_level = F.when(F.col("ronda") == OLD_SITE, COMUNA).otherwise(REGION)
    return election_actions.groupBy(*TREE_KEY).agg(
        F.bool_or(action == "offered").alias("offered"),
        total(F.when(action == "filtro", F.col("n_addresses"))).alias("n_lists"),
        total(F.when(action == "computo", F.col("n_addresses"))).alias("n_results"),
        F.when(
            ~F.bool_or(action == "started"), root_list_address("election", root_level)
        ).alias("start_address"),
    )
