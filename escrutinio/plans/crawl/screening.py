"""Validate all JSON and XML downloads and quarantine the unreadable ones."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir
from escrutinio.functions.addresses import address_of
from escrutinio.operators.groups import join_summary
from escrutinio.sinks.exports import write_table
from escrutinio.sources.json_documents import (
    LEGACY_RESULT,
    LIST,
    MENU,
    RESULT,
    validate_json,
)
from escrutinio.sources.tables import read_documents
from escrutinio.sources.xml_documents import screen_xml

_JSON_TABLES = {
    "menu_docs": MENU,
    "list_docs": LIST,
    "result_docs": RESULT,
    "legacy_docs": LEGACY_RESULT,
}
_XML_TABLES = ("assembly_lists", "committee_docs")


def _read_validated_fetches(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    fetches = read_documents(spark, data_dir, table)
    validated = (
        validate_json(fetches, _JSON_TABLES[table])
        if table in _JSON_TABLES
        else screen_xml(fetches)
    )
    status = F.when(F.col("readable"), "readable").otherwise("quarantined")
    return validated.select(
        *fetches.columns,
        "reason",
        status.alias("verdict"),
        F.lit(table).alias("source"),
    )


def document_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List unreadable downloads with their failure reason and whether a readable one `replaced` them.

    All downloads, including their bodies, are written in one pass to the `verdict=readable` or
    `verdict=quarantined` partition of `<output>/fetches`. Assembly list pages have no document key,
    so `replaced` is null for them.
    """
    source_dfs = (
        _read_validated_fetches(spark, data_dir, table)
        for table in (*_JSON_TABLES, *_XML_TABLES)
    )
    fetches = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    fetches = write_table(
        fetches, f"{resolve_output_dir(spark, output)}/fetches", ["verdict", "source"]
    )
    fetches = fetches.withColumn("address", address_of())

    document_key = ["address", "comision_id", "kind", "ronda", "source"]
    failed = (
        fetches.filter("verdict = 'quarantined'")
        .select(*document_key, "fetch_id", "fetched_at", "reason")
        .distinct()
    )
    readable = (
        fetches.filter("verdict = 'readable'")
        .select(*document_key)
        .distinct()
        .withColumn("landed", F.lit(True))
    )
    return join_summary(failed, readable, document_key, "left").selectExpr(
        "source",
        "fetch_id",
        "fetched_at",
        "reason",
        "if(source = 'assembly_lists', null, landed IS TRUE) AS replaced",
    )
