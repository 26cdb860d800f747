"""Merge and audit the unit CSV files written by earlier runs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, run_concurrently
from escrutinio.functions.addresses import unit_file_name
from escrutinio.functions.numbers import share
from escrutinio.functions.text import count_of, empty_as_null, is_candidate
from escrutinio.operators.cleaning import RULES, clean, rules_for
from escrutinio.operators.documents import first_vote_count, table_tallies
from escrutinio.operators.groups import disable_broadcast
from escrutinio.operators.hierarchy import TREE_KEY
from escrutinio.operators.labelled import Layout, is_named
from escrutinio.operators.landing import FILE_KEY, PATH, file_records
from escrutinio.operators.versions import current
from escrutinio.plans.hierarchy.nodes import hierarchy_paths
from escrutinio.plans.inputs import build_election_scope, read_unit_files
from escrutinio.sinks.exports import write_table
from escrutinio.sinks.quarantine import get_damaged_files, write_quarantine
from escrutinio.sources.csv_files import parse_csv_files
from escrutinio.sources.folders import read_csv_folder
from escrutinio.sources.tables import read_documents
from escrutinio.vocabulary import PRESIDENT, REGION, UNIT


def export_merged_unit_files(files: DataFrame, output: str) -> DataFrame:
    """Union unit files by column name, then clean and export each election.

    Each election with cleaning rules is written to `<output>/gathered/<election>`, partitioned by
    ronda, with all named columns from its files. Returns the main fields of the cleaned records.
    """
    parsed = materialize(parse_csv_files(files.filter(F.col("election").isin(*RULES))))
    fields = ("opcion", "partido", "votos", "mesa", "total_electores")
    leading_cols = [*FILE_KEY, "pos", *PATH]
    derived_cols = ["tipo_mesa", "reg_cod"]

    def export_election(election: str) -> DataFrame:
        election_files = parsed.filter(build_election_scope(election))
        layout = Layout.of(election_files).without(PATH)
        cleaned = clean(
            file_records(layout.locate(election_files), *PATH, *fields), election
        )
        write_table(
            layout.widen(cleaned, leading_cols, derived_cols, empty_as_null),
            f"{output}/gathered/{election}",
            ["ronda"],
        )
        return cleaned.select(*leading_cols, *fields, *derived_cols)

    *election_dfs, _ = run_concurrently(
        files.sparkSession,
        *(partial(export_election, election) for election in RULES),
        lambda: write_quarantine(output, get_damaged_files(parsed)),
    )
    count_cols = {name: count_of(name) for name in ("votos", "total_electores")}
    return reduce(DataFrame.union, election_dfs).withColumns(count_cols)


def gather_unit_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the files in `unit_files` by column name, then clean and export them by election."""
    return export_merged_unit_files(
        read_documents(spark, data_dir, "unit_files"), resolve_output_dir(spark, output)
    )


def gather_folder(
    spark: SparkSession,
    data_dir: str,
    ronda: str,
    election: str,
    output: str | None = None,
) -> DataFrame:
    """Merge, clean and export a directory of unit CSV files for one election."""
    rules_for(election)
    return export_merged_unit_files(
        read_csv_folder(spark, data_dir, ronda, election),
        resolve_output_dir(spark, output),
    )


def unit_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every unit file for corruption, truncated records and header drift before merging."""
    named_labels = F.filter("labels", lambda label: is_named(label))
    return read_unit_files(spark, data_dir).select(
        *FILE_KEY,
        "status",
        F.size("records").cast("bigint").alias("n_records"),
        F.array_size("labels").alias("n_columns"),
        (F.array_size("labels") - F.array_size(named_labels)).alias("n_unnamed"),
        F.array_join(named_labels, "|").alias("header"),
    )


def landing_completeness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the expected unit files in each region that are landed, unusable or missing.

    Failed units are not recorded, so the expected files are derived from the hierarchy. The names
    of unusable and missing files are written to `<output>/outstanding_files`.
    """
    paths = hierarchy_paths(spark, data_dir, UNIT, REGION)
    expected = paths.select(
        *TREE_KEY, "regiones_c", unit_file_name().alias("file_name")
    ).distinct()
    state = F.when(F.size("records") > 0, "landed").otherwise("unusable")
    actual = read_unit_files(spark, data_dir).select(*FILE_KEY, state.alias("state"))
    files = materialize(
        expected.join(actual, list(FILE_KEY), "left").fillna({"state": "missing"})
    )
    write_table(
        files.filter("state != 'landed'"),
        f"{resolve_output_dir(spark, output)}/outstanding_files",
    )
    state_counts = (
        F.count_if(F.col("state") == state).alias(f"n_{state}")
        for state in ("landed", "unusable", "missing")
    )
    regions = files.groupBy(*TREE_KEY, "regiones_c").agg(
        F.count("*").alias("n_expected"), *state_counts
    )
    return regions.withColumn("landed_share", share("n_landed", "n_expected"))


def stale_unit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find presidential unit files whose counts were later corrected, so only those need reloading."""
    records = file_records(
        read_unit_files(spark, data_dir, build_election_scope(PRESIDENT)),
        "mesas_c",
        "opcion",
        "votos",
    )
    landed_votes = (
        records.filter(is_candidate())
        .withColumn("landed", count_of("votos"))
        .drop("votos")
    )
    documents = current(table_tallies(read_documents(spark, data_dir, "result_docs")))
    published_tallies = documents.select(
        "ronda", F.col("code").alias("mesas_c"), "tally"
    )
    table_diffs = (
        landed_votes.join(disable_broadcast(published_tallies), ["mesas_c", "ronda"])
        .filter(F.array_contains("tally.opcion", F.col("opcion")))
        .withColumn("votos", first_vote_count(F.col("opcion")))
        .groupBy("ronda", "file_name", "mesas_c")
        .agg(
            F.count("*").alias("n_compared"),
            F.count_if(F.expr("votos IS DISTINCT FROM landed")).alias("n_changed"),
            F.sum(F.zeroifnull("votos") - F.zeroifnull("landed")).alias("net_change"),
        )
    )
    file_diffs = table_diffs.groupBy("ronda", "file_name").agg(
        F.sum("n_compared").alias("n_compared"),
        F.sum("n_changed").alias("n_changed"),
        F.count_if(F.col("n_changed") > 0).alias("n_tables_changed"),
        F.sum("net_change").alias("net_change"),
    )
    return file_diffs.filter("n_changed > 0")
