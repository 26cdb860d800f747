"""Resume an interrupted load into the landing store, or refresh its units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import materialize, resolve_output_dir, run_concurrently
from escrutinio.functions.numbers import total
from escrutinio.operators.documents import lines
from escrutinio.operators.landing import (
    FILE_KEY,
    UNIT_KEY,
    file_records,
    file_sheets,
    unit_sheets,
    votes_or_voters,
    exclude_landed_units,
)
from escrutinio.plans.inputs import (
    get_election_scope,
    read_saved_units,
    read_site,
    read_unit_files,
)
from escrutinio.sinks.exports import write_table
from escrutinio.sinks.landing import land_sheets, get_landing_store
from escrutinio.sinks.quarantine import get_damaged_files, rejects, write_quarantine
from escrutinio.vocabulary import UNIT


def resume_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the units in the cached list that have no file yet, and report the action for every unit.

    A unit is `kept` if it is in `unit_files` or was loaded by an earlier restart, `landed` if this
    run adds it to `<output>/landing`, and `nothing` if none of its documents could be read. The
    report is also written to `<output>/units`, partitioned by action.
    """
    output = resolve_output_dir(spark, output)
    store = get_landing_store(spark, output)
    expected_units = read_saved_units(spark, data_dir)
    scope = get_election_scope(expected_units)

    def count_existing_rows() -> DataFrame:
        file_counts = read_unit_files(spark, data_dir, scope).selectExpr(
            *FILE_KEY, "bigint(size(records)) AS n_rows"
        )
        store_counts = (
            store.read().groupBy(*FILE_KEY).agg(F.sum("n_lines").alias("n_rows"))
        )
        file_counts = materialize(file_counts)
        return file_counts.unionByName(exclude_landed_units(store_counts, file_counts))

    site, existing_units = run_concurrently(
        spark, lambda: read_site(spark, data_dir, scope), count_existing_rows
    )
    landed, _ = run_concurrently(
        spark,
        lambda: land_sheets(
            store,
            unit_sheets(
                exclude_landed_units(expected_units, existing_units),
                site.hierarchy,
                site.documents,
            ),
        ),
        lambda: write_quarantine(output, site.rejects),
    )
    report = (
        expected_units.select(*FILE_KEY)
        .distinct()
        .join(
            existing_units.withColumnRenamed("n_rows", "kept"), list(FILE_KEY), "left"
        )
        .join(
            landed.groupBy(*FILE_KEY).agg(F.sum("n_lines").alias("landed")),
            list(FILE_KEY),
            "left",
        )
        .selectExpr(
            *FILE_KEY,
            "CASE WHEN kept IS NOT NULL THEN 'kept' WHEN landed > 0 THEN 'landed' ELSE 'nothing' END AS action",
            "coalesce(kept, landed, 0) AS n_rows",
        )
    )
    return write_table(report, f"{output}/units", ["action"])


def overwrite_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly flattened units into the store at `<output>/landing`, and report the action for each.

    The first run loads `unit_files` into the store. Units are keyed by code, so a unit that was
    also saved under a former name is `replaced` in full. A unit with no new rows is `kept`,
    and one with no existing rows is `inserted`.
    """
    output = resolve_output_dir(spark, output)
    store = get_landing_store(spark, output, UNIT_KEY)

    def load_files() -> DataFrame:
        files = materialize(read_unit_files(spark, data_dir))
        if not store.commits():
            store.commit(file_sheets(files).filter(f"{UNIT}_c IS NOT NULL"))
        records_without_unit = file_records(files, f"{UNIT}_c").filter(
            f"{UNIT}_c IS NULL"
        )
        return get_damaged_files(files).union(
            rejects(records_without_unit, "unit_files", "no_unit")
        )

    site, file_rejects = run_concurrently(
        spark, lambda: read_site(spark, data_dir), load_files
    )
    units = site.hierarchy.units()
    existing = store.read()
    upserted, _ = run_concurrently(
        spark,
        lambda: land_sheets(
            store, unit_sheets(units, site.hierarchy, site.documents), "upsert"
        ),
        lambda: write_quarantine(output, site.rejects, file_rejects),
    )

    def aggregate_by_unit(df: DataFrame, prefix: str) -> DataFrame:
        rows = lines(df, "votos", "total_votantes")
        return rows.groupBy(*UNIT_KEY).agg(
            F.count("*").alias(prefix),
            total(votes_or_voters()).alias(f"{prefix}_total"),
        )

    return (
        aggregate_by_unit(existing, "old")
        .join(aggregate_by_unit(upserted, "new"), list(UNIT_KEY), "full")
        .selectExpr(
            *UNIT_KEY,
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'replaced' END AS action",
            "coalesce(old, 0) AS rows_before",
            "coalesce(new, old) AS rows_after",
            "coalesce(new_total, old_total) AS total_after",
        )
    )
