"""Combine votes from the current site, the legacy site and the archive into one table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir, small_tasks, run_concurrently
from escrutinio.functions.text import count_of
from escrutinio.operators.documents import is_table_document, with_tally
from escrutinio.operators.groups import disable_broadcast
from escrutinio.operators.hierarchy import TREE_KEY
from escrutinio.operators.legacy import (
    legacy_fetches,
    pact_candidates,
    standalone_candidates,
)
from escrutinio.operators.versions import split_fetches
from escrutinio.plans.inputs import read_hierarchy, read_results, read_votes
from escrutinio.sinks.exports import write_table
from escrutinio.sinks.quarantine import (
    rejects,
    split_documents_and_rejects,
    write_quarantine,
)
from escrutinio.sources.tables import read_documents
from escrutinio.vocabulary import (
    BLANK,
    COMUNA,
    COUNCIL,
    PRESIDENT,
    SPOILT,
    TABLE,
    TOTAL,
    VALID,
)

_TABLE_KEY = ["mesas_c", *TREE_KEY]
_LOCATION_COLUMNS = ["comunas_c", "circ_electoral_c", "locales_c"]
_LINE_KEY = ["pacto", "opcion"]
_COLUMNS = [*TREE_KEY, *_LOCATION_COLUMNS, "mesas_c", *_LINE_KEY, "votos"]


def _build_line(option: Column, votes: Column, pact: Column | None = None) -> Column:
    return F.struct(
        F.lit(pact).cast("string").alias("pacto"),
        option.alias("opcion"),
        votes.alias("votos"),
    )


def _extract_legacy_lines() -> Column:
    """Return a legacy document's candidate lines, followed by its spoilt and blank vote lines."""
    candidates = F.when(F.col("election") == COUNCIL, pact_candidates()).otherwise(
        standalone_candidates()
    )
    candidate_lines = F.transform(
        candidates, lambda c: _build_line(c["nombre"], count_of(c["votos"]), c["pacto"])
    )
    summary_lines = (
        _build_line(F.lit(name), count_of(F.get("doc.resumen.c", i)))
        for i, name in enumerate((SPOILT, BLANK), 1)
    )
    return F.concat(candidate_lines, F.array(*summary_lines))


def _with_position(line: Column, pos: Column) -> Column:
    """Add the position to a line, ordering the struct fields so that duplicates sort right after the first occurrence."""
    return F.struct(
        *(line[name].alias(name) for name in _LINE_KEY),
        pos.alias("pos"),
        line["votos"].alias("votos"),
    )


def _is_first_occurrence(line: Column, index: Column) -> Column:
    """Check whether a line is the first with its `pacto` and `opcion` in the document's sorted `lines` array."""
    same_pact, same_option = (
        line[name].eqNullSafe(F.get("lines", index - 1)[name]) for name in _LINE_KEY
    )
    return (index == 0) | ~(same_pact & same_option)


def _join_lines_to_locations(
    paths: DataFrame, documents: DataFrame, lines: Column
) -> DataFrame:
    """Join each polling table's `lines` to its lowest location in `paths`, keeping the first per `pacto` and `opcion`.

    Each polling table has one current document, which is joined as a single row. Lines are deduplicated within
    its array because a groupBy would make each task hold the lines of all its polling tables in memory.
    """
    tables = paths.groupBy(*_TABLE_KEY).agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("location")
    )
    sorted_lines = documents.select(
        *_TABLE_KEY, F.sort_array(F.transform(lines, _with_position)).alias("lines")
    )
    joined = tables.join(disable_broadcast(sorted_lines), _TABLE_KEY)
    return joined.select(
        *_TABLE_KEY, "location.*", F.inline(F.filter("lines", _is_first_occurrence))
    ).drop("pos")


def combined_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the polling table votes from the `site`, `legacy` and `archive` sources without double counting.

    The output has one row per source, round, election, polling table, `pacto` and `opcion`, covering candidate,
    spoilt and blank votes. The first of a document's duplicate lines is kept, and a polling table with multiple
    paths gets the lowest location codes. Results go to `<output>/combined`, partitioned by source, round and
    election; unreadable downloads and overlong entries go to `<output>/quarantine`. A rerun overwrites both.
    """
    output = resolve_output_dir(spark, output)
    with small_tasks(spark):
        fetches = legacy_fetches(read_documents(spark, data_dir, "legacy_docs"))
        hierarchy, (documents, rejected), legacy = run_concurrently(
            spark,
            lambda: read_hierarchy(spark, data_dir),
            lambda: split_documents_and_rejects(
                read_results(spark, data_dir, is_table_document())
            ),
            lambda: split_fetches(
                fetches.withColumn("lines", _extract_legacy_lines()).drop("doc")
            ),
        )
        tallies = with_tally(documents).withColumnRenamed("code", "mesas_c")
        site_lines = F.transform(
            "tally", lambda line: _build_line(line["opcion"], line["votos"])
        )
        archive = read_votes(spark, data_dir)
        sources = {
            "site": _join_lines_to_locations(
                hierarchy.paths(TABLE), tallies, site_lines
            ),
            "legacy": _join_lines_to_locations(
                hierarchy.paths(TABLE, top=COMUNA), legacy.current, F.col("lines")
            ),
            "archive": archive.withColumns(
                {"election": F.lit(PRESIDENT), "pacto": F.lit(None).cast("string")}
            ),
        }
        source_dfs = (
            df.select(F.lit(source).alias("source"), *_COLUMNS)
            for source, df in sources.items()
        )
        combined = reduce(DataFrame.union, source_dfs).filter(
            ~F.col("opcion").isin(VALID, TOTAL)
        )
        rejected_dfs = (
            rejects(hierarchy.unreadable, "list_docs"),
            rejected,
            rejects(legacy.unreadable, "legacy_docs"),
        )
        written, _ = run_concurrently(
            spark,
            lambda: write_table(combined, f"{output}/combined", ["source", *TREE_KEY]),
            lambda: write_quarantine(output, *rejected_dfs),
        )
    return written
