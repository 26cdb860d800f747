"""Process results scraped as HTML pages, one for each selection in the site's drop-downs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escrutinio.cluster import resolve_output_dir, run_concurrently
from escrutinio.functions.numbers import total
from escrutinio.functions.text import count_of, is_placeholder, null_as_empty
from escrutinio.operators.versions import current, split_fetches
from escrutinio.sinks.exports import write_table
from escrutinio.sinks.quarantine import rejects, write_quarantine
from escrutinio.sources.html_pages import validate_pages
from escrutinio.sources.tables import read_documents

_PAGE_KEY = ["chosen"]
_PAGE_ORDER = ["fetched_at", "page_id"]
_DROPDOWN_COLUMNS = ("region", "comuna", "circ", "local_nombre")


def _read_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_pages(read_documents(spark, data_dir, "result_pages"))


def _is_fully_selected() -> Column:
    return ~F.exists("chosen", is_placeholder)


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract named result rows, each with its list `heading`, from pages with every drop-down selected.

    Candidates are numbered, so `is_candidate` is true when the name starts with a digit. Any other
    row is a list heading, which is forward-filled until the next heading.
    """
    rows = (
        pages.filter(_is_fully_selected())
        .select("page_id", "chosen", F.posexplode("rows").alias("row_no", "cells"))
        .withColumns({"name": F.get("cells", 0), "votos": count_of(F.get("cells", 2))})
        .filter("name != ''")
        .withColumn("is_candidate", F.col("name").rlike(r"\A[0-9]"))
    )
    heading = F.when(
        ~F.col("is_candidate"),
        F.expr("struct(row_no, name AS lista, votos AS printed)"),
    )
    page_window = Window.partitionBy(*_PAGE_KEY, "page_id").orderBy("row_no")
    return rows.withColumn(
        "heading", F.last(heading, ignorenulls=True).over(page_window)
    )


def page_results_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the candidates from the latest pages, with their list and polling place, to `<output>/candidates`."""
    output = resolve_output_dir(spark, output)
    pages = split_fetches(
        _read_result_pages(spark, data_dir).drop("options"), _PAGE_KEY, _PAGE_ORDER
    )
    candidates = (
        extract_table_rows(pages.current)
        .filter("is_candidate")
        .selectExpr(
            "page_id",
            "row_no",
            *(
                f"get(chosen, {position}) AS {name}"
                for position, name in enumerate(_DROPDOWN_COLUMNS)
            ),
            "heading.lista",
            "name AS candidato",
            "get(cells, 1) AS partido",
            "votos",
            "get(cells, 3) AS electo",
        )
    )
    written, _ = run_concurrently(
        spark,
        lambda: write_table(candidates, f"{output}/candidates"),
        lambda: write_quarantine(output, rejects(pages.unreadable, "result_pages")),
    )
    return written


def page_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each list's published total on a page with the sum of its candidates' votes."""
    list_totals = (
        extract_table_rows(
            current(_read_result_pages(spark, data_dir), _PAGE_KEY, _PAGE_ORDER)
        )
        .filter("heading IS NOT NULL")
        .groupBy(*_PAGE_KEY, "page_id", "heading")
        .agg(
            F.count_if("is_candidate").alias("n_candidates"),
            total(F.when(F.col("is_candidate"), F.col("votos"))).alias("summed"),
        )
    )
    return list_totals.selectExpr(
        "page_id",
        "heading.*",
        "n_candidates",
        "summed",
        "heading.printed = summed AS agrees",
    )


def dropdown_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paths available in the pages' drop-downs; `n_pages` is 0 for those not yet scraped."""
    selected_prefixes = F.expr(
        "transform(chosen, (label, n) -> struct(slice(chosen, 1, n + 1) AS labels, false AS offered))"
    )
    option_paths = F.expr(
        """flatten(transform(slice(options, 1, size(chosen)), (texts, n) ->
            transform(texts, text -> struct(concat(slice(chosen, 1, n), array(text)) AS labels, true AS offered))))"""
    )
    all_paths = F.when(
        _is_fully_selected(), F.concat(option_paths, selected_prefixes)
    ).otherwise(option_paths)
    return (
        current(_read_result_pages(spark, data_dir), _PAGE_KEY, _PAGE_ORDER)
        .select(F.inline(all_paths))
        .filter(
            F.forall(
                "labels",
                lambda label: (null_as_empty(label) != "") & ~is_placeholder(label),
            )
        )
        .groupBy("labels")
        .agg(
            F.bool_or("offered").alias("is_offered"),
            F.count_if(~F.col("offered")).alias("n_pages"),
        )
        .filter("is_offered")
        .select("labels", F.size("labels").alias("depth"), "n_pages")
    )
