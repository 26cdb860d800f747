"""Parse result documents and extract their lines.

A document names its columns in `title` and lists its lines in `data` and `resumen`. Values are matched
to labels by position, regardless of their keys. An entry with more values than labels (an overlong
entry) is considered malformed and does not count as a line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.addresses import address_of, result_address_parts
from escrutinio.functions.columns import with_columns_evaluated_once
from escrutinio.functions.numbers import array_sum
from escrutinio.functions.text import count_of, is_candidate
from escrutinio.operators.groups import disable_broadcast
from escrutinio.operators.hierarchy import NODE_KEY
from escrutinio.operators.labelled import explode_labelled_rows, field_position
from escrutinio.sources.json_documents import RESULT, validate_json
from escrutinio.vocabulary import COUNT_FIELDS, PLACE, PRESIDENT, TABLE, TURNOUT

# The columns that hold a parsed document's contents.
SHEET_COLUMNS = ("labels", "entries", "n_data", "n_lines")


def with_result_address(downloads: DataFrame) -> DataFrame:
    """Add each download's `address` and the `election`, `level` and `code` parsed from it."""
    return with_columns_evaluated_once(
        downloads.withColumn("address", address_of()), **result_address_parts()
    )


def result_fetches(result_docs: DataFrame) -> DataFrame:
    """Validate result downloads and add their address, header (`labels`) and `entries`.

    The first `n_data` entries come from `data`, and `n_lines` counts all valid entries. Filters on the
    address and its parts are applied before any body is parsed.
    """
    data, summary = (
        F.coalesce(f"doc.{section}", F.array()) for section in ("data", "resumen")
    )
    content_columns = {
        "labels": F.map_values("doc.title"),
        "entries": F.transform(
            F.concat(data, summary), lambda entry: F.map_values(entry)
        ),
        "n_data": F.size(data),
    }
    fetches = (
        validate_json(with_result_address(result_docs), RESULT)
        .withColumns(content_columns)
        .drop("doc")
    )
    return fetches.withColumn("n_lines", F.size(F.filter("entries", is_line)))


def is_table_document() -> Column:
    """Return whether a fetch is the presidential result of one polling table."""
    return (F.col("election") == PRESIDENT) & (F.col("level") == TABLE)


def is_line(cells: Column) -> Column:
    """Return whether an entry has no more values than its document's header has labels."""
    return F.size(cells) <= F.size("labels")


def lines(documents: DataFrame, *fields: str) -> DataFrame:
    """Explode documents into one labelled row per line, with `pos`, `is_summary` and the `fields` as strings."""
    valid_rows = explode_labelled_rows(documents, "entries", fields).filter(
        is_line(F.col("cells"))
    )
    return valid_rows.withColumn("is_summary", F.expr("pos >= n_data")).drop("n_data")


def has_overlong_entries() -> Column:
    """Return whether a document has any entry with more values than labels."""
    return F.col("n_lines") < F.size("entries")


def overlong_entries(documents: DataFrame) -> DataFrame:
    """Return the malformed entries that `lines` filters out."""
    return explode_labelled_rows(
        documents.filter(has_overlong_entries()), "entries"
    ).filter(~is_line(F.col("cells")))


def with_documents(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each node to its current, unexploded document; nodes without one are dropped."""
    contents = documents.select(*NODE_KEY, *SHEET_COLUMNS)
    return nodes.join(disable_broadcast(contents), list(NODE_KEY[::-1]))


def with_tally(fetches: DataFrame) -> DataFrame:
    """Reduce each document to its `tally`: the `opcion` and parsed `votos` of lines with a non-null `opcion`.

    The tally is a fraction of the document's size, so it is computed before versions are shuffled.
    """

    def parse_tally_line(cells: Column) -> Column:
        opcion = F.when(is_line(cells), F.get(cells, "opcion_at"))
        return F.struct(
            opcion.alias("opcion"), count_of(F.get(cells, "votos_at")).alias("votos")
        )

    positions = {
        "opcion_at": field_position("opcion"),
        "votos_at": field_position("votos"),
    }
    tally = F.filter(
        F.transform("entries", parse_tally_line),
        lambda line: line["opcion"].isNotNull(),
    )
    return (
        fetches.withColumns(positions)
        .withColumn("tally", tally)
        .drop(*SHEET_COLUMNS, *positions)
    )


def table_tallies(result_docs: DataFrame) -> DataFrame:
    """Return the validated fetches of polling tables' presidential documents, each with its `tally`."""
    return with_tally(result_fetches(result_docs).filter(is_table_document()))


def place_turnouts(result_docs: DataFrame) -> DataFrame:
    """Return the validated fetches of polling places' turnout documents, with the place code as `locales_c`.

    Each is reduced to its `turnout`: the `mesa`, the two counts and the `participacion` of every line.
    """
    fields = ("mesa", "total_electores", "total_votantes", "participacion")
    positions = {f"{name}_at": field_position(name) for name in fields}

    def get_field(cells: Column, name: str) -> Column:
        text = F.get(cells, f"{name}_at")
        return (count_of(text) if name in COUNT_FIELDS else text).alias(name)

    turnout = F.transform(
        F.filter("entries", is_line),
        lambda cells: F.struct(*(get_field(cells, n) for n in fields)),
    )
    fetches = result_fetches(result_docs).filter(
        (F.col("election") == TURNOUT) & (F.col("level") == PLACE)
    )
    fetches = (
        fetches.withColumns(positions)
        .withColumn("turnout", turnout)
        .drop(*SHEET_COLUMNS, *positions)
    )
    return fetches.withColumnRenamed("code", "locales_c")


def candidate_tally_lines() -> Column:
    """Filter `tally` to its candidate lines."""
    return F.filter("tally", lambda line: is_candidate(line["opcion"]))


def deduplicated_tally() -> Column:
    """Deduplicate `tally` by `opcion`, keeping the first occurrence."""
    return F.filter(
        "tally",
        lambda line, index: F.array_position("tally.opcion", line["opcion"])
        == index + 1,
    )


def first_vote_count(opcion: Column | str) -> Column:
    """Return the votes of the first `tally` line matching `opcion`, or null if none matches."""
    return F.get(
        "tally.votos", F.array_position("tally.opcion", opcion).cast("int") - 1
    )


def candidate_votes() -> Column:
    """Sum the candidates' votes in `tally`."""
    return array_sum(candidate_tally_lines()["votos"])
