"""Parse the legacy site's polling table documents, which nest pacts, subpacts and candidates.

An entry has a name `a`, a party `b`, votes `c`, an elected flag `f` and children `sd`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.operators.documents import with_result_address
from escrutinio.sources.json_documents import LEGACY_RESULT, validate_json
from escrutinio.vocabulary import TABLE


def legacy_fetches(legacy_docs: DataFrame, election: str | None = None) -> DataFrame:
    """Validate polling table documents, optionally filtered by `election`, with the table code as `mesas_c`."""
    table_docs = with_result_address(legacy_docs).filter(F.col("level") == TABLE)
    if election is not None:
        table_docs = table_docs.filter(F.col("election") == election)
    return validate_json(table_docs.withColumnRenamed("code", "mesas_c"), LEGACY_RESULT)


def runner(
    entry: Column, pact: Column | None = None, subpact: Column | None = None
) -> Column:
    """Convert an entry to a candidate struct: `pacto`, `subpacto`, `partido`, `nombre`, `votos` (string) and `mark`."""
    null_string = F.lit(None).cast("string")
    return F.struct(
        (null_string if pact is None else pact["a"]).alias("pacto"),
        (null_string if subpact is None else subpact["a"]).alias("subpacto"),
        entry["b"].alias("partido"),
        entry["a"].alias("nombre"),
        entry["c"].alias("votos"),
        entry["f"].alias("mark"),
    )


def standalone_candidates() -> Column:
    """Extract candidates from a document that lists them as top-level entries."""
    return F.transform("doc.data", lambda entry: runner(entry))


def runners_of(pact: Column) -> Column:
    """Flatten one pact into its candidates. A child without `sd` is a candidate; any other is a subpact."""

    def extract_candidates(child: Column) -> Column:
        subpact_candidates = F.transform(
            child["sd"], lambda entry: runner(entry, pact, child)
        )
        return F.coalesce(subpact_candidates, F.array(runner(child, pact)))

    return F.coalesce(F.flatten(F.transform(pact["sd"], extract_candidates)), F.array())


def pact_candidates() -> Column:
    """Extract candidates from a document whose top-level entries are pacts."""
    return F.flatten(F.transform("doc.data", runners_of))
