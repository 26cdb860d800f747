"""Cleaning rules, keyed by election name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.text import region_number, table_type
from escrutinio.vocabulary import PRESIDENT, TOTAL, TURNOUT, TURNOUT_TOTAL, VALID


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning settings for one election: its row label column, subtotal labels and polling table label column."""

    line_label: str
    subtotals: tuple[str, ...]
    table_label: str


# Add an entry here to support another election in all jobs.
RULES = {
    PRESIDENT: CleaningRules(
        line_label="opcion", subtotals=(VALID, TOTAL), table_label="mesas_d"
    ),
    TURNOUT: CleaningRules(
        line_label="mesa", subtotals=(TURNOUT_TOTAL,), table_label="mesa"
    ),
}


def rules_for(election: str) -> CleaningRules:
    """Return an election's cleaning rules, or raise `ValueError` if none are defined."""
    if election not in RULES:
        raise ValueError(
            f"No cleaning rules for election {election!r}; there are rules for {', '.join(RULES)}"
        )
    return RULES[election]


def clean(df: DataFrame, election: str) -> DataFrame:
    """Drop subtotal rows to avoid double-counting votes, and add `tipo_mesa` and `reg_cod`.

    Labels are matched exactly, and rows with a null label are kept.
    """
    rules = rules_for(election)
    missing = sorted(
        {rules.line_label, rules.table_label, "regiones_c"} - set(df.columns)
    )
    if missing:
        raise ValueError(
            f"Cannot clean {election!r} rows without the column {', '.join(missing)}"
        )
    label = F.col(rules.line_label)
    detail_df = df.filter(label.isNull() | ~label.isin(*rules.subtotals))
    return detail_df.withColumns(
        {"tipo_mesa": table_type(rules.table_label), "reg_cod": region_number()}
    )
