"""Tests for totals, rankings and layouts of stacked rows, using cases small enough to verify by hand."""

from pathlib import Path

from escrutinio.plans.stacked.layouts import (
    REPORT_HEADINGS,
    fused_table_report,
    table_vote_matrix,
)
from escrutinio.plans.stacked.preparation import (
    clean_stacked_rows,
    stacked_turnout_join,
)
from escrutinio.plans.stacked.rankings import (
    comuna_winners,
    national_result,
    round_swing,
)
from escrutinio.plans.stacked.totals import level_totals, turnout_by_area
from escrutinio.vocabulary import BLANK, PRESIDENT, SPOILT, TOTAL, TURNOUT, VALID
from tests.compare import assert_rows_equal, to_sorted_rows


def partitions(table_dir: str) -> list[str]:
    return sorted(
        {
            str(file.parent.relative_to(table_dir))
            for file in Path(table_dir).rglob("*.parquet")
        }
    )


def test_cleaning_drops_only_exact_subtotal_labels_and_writes_per_election(
    spark, tables, output
):
    tables.votes(
        "1",
        {"Ana": "1.204", None: 1, VALID: 9, TOTAL: 9, TOTAL.upper(): "-"},
        mesas_d="7M",
        regiones_c="-7",
    )
    for label in ("TOTAL", "Total", None):
        tables.turnout(label, 10, 5, regiones_c="x")
    cleaned_df = clean_stacked_rows(spark, tables.save(), output)
    assert_rows_equal(
        cleaned_df.select("mesa", "opcion", "amount", "tipo_mesa", "reg_cod"),
        [
            ("7M", "Ana", 1204, "M", 93),
            ("7M", None, 1, "M", 93),
            ("7M", TOTAL.upper(), None, "M", 93),
            ("Total", None, 10, "", None),
            (None, None, 10, "", None),
        ],
    )
    assert partitions(f"{output}/cleaned") == [PRESIDENT, TURNOUT]


def test_turnout_join_matches_exact_labels_and_is_validated_per_round(
    spark, tables, output
):
    for label in ("7V", "8V", None):
        tables.votes(str(label), {"Ana": 1}, mesas_d=label)
    for electors, label in enumerate(("7V", "7V", "8v", "08V", "8V ", None)):
        tables.turnout(label, electors, 0)
    tables.votes("9", {"Ana": 1}, ronda="sv")
    tables.turnout("9", 9, 0, ronda="sv")
    joined_df = stacked_turnout_join(spark, tables.save(), output)
    assert to_sorted_rows(joined_df, "mesas_d", "total_electores") == [
        ("7V", 0),
        ("7V", 1),
        ("9", 9),
    ]
    assert partitions(f"{output}/joined") == ["ronda=pv", "ronda=sv"]
    validation_df = spark.read.parquet(f"{output}/join_verdict")
    assert to_sorted_rows(validation_df) == [
        ("pv", 3, 2, 2, 1, False, False),
        ("sv", 1, 1, 0, 0, True, True),
    ]


def test_level_totals_use_only_latest_records(spark, tables, output):
    tables.votes("1", {"Ana": 99})
    (correction,) = tables.votes("1", {"Ana": 5}, minute=1)
    tables.add("vote_rows", **correction)
    tables.votes("2", {"Ana": "s/i"}, locales_c="2")
    totals_df = level_totals(spark, tables.save(), output)
    upper_level_totals = to_sorted_rows(
        totals_df.filter("level != 'locales'"), "votos", "n_tables", "n_uncounted"
    )
    assert upper_level_totals == [(5, 2, 1)] * 6
    assert to_sorted_rows(totals_df.filter("level = 'locales'"), "code", "votos") == [
        ("1", 5),
        ("2", 0),
    ]
    assert "ronda=pv/level=pais" in partitions(f"{output}/totals")


def test_tied_candidates_share_rank_and_tied_tables_have_no_winner(spark, tables):
    tables.votes("1", {"Ana": 5, "Luis": 5, "Eva": 0, TOTAL: 10})
    tables.votes("2", {"Ana": 3, "Luis": None})
    tables.votes("3", {"Luis": 3})
    tables.votes("4", {"Eva": 0}, comunas_c="empty")
    data_dir = tables.save()
    assert to_sorted_rows(national_result(spark, data_dir).drop("ronda")) == [
        ("Ana", 8, 0.5, 1, False, 1),
        ("Eva", 0, 0.0, 3, False, 0),
        ("Luis", 8, 0.5, 1, False, 1),
    ]
    winners_df = comuna_winners(spark, data_dir).drop("ronda")
    assert to_sorted_rows(winners_df) == [
        ("1", "Ana", 8, "Luis", 8, 16, 0.0),
        ("empty", "Eva", 0, None, None, 0, None),
    ]


def test_swing_is_null_for_runoff_only_candidate(spark, tables):
    tables.votes("1", {"Ana": 1, "Eva": 3})
    tables.votes("1", {"Ana": 3, "Luis": 1}, ronda="sv")
    swings = to_sorted_rows(
        round_swing(spark, tables.save()), "opcion", "votes_pv", "swing"
    )
    assert swings == [("Ana", 1, 0.5), ("Luis", None, None)]


def test_turnout_excludes_table_when_latest_record_has_no_count(spark, tables):
    tables.turnout("1V", 100, 50)
    tables.turnout("1V", 100, "-", minute=1)
    tables.turnout("2M", 10, 20)
    tables.turnout("3", 0, 0)
    national_df = turnout_by_area(spark, tables.save()).filter("level = 'pais'")
    assert to_sorted_rows(national_df, "tipo_mesa", "n_tables", "turnout") == [
        ("", 1, None),
        ("M", 1, 2.0),
        ("all", 2, 2.0),
    ]


def test_official_report_identifies_merged_table_by_first_booth(spark, tables, output):
    tables.votes("1", {"Ana": 5, VALID: 5}, mesas_d="7-8M", regiones_c="3015")
    fused_table_report(spark, tables.save(), output, official_headings=True)
    (row,) = spark.read.parquet(f"{output}/report/ronda=pv").collect()
    assert [
        row[REPORT_HEADINGS[name]]
        for name in ("nro_region", "mesa", "mesas_fusionadas")
    ] == [15, "7", "7-8M"]


def test_vote_matrix_pivots_candidates_per_round(spark, tables, output):
    tables.votes("1", {"2. Luis": 2, "1. Ana": 1, SPOILT: 3})
    tables.votes("2", {"2. Luis": "-", "Blank": 7, BLANK: 4})
    tables.votes("1", {TOTAL: 9}, ronda="sv")
    assert_rows_equal(
        table_vote_matrix(spark, tables.save(), output),
        [
            ("pv", "1", [1, 2, None], 3, None),
            ("pv", "2", [None, None, 7], None, 4),
            ("sv", "1", [], None, None),
        ],
    )
    first_round_df, runoff_df = (
        spark.read.parquet(f"{output}/matrix/ronda={ronda}") for ronda in ("pv", "sv")
    )
    assert first_round_df.columns == [
        "mesas_c",
        "1. Ana",
        "2. Luis",
        "Blank_2",
        "spoilt",
        "blank",
    ]
    assert to_sorted_rows(runoff_df) == [("1", None, None)]
