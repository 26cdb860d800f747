"""Tests that the audits detect injected errors. All counts and malformed downloads are synthetic."""

import math

import pytest

from escrutinio.plans.audits.documents import (
    HeaderMismatchError,
    header_consensus,
    place_turnout_check,
    published_totals_check,
    tally_arithmetic_check,
)
from escrutinio.plans.audits.tables import (
    copied_tallies,
    last_digit_test,
    outlier_tables,
    turnout_vote_check,
)
from escrutinio.plans.crawl.screening import document_quarantine
from escrutinio.plans.landing.files import stale_unit_files
from escrutinio.vocabulary import BLANK, PRESIDENT, SPOILT, TOTAL, TURNOUT, VALID
from tests.builders import TURNOUT_LABELS, VOTE_LABELS, build_result_body
from tests.compare import assert_rows_equal, to_sorted_rows


def test_header_mismatch_is_reported_or_raises_in_strict_mode(spark, tables):
    tables.unit("7", {"9": [("1", "1"), ("2", "2")], "10": [("2", "2")]})
    tables.result("1", build_result_body(["B", None], []))
    tables.result("2", build_result_body(["b"], []))
    data_dir = tables.save()
    assert to_sorted_rows(header_consensus(spark, data_dir)) == [
        ("pv", PRESIDENT, "7", 2, 2, "B|", 1)
    ]
    with pytest.raises(HeaderMismatchError, match="7 have 2 different headers"):
        header_consensus(spark, data_dir, strict=True)


def test_totals_check_counts_polling_table_listed_in_two_places_once(spark, tables):
    tables.unit("7", {"9": [("1", "1")], "10": [("1", "1"), ("2", "2")]})
    tables.result("1", {"Ana": "5"})
    tables.result("2", {"Ana": "1", "Luis": "2"})
    tables.result("unlisted", {"Ana": "100"})
    tables.result("7", {"Ana": "6", "Eva": "3"}, "circ_electoral")
    actual = to_sorted_rows(
        published_totals_check(spark, tables.save()),
        "opcion",
        "published",
        "summed",
        "difference",
    )
    assert actual == [("Ana", 6, 6, 0), ("Eva", 3, 0, 3), ("Luis", 0, 2, -2)]


def test_national_total_covers_all_polling_tables_regardless_of_code(spark, tables):
    tables.unit("7", {"9": [("1", "1V")]})
    for code, level, votes in (
        ("1", "mesas", "5"),
        ("8056", "pais", "5"),
        ("9999", "pais", "6"),
    ):
        tables.result(code, {"Ana": votes}, level)
    actual = to_sorted_rows(
        published_totals_check(spark, tables.save()), "code", "published", "summed"
    )
    assert actual == [("8056", 5, 5), ("9999", 6, 5)]


def test_arithmetic_check_classifies_each_error_type(spark, tables):
    valid_tally = {"Ana": "5", VALID: "5", SPOILT: "1", BLANK: "2", TOTAL: "8"}
    cases = {
        "sound": {},
        "incomplete": {"Ana": "-"},
        "valid_differs": {VALID: "6"},
        "total_differs": {BLANK: "3"},
    }
    for code, overrides in cases.items():
        tables.result(code, valid_tally | overrides)
    actual = to_sorted_rows(
        tally_arithmetic_check(spark, tables.save()), "mesas_c", "problem"
    )
    assert actual == [
        (problem, problem) for problem in sorted(cases.keys() - {"sound"})
    ]


def test_validates_votes_against_turnout_unless_counts_are_missing(spark, tables):
    for label, electors, voters in (
        ("over", 9, 10),
        ("differs", 20, 11),
        ("sound", 20, 10),
        ("unknown", "-", "-"),
    ):
        tables.votes(label, {"Ana": 9, SPOILT: 1, TOTAL: 10})
        tables.turnout(label, electors, voters)
    actual = to_sorted_rows(
        turnout_vote_check(spark, tables.save()), "mesas_c", "problem"
    )
    assert actual == [("differs", "voters_differ"), ("over", "over_roll")]


def test_swapped_tally_is_an_outlier_only_with_enough_polling_tables(spark, tables):
    for place, n_tables in (("large", 9), ("small", 2)):
        tables.votes(f"{place} swapped", {"Ana": 20, "Luis": 80}, locales_c=place)
        for table in range(1, n_tables):
            tables.votes(f"{place} {table}", {"Ana": 80, "Luis": 20}, locales_c=place)
    z_score = 0.6 / math.sqrt(660 / 900 * 240 / 900 * (1 / 100 + 1 / 800))
    outliers_df = outlier_tables(spark, tables.save()).select("mesas_c", "opcion", "z")
    assert_rows_equal(
        outliers_df,
        [("large swapped", "Ana", -z_score), ("large swapped", "Luis", z_score)],
    )


def test_detects_duplicate_tallies_within_a_comuna_regardless_of_row_order(
    spark, tables
):
    tables.votes("1", {"Ana": 50, BLANK: "-"})
    tables.votes("2", {BLANK: None, "Ana": 50})
    tables.votes("3", {"Ana": 50})
    for minute in range(2):
        tables.votes("4", {"Ana": 50, BLANK: None}, comunas_c="other", minute=minute)
    assert to_sorted_rows(
        copied_tallies(spark, tables.save()), "mesas_c", "first_mesa"
    ) == [("1", "1"), ("2", "1")]


def test_rounded_counts_fail_the_last_digit_test(spark, tables):
    for table in range(50):
        tables.votes(
            str(table), {"Ana": 10 + table, "Luis": 10 * (table + 1), "Eva": 9}
        )
    result_df = last_digit_test(spark, tables.save()).select(
        "opcion", "chi_square", "uneven"
    )
    assert_rows_equal(result_df, [("Ana", 0.0, False), ("Luis", 450.0, True)])


def test_stale_file_check_uses_first_row_per_candidate(spark, tables):
    csv_text = "mesas_c,Nombre de los Candidatos,Votos\n1,Ana,5\n1,Luis,-\n1,Eva,1\n1,Votos Nulos,1\n2,Ana,1\n"
    tables.add(
        "unit_files", election=PRESIDENT, file_name="unit.csv", csv_text=csv_text
    )
    tables.result(
        "1",
        build_result_body(
            VOTE_LABELS, [("Ana", "8"), ("Ana", "5"), ("Luis", "s/i")], [(SPOILT, "2")]
        ),
    )
    assert to_sorted_rows(stale_unit_files(spark, tables.save())) == [
        ("pv", "unit.csv", 2, 1, 1, 3)
    ]


def test_partitions_all_downloads_into_readable_or_quarantined(spark, tables, output):
    readable = [
        tables.result("1", {}, host="b.example"),
        tables.add("assembly_lists", kind="members", body="<L/>"),
    ]
    invalid = {
        ("malformed", True): tables.result("1", '{"title":', minute=1),
        ("shape", False): tables.listing("regiones", None, {"error": "busy"}),
        ("empty", None): tables.add("assembly_lists", kind="members", body=None),
        ("malformed", False): tables.add(
            "committee_docs", kind="votes", comision_id="1", body="<cut"
        ),
    }
    quarantined_df = document_quarantine(spark, tables.save(), output).select(
        "reason", "replaced", "fetch_id"
    )
    assert_rows_equal(
        quarantined_df,
        [(*verdict, fetch["fetch_id"]) for verdict, fetch in invalid.items()],
    )
    for verdict, fetches in (("readable", readable), ("quarantined", invalid.values())):
        partition_df = spark.read.parquet(f"{output}/fetches/verdict={verdict}").select(
            "fetch_id", "body"
        )
        assert_rows_equal(
            partition_df, [(fetch["fetch_id"], fetch["body"]) for fetch in fetches]
        )


def test_reconciles_polling_place_turnout_with_first_total_row(spark, tables):
    documents = {
        "agrees": [
            ("1", "1.000", "5"),
            ("1", "20", "-"),
            (None, "3", "1"),
            ("TOTAL", "1.023", "6"),
            ("TOTAL", "0"),
        ],
        "differs": [("1", "9", "5"), ("2", "1", "1", "overlong"), ("TOTAL", "10", "6")],
        "empty": [],
        "half": [("total", "9", "5"), ("TOTAL", "10", "s/i")],
    }
    tables.unit("7", dict.fromkeys([*documents, "not fetched"], []))
    tables.unit("8", {"differs": []})
    for place, entries in documents.items():
        tables.result(
            place, build_result_body(TURNOUT_LABELS, entries), "locales", TURNOUT
        )
    columns = (
        "total_electores",
        "n_lines",
        "summed_electores",
        "summed_votantes",
        "agrees",
    )
    assert to_sorted_rows(
        place_turnout_check(spark, tables.save()),
        "circ_electoral_c",
        "locales_c",
        *columns,
    ) == [
        ("7", "agrees", 1023, 3, 1023, 6, True),
        ("7", "differs", 10, 1, 9, 5, False),
        ("7", "empty", None, 0, 0, 0, None),
        ("7", "half", 10, 1, 9, 5, None),
        ("8", "differs", 10, 1, 9, 5, False),
    ]
