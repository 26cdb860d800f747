"""Tests for the outstanding (uncounted) vote in each area. All names and figures are synthetic."""

import pytest

from escrutinio.plans.results.outstanding import outstanding_vote
from escrutinio.vocabulary import SPOILT
from tests.builders import VOTE_LABELS, build_result_body
from tests.compare import to_sorted_rows

AREAS = [("comunas", "0301"), ("pais", "8056"), ("regiones", "3015")]


@pytest.mark.parametrize(("electors", "decided"), [(29, True), (30, False)])
def test_area_is_decided_only_if_lead_exceeds_pending_electors(
    spark, tables, electors, decided
):
    polling_tables = [("1", "1V"), ("2", "2M")]
    tables.unit("7", {"9": polling_tables, "10": polling_tables})
    tables.result(
        "1",
        build_result_body(
            VOTE_LABELS, [("Ana", "30"), ("Luis", "10"), ("Ana", "10"), ("Eva", "-")]
        ),
    )
    tables.result("2", {"Luis": "500"})
    tables.result("2", {"Luis": "0", SPOILT: "4"}, minute=1)
    tables.place_turnout("9", [("1V", "100", "50"), ("2M", "5", "0")])
    tables.place_turnout("10", [("2M", "7", "0"), ("2M", str(electors), "0")])
    expected = [("pv", *area, 2, 1, 0, electors, "Ana", 30, decided) for area in AREAS]
    assert to_sorted_rows(outstanding_vote(spark, tables.save())) == expected


def test_area_is_undecided_with_unknown_electors_tie_or_no_counted_votes(spark, tables):
    for ronda, vote_counts in {
        "alone": {"Ana": "9"},
        "tied": {"Luis": "4", "Eva": "4"},
        "waiting": {"Ana": "-"},
    }.items():
        tables.unit("7", {"9": [("1", "1V"), ("2", None)]}, ronda)
        tables.result("1", vote_counts, ronda=ronda)
        tables.place_turnout("9", [("1V", "20", "9"), (None, "1", "0")], ronda=ronda)
    assert to_sorted_rows(
        outstanding_vote(spark, tables.save())
        .filter("level = 'pais'")
        .drop("level", "code")
    ) == [
        ("alone", 2, 1, 1, 0, "Ana", 9, False),
        ("tied", 2, 1, 1, 0, "Eva", 0, False),
        ("waiting", 2, 2, 1, 20, None, 0, False),
    ]
