"""Tests for processing the legacy site's nested JSON documents and HTML pages."""

from escrutinio.plans.legacy.council import allocate_seats, council_pact_check
from escrutinio.plans.legacy.exports import (
    export_legacy_election,
    legacy_council_export,
)
from escrutinio.plans.legacy.pages import (
    dropdown_paths,
    page_list_check,
    page_results_export,
)
from escrutinio.plans.results.combined import combined_results
from escrutinio.vocabulary import (
    BLANK,
    COUNCIL,
    LEVELS,
    PRESIDENT,
    SPOILT,
    TOTAL,
    VALID,
)
from tests.builders import VOTE_LABELS, build_result_body
from tests.compare import assert_rows_equal, quarantined, to_sorted_rows


def test_pacts_and_subpacts_are_flattened_to_candidates(spark, tables, output):
    for level, parent in zip(LEVELS[3:], (None, "1", "1", "1")):
        tables.listing(level, parent, [("1", level)], COUNCIL)
    subpact = {"a": "Sub", "c": "99", "sd": [{"a": "Luis", "b": "P2", "c": 5, "f": ""}]}
    children = [
        {"a": "Ana", "b": "P1", "c": "1.000", "f": None, "sd": None},
        subpact,
        {"a": "Empty", "sd": []},
    ]
    document = {
        "resumen": [{"c": "15"}, {"c": "2"}],
        "data": [{"a": "Pacto", "sd": children}, {"a": "Childless"}],
    }
    tables.download("legacy_docs", "/data/concejal/computomesas/1.json", document)
    tables.download(
        "legacy_docs", "/data/concejal/computomesas/1.json", {"data": None}, minute=1
    )

    export_df = legacy_council_export(spark, tables.save(), output)
    assert to_sorted_rows(
        export_df, "nombre", "pacto", "subpacto", "votos", "electo", "cod_mesa"
    ) == [
        ("Ana", "Pacto", None, 1000, True, None),
        ("Luis", "Pacto", "Sub", 5, False, None),
        ("Votos Nulos", None, None, 2, None, None),
        ("Votos en Blancos", None, None, None, None, None),
    ]
    assert quarantined(f"{output}/concejal", "source", "reason") == [
        ("legacy_docs", "shape")
    ]


def add_legacy_table_fetches(tables, election, *documents):
    """Save the hierarchy path to one legacy polling table and one fetch per document, oldest first."""
    for level, parent in zip(LEVELS[3:], (None, "1", "1", "1")):
        tables.listing(level, parent, [("1", level)], election)
    for document in documents:
        tables.download(
            "legacy_docs", f"/data/{election}/computomesas/1.json", document
        )
    return tables.save()


def test_optional_field_with_wrong_type_becomes_null_without_dropping_votes(
    spark, tables, output
):
    subpact = {"a": "Sub", "sd": [{"a": "Luis", "c": "1.200"}]}
    children = [{"a": "Ana", "c": 5, "sd": ""}, subpact, {"a": "Eva", "sd": {}}]
    mistyped_doc = {
        "colegioEscrutador": "",
        "resumen": {},
        "data": [{"a": "Pacto", "sd": children}, {"a": "Odd", "sd": 7}],
    }
    data_dir = add_legacy_table_fetches(
        tables, COUNCIL, mistyped_doc, {"data": "[]"}, {"data": [1]}, {"data": {}}
    )
    candidates_df = legacy_council_export(spark, data_dir, output).filter(
        "pacto IS NOT NULL"
    )
    expected = [
        ("Ana", None, 5, None),
        ("Eva", None, None, None),
        ("Luis", "Sub", 1200, None),
    ]
    assert (
        to_sorted_rows(candidates_df, "nombre", "subpacto", "votos", "cod_mesa")
        == expected
    )
    assert quarantined(f"{output}/concejal", "reason") == [("shape",)] * 3


def test_flat_layout_is_supported_for_any_election(spark, tables):
    data_dir = add_legacy_table_fetches(
        tables, "alcalde", {"data": [{"a": "Ana", "b": "P1", "c": "12", "f": "*"}]}
    )
    export_df = export_legacy_election(spark, data_dir, "alcalde", "flat")
    assert to_sorted_rows(
        export_df.filter("electo"), "candidato", "blanco", "votos"
    ) == [("Ana", "P1", 12)]


def test_pact_check_sums_candidate_votes_and_ignores_subpact_totals(spark, tables):
    children = [
        {"a": "Ana", "c": "1.000"},
        {"a": "Sub", "c": "99", "sd": [{"c": "5"}, {"c": "-"}]},
    ]
    pacts = [
        {"a": "A", "c": "1.005", "sd": children},
        {"a": "B", "c": "7"},
        {"a": "C", "sd": children},
    ]
    tables.download(
        "legacy_docs", "/data/concejal/computomesas/1.json", {"data": pacts}
    )
    check_rows = to_sorted_rows(
        council_pact_check(spark, tables.save()),
        "pacto",
        "n_runners",
        "summed",
        "agrees",
    )
    assert check_rows == [
        ("A", 3, 1005, True),
        ("B", 0, 0, False),
        ("C", 3, 1005, None),
    ]


def get_seat_winners(spark, n_seats, pacts):
    candidates = [
        (pact, name, votes)
        for pact, members in pacts.items()
        for name, votes in members.items()
    ]
    rows = [
        ("old", "1", *candidate, n < n_seats) for n, candidate in enumerate(candidates)
    ]
    schema = "ronda string, cod_com string, pacto string, nombre string, votos bigint, marked boolean"
    return [
        name
        for (name,) in to_sorted_rows(
            allocate_seats(spark.createDataFrame(rows, schema)).filter("wins"), "nombre"
        )
    ]


def test_seats_are_allocated_by_highest_averages(spark):
    assert get_seat_winners(
        spark, 3, {"A": {"a1": 1, "a2": 90, "a3": 9}, "B": {"b": 40}}
    ) == ["a2", "a3", "b"]
    assert get_seat_winners(
        spark, 2, {"A": {"a": 1000}, "B": {"b": 1}, "C": {"c": 0}}
    ) == ["a", "b"]
    assert get_seat_winners(spark, 0, {"A": {"a": 1}}) == []


def test_quotient_ties_are_broken_by_pact_votes_then_name(spark):
    assert get_seat_winners(spark, 2, {"A": {"a": 30}, "B": {"b1": 30, "b2": 30}}) == [
        "b1",
        "b2",
    ]
    assert get_seat_winners(spark, 1, {"B": {"b": 10}, "A": {"a2": 5, "a1": 5}}) == [
        "a1"
    ]


def test_quotients_are_compared_beyond_double_precision(spark):
    assert get_seat_winners(
        spark, 2, {"A": {"a": 2**60 + 1}, "B": {"b1": 2**61, "b2": 0}}
    ) == ["a", "b1"]


def page(*rows):
    rows_html = "".join(
        "<tr>" + "".join(f"<td>{text}</td>" for text in row) + "</tr>" for row in rows
    )
    return f'<select><option>R...<option>R<option>S</select><div id="basic-table"><tbody>{rows_html}</tbody></div>'


def test_list_name_is_forward_filled_to_candidates(spark, tables, output):
    first_list = [
        ("Lista A", "", "15"),
        ("2. Ana", "P", "10", ""),
        ("", "x"),
        (),
        ("3. Luis", "P", "-"),
    ]
    rows = [("1. Eva",), *first_list, ("Lista B",)]
    tables.add("result_pages", chosen=["R"], html=page(("9. Outdated",)))
    tables.add("result_pages", 1, chosen=["R"], html=page(*rows))
    tables.add("result_pages", 2, chosen=["R"], html="<html>loading</html>")
    tables.add("result_pages", chosen=["R", "Comuna..."], html=page(*rows))
    data_dir = tables.save()

    assert to_sorted_rows(
        page_results_export(spark, data_dir, output),
        "row_no",
        "comuna",
        "lista",
        "votos",
        "electo",
    ) == [
        (0, None, None, None, None),
        (2, None, "Lista A", 10, ""),
        (5, None, "Lista A", None, None),
    ]
    assert quarantined(output, "content") == [("<html>loading</html>",)]
    check_df = page_list_check(spark, data_dir).drop("page_id")
    assert to_sorted_rows(check_df) == [
        (1, "Lista A", 15, 2, 10, False),
        (6, "Lista B", None, 0, 0, None),
    ]
    assert to_sorted_rows(dropdown_paths(spark, data_dir)) == [
        (("R",), 1, 1),
        (("S",), 1, 0),
    ]


def test_combines_three_sources_without_double_counting(spark, tables, output):
    tables.unit("7", {"9": [("1", "1V")], "10": [("1", "1V")]})
    entries = [
        ("Ana", "-"),
        ("Ana", "5"),
        (None, "1"),
        ("Eva", "2", "overlong"),
        (VALID, "5"),
        (SPOILT, "1"),
    ]
    tables.result("1", build_result_body(VOTE_LABELS, entries))
    tables.result("unlisted", {"Ana": "100"})
    tables.votes("1", {"Ana": 3, TOTAL: 3})
    tables.votes("1", {"Ana": 4}, minute=1)
    children = [
        {"a": "Sub", "sd": [{"a": "Luis", "c": "1.200"}]},
        {"a": "Luis", "c": 1},
    ]
    pacts = [{"a": "A", "sd": children}, {"a": "B", "sd": children[1:]}]
    data_dir = add_legacy_table_fetches(
        tables,
        COUNCIL,
        {"resumen": [{"c": 9}, {"c": 2}], "data": pacts},
        {"data": None},
    )

    for _ in range(2):
        combined_df = combined_results(spark, data_dir, output)
        assert_rows_equal(
            combined_df.select(
                "source", "election", "locales_c", "pacto", "opcion", "votos"
            ),
            [
                ("archive", PRESIDENT, "1", None, "Ana", 4),
                ("legacy", COUNCIL, "1", "A", "Luis", 1200),
                ("legacy", COUNCIL, "1", "B", "Luis", 1),
                ("legacy", COUNCIL, "1", None, SPOILT, 2),
                ("legacy", COUNCIL, "1", None, BLANK, None),
                ("site", PRESIDENT, "10", None, "Ana", None),
                ("site", PRESIDENT, "10", None, SPOILT, 1),
            ],
        )
    assert (
        spark.read.parquet(
            f"{output}/combined/source=legacy/ronda=pv/election={COUNCIL}"
        ).count()
        == 4
    )
    assert quarantined(output, "source", "reason") == [
        ("legacy_docs", "shape"),
        ("result_docs", "overlong"),
    ]
