"""Tests for the unit landing, cleaning and export jobs: their outputs and recovery after a failure.

The truncated files and error pages are synthetic test data.
"""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from escrutinio.operators.cleaning import clean
from escrutinio.operators.landing import UNIT_KEY
from escrutinio.plans.hierarchy.levels import read_levels
from escrutinio.plans.inputs import build_election_scope
from escrutinio.plans.landing.files import gather_folder, landing_completeness
from escrutinio.plans.landing.units import overwrite_landing, resume_landing
from escrutinio.plans.results.elections import export_election, president_results
from escrutinio.plans.results.extracts import (
    export_subtree,
    export_unit_files,
    raw_election_export,
    result_cells,
    results_at_level,
    single_unit_export,
)
from escrutinio.plans.results.reports import (
    first_round_report,
    ronda_report,
    second_round_report,
)
from escrutinio.plans.results.timeline import (
    count_progress,
    merge_history,
    result_history,
)
from escrutinio.plans.stacked.preparation import join_check
from escrutinio.sinks.join_report import JoinMismatchError
from escrutinio.sinks.landing import read_landed_rows, get_landing_store
from escrutinio.sinks.stored_table import StoredTable
from escrutinio.sources.tables import read_table
from escrutinio.vocabulary import PLACE, PRESIDENT, TURNOUT, path_columns
from tests.builders import (
    TURNOUT_LABELS,
    VOTE_LABELS,
    after_polls_close,
    build_result_body,
)
from tests.compare import assert_rows_equal, quarantined, to_sorted_rows

HEADER = "circ_electoral_c,locales_c,mesas_c,mesas_d,Nombre de los Candidatos,Votos\n"


def add_two_units(tables, ronda="pv"):
    """Add units 7 and 8, each with one counted polling table, and return their file names."""
    file_names = []
    for unit in "78":
        file_names.append(tables.unit(unit, {f"p{unit}": [(f"t{unit}", "1V")]}, ronda))
        tables.result(f"t{unit}", {"Ana": unit, "Total Votación": unit}, ronda=ronda)
        tables.place_turnout(f"p{unit}", [("1V", "1.000", unit)], ronda=ronda)
    return file_names


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_election_export_keeps_all_labels_and_quarantines_invalid_records(
    spark, tables, output
):
    tables.unit("7", {"9": [("1", "7-8M"), ("2", None)]})
    tables.unit("8", {"10": [("3", "3")]})
    rows = [("Ana", "1.204", "5", "x", "y"), ("Overlong", 1, 2, 3, 4, 5), (None,)]
    summary = [("Válidamente Emitidos", "9"), ("Votos Nulos", "-")]
    tables.result(
        "1",
        build_result_body([*VOTE_LABELS, "Votos", None, "Unnamed: 4"], rows, summary),
    )
    tables.result(
        "2",
        build_result_body(["Votos", "Obs. `a`", VOTE_LABELS[0]], [(3, "late", "Luis")]),
    )
    tables.result("3", "<html>503</html>")

    results_df = president_results(spark, tables.save(), output)
    assert to_sorted_rows(
        results_df, "mesas_c", "pos", "opcion", "votos", "tipo_mesa", "reg_cod"
    ) == [
        ("1", 0, "Ana", 1204, "M", 15),
        ("1", 2, None, None, "M", 15),
        ("1", 4, "Votos Nulos", None, "M", 15),
        ("2", 0, "Luis", 3, "", 15),
    ]
    folder = f"{output}/president"
    cleaned_df = spark.read.parquet(f"{folder}/cleaned")
    assert cleaned_df.columns[15:] == [
        *VOTE_LABELS,
        "Obs. `a`",
        "Votos_2",
        "tipo_mesa",
        "reg_cod",
        "ronda",
    ]
    assert to_sorted_rows(cleaned_df.filter("pos = 0"), "Votos", "Votos_2") == [
        ("1.204", "5"),
        ("3", None),
    ]
    assert read_landed_rows(get_landing_store(spark, folder, UNIT_KEY)).count() == 5
    assert to_sorted_rows(
        spark.read.parquet(f"{folder}/empty_units"), "circ_electoral_c"
    ) == [("8",)]
    assert quarantined(folder, "reason", "pos") == [
        ("malformed", None),
        ("overlong", 1),
    ]


def test_landed_units_are_skipped_unless_overwritten(spark, tables, output):
    tables.unit("7", {"p7": [("t7", "1V")]})
    tables.result("t7", {"Ana": "1"}, minute=-1)
    president_results(spark, tables.save(), output)
    add_two_units(tables)
    data_dir = tables.save()
    assert to_sorted_rows(president_results(spark, data_dir, output), "votos") == [
        (1,),
        (8,),
    ]
    assert to_sorted_rows(
        president_results(spark, data_dir, output, overwrite=True), "votos"
    ) == [(7,), (8,)]


def test_invalid_cleaning_input_raises_before_any_write(spark, tables, output):
    with pytest.raises(ValueError, match="No cleaning rules for election 'alcalde'"):
        export_election(spark, tables.save(), "alcalde", "run", output=output)
    with pytest.raises(ValueError, match="Unknown level 'calles'"):
        export_election(spark, tables.save(), PRESIDENT, "run", "calles", output=output)
    with pytest.raises(ValueError, match="without the column mesa"):
        clean(read_table(spark, tables.save(), "vote_rows"), TURNOUT)
    assert not Path(output).exists()


def test_raw_export_does_not_require_cleaning_rules(spark, tables):
    tables.listing("regiones", None, [("1", "Norte")], "consulta")
    tables.result(
        "1",
        build_result_body(["Pregunta", "pos", "POS"], [("Faros", 1, 2)]),
        "regiones",
        "consulta",
    )
    export_df = raw_election_export(spark, tables.save(), "consulta", "regiones")
    assert export_df.columns[4:] == ["pos", "is_summary", "Pregunta", "pos_2", "POS_3"]
    assert to_sorted_rows(export_df) == [
        ("pv", "consulta", "1", "Norte", 0, False, "Faros", "1", "2")
    ]


@pytest.mark.parametrize(
    ("level", "code"), [("regiones", "3015"), ("circ_electoral", "7"), ("mesas", "1")]
)
def test_results_can_be_extracted_at_any_level(spark, tables, level, code):
    tables.unit("7", {"9": [("1", "1V")]})
    tables.result(code, {"Ana": "5"}, level)
    assert to_sorted_rows(
        results_at_level(spark, tables.save(), level), f"{level}_c", "votos"
    ) == [(code, 5)]


def test_national_totals_do_not_require_listings(spark, tables):
    for minute in range(3):
        tables.result("8056", {"Ana": minute}, "pais", minute=minute)
    assert to_sorted_rows(
        results_at_level(spark, tables.save(), "pais"), "ronda", "opcion", "votos"
    ) == [("pv", "Ana", 2)]


@pytest.mark.parametrize(
    "failing_step",
    ["unit_sheets", "write_quarantine", "write_table", "write_join_check"],
)
def test_report_recovers_from_failure_at_any_step(
    spark, tables, output, monkeypatch, failing_step
):
    file_name, _ = add_two_units(tables)
    tables.add(
        "unit_files",
        election=PRESIDENT,
        file_name=file_name,
        csv_text=HEADER + "7,p7,t7,1V,Ana,2\n",
    )
    tables.add(
        "unit_files",
        election=PRESIDENT,
        file_name="former.csv",
        csv_text=HEADER + '7,"cut',
    )
    data_dir = tables.save()
    input_mtimes = get_parquet_mtimes(data_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            f"escrutinio.plans.results.reports.{failing_step}", lambda *_: 1 / 0
        )
        first_round_report(spark, data_dir, output)

    report_df = first_round_report(spark, data_dir, output)
    assert to_sorted_rows(report_df, "mesas_c", "votos", "total_electores") == [
        ("t7", 2, 1000),
        ("t8", 8, 1000),
    ]
    assert quarantined(f"{output}/pv", "origin", "reason") == [
        ("former.csv", "damaged")
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/pv/join_verdict"), "rows_equal", "passed"
    ) == [(True, True)]
    assert get_parquet_mtimes(data_dir) == input_mtimes


def test_report_overwrites_only_its_own_round(spark, tables, output):
    add_two_units(tables)
    add_two_units(tables, "sv")
    first_round_report(spark, tables.save(), output)
    second_round_report(spark, tables.save(), output)
    first_round_mtimes = get_parquet_mtimes(f"{output}/pv")

    tables.result("t7", {"Ana": "70"}, ronda="sv", minute=1)
    tables.result("t8", {}, ronda="sv", minute=1)
    assert to_sorted_rows(
        second_round_report(spark, tables.save(), output), "votos"
    ) == [(70,)]
    assert read_levels(spark, f"{output}/sv").count() == 4
    assert get_parquet_mtimes(f"{output}/pv") == first_round_mtimes


def test_round_without_saved_unit_list_resumes_using_hierarchy_traversal(
    spark, tables, output
):
    tables.unit("7", {"9": [("1", "1V")]}, saved=False)
    tables.place_turnout("9", [("1V", "300", "5")])
    for minute, votes in enumerate("56"):
        tables.result("1", {"Ana": votes}, minute=minute)
        assert to_sorted_rows(
            ronda_report(spark, tables.save(), "pv", output=output, walk=True), "votos"
        ) == [(5,)]


def test_join_check_fails_when_unmatched_and_duplicate_rows_cancel_out(
    spark, tables, output
):
    tables.votes("1", {"Ana": 1}, mesas_d="7V")
    tables.votes("2", {"Ana": 1}, mesas_d="8V")
    for label in ("7V", "7V", "08V"):
        tables.turnout(label, 10, 5)
    with pytest.raises(
        JoinMismatchError, match="1 tables have no turnout row and 1 have several"
    ):
        join_check(spark, tables.save(), output, strict=True)
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/join_verdict"), "rows_equal", "passed"
    ) == [(True, False)]


def test_resume_landing_is_idempotent(spark, tables, output):
    existing_file, missing_file = add_two_units(tables)
    empty_unit_file = tables.unit("9", {})
    tables.add("unit_files", election=PRESIDENT, file_name=existing_file, csv_text="")
    data_dir = tables.save()
    store = get_landing_store(spark, output)

    def restart():
        audit_df = resume_landing(spark, data_dir, output).filter(
            build_election_scope(PRESIDENT)
        )
        return to_sorted_rows(audit_df, "file_name", "action", "n_rows")

    expected_first_run = [
        (existing_file, "kept", 0),
        (missing_file, "landed", 2),
        (empty_unit_file, "nothing", 0),
    ]
    assert restart() == expected_first_run
    for commit in store.commits():
        (Path(store.folder) / commit / "_SUCCESS").unlink()
    assert restart() == expected_first_run
    landed_rows = to_sorted_rows(store.read())
    assert restart() == [
        (existing_file, "kept", 0),
        (missing_file, "kept", 2),
        (empty_unit_file, "nothing", 0),
    ]
    assert to_sorted_rows(store.read()) == landed_rows


def test_upsert_replaces_unit_regardless_of_file_names(spark, tables, output):
    add_two_units(tables)
    for file_name in ("now.csv", "former.csv"):
        text = HEADER + "7,p,t,1,Ana,1\nclosed,p,t,1,Ana,2\n"
        tables.add("unit_files", election=PRESIDENT, file_name=file_name, csv_text=text)
    tables.add(
        "unit_files", election=PRESIDENT, file_name="stray.csv", csv_text="Votos\n3\n"
    )
    data_dir = tables.save()
    store = get_landing_store(spark, output, UNIT_KEY)

    audit_df = (
        overwrite_landing(spark, data_dir, output)
        .filter(build_election_scope(PRESIDENT))
        .drop("ronda", "election")
    )
    assert to_sorted_rows(audit_df) == [
        ("7", "replaced", 2, 2, 14),
        ("8", "inserted", 0, 2, 16),
        ("closed", "kept", 2, 2, 4),
    ]
    stored_df = read_landed_rows(store).filter(build_election_scope(PRESIDENT))
    assert (
        to_sorted_rows(stored_df, "circ_electoral_c", "Votos")
        == [("7", "7")] * 2 + [("8", "8")] * 2 + [("closed", "2")] * 2
    )
    assert quarantined(output, "origin", "reason") == [("stray.csv", "no_unit")]
    rows_before_rerun = to_sorted_rows(store.read())
    overwrite_landing(spark, data_dir, output)
    assert to_sorted_rows(store.read()) == rows_before_rerun


def test_csv_files_in_folder_are_unioned_by_column_name(spark, tmp_path, output):
    files = {
        "a ñ+1%.csv": "Mesa,Total Electores\n1V,10\nTOTAL,10\n",
        "b.csv": "Unnamed: 0,Total Electores,Mesa,Nota,\n0,20,2M,x,y\n",
        "c.csv": "Mesa\n1,2\n",
    }
    for file_name, text in files.items():
        (tmp_path / file_name).write_text(text, "utf-8")
    combined_df = gather_folder(spark, str(tmp_path), "pv", TURNOUT, output)
    expected = [("a ñ+1%.csv", 10, "V"), ("b.csv", 20, "M")]
    assert (
        to_sorted_rows(combined_df, "file_name", "total_electores", "tipo_mesa")
        == expected
    )
    written_df = spark.read.parquet(f"{output}/gathered/{TURNOUT}/ronda=pv")
    assert written_df.columns[-6:] == [
        "mesas_d",
        "Mesa",
        "Total Electores",
        "Nota",
        "tipo_mesa",
        "reg_cod",
    ]
    assert quarantined(output, "origin", "content") == [("c.csv", files["c.csv"])]


def test_completeness_check_lists_missing_and_unusable_files(spark, tables, output):
    landed_file, unusable_file = add_two_units(tables)
    tables.add("unit_files", election=PRESIDENT, file_name=landed_file, csv_text="a\n1")
    tables.add(
        "unit_files", election=PRESIDENT, file_name=unusable_file, csv_text="a\n"
    )
    landing_completeness(spark, tables.save(), output)
    outstanding = to_sorted_rows(
        spark.read.parquet(f"{output}/outstanding_files"),
        "election",
        "file_name",
        "state",
    )
    assert outstanding == [
        (PRESIDENT, unusable_file, "unusable"),
        (TURNOUT, landed_file, "missing"),
        (TURNOUT, unusable_file, "missing"),
    ]


def test_single_unit_export_round_trips_through_csv(spark, tables, output):
    _, file_name = add_two_units(tables)
    single_unit_export(spark, tables.save(), unit="8", output=output)
    header, *records = csv.reader(
        (Path(output) / "units" / file_name).read_text("utf-8").splitlines()
    )
    assert header == [*path_columns(PLACE), *TURNOUT_LABELS]
    assert [record[-3:] for record in records] == [
        ["1V", "1.000", "8"],
        ["TOTAL", "0", "0"],
    ]
    reloaded_df = gather_folder(spark, f"{output}/units", "pv", TURNOUT)
    assert to_sorted_rows(reloaded_df, "file_name", "comunas_c", "total_electores") == [
        (file_name, "0301", 1000)
    ]


def test_exported_unit_files_match_source_document_results(spark, tables, output):
    file_names = add_two_units(tables)
    data_dir = tables.save()
    assert export_unit_files(spark, data_dir, [PRESIDENT], output=output).count() == 4
    folder = Path(output) / "units" / "pv" / PRESIDENT
    assert sorted(Path(output).rglob("*.csv")) == [folder / name for name in file_names]
    columns = [*path_columns(PLACE), "mesas_c", "opcion", "votos", "tipo_mesa"]
    reloaded_df = gather_folder(spark, str(folder), "pv", PRESIDENT)
    assert_rows_equal(
        reloaded_df.select(*columns),
        president_results(spark, data_dir).select(*columns),
    )


def test_unit_file_has_own_header_and_handles_special_characters_and_large_content(
    spark, tables, output
):
    regular_file, _ = add_two_units(tables)
    tables.unit("9", {"p9": [("a", "1"), ("b", "2")]})
    tables.listing("circ_electoral", "0301", [("9", "../a: " + "ñ" * 200)], minute=1)
    special_text = ' "x",\\\r\n' * 100
    tables.result(
        "a",
        build_result_body(
            ["Votos", None, "Nota", VOTE_LABELS[0]],
            [("007", "x", "n", special_text)] * 3_000,
        ),
    )
    tables.result(
        "b", build_result_body([*VOTE_LABELS, "Votos"], [("", "1", "2"), range(4)])
    )
    export_df = export_unit_files(spark, tables.save(), output=output).filter(
        "circ_electoral_c = '9'"
    )

    file_name = f"3015-Norte-0301-Comuna-9-../a: {'ñ' * 200}.csv"
    assert_rows_equal(
        export_df.select("file_name", "opcion", "votos"),
        [(file_name, special_text, "007")] * 3_000 + [(file_name, None, "1")],
    )
    folder = Path(output) / "units" / "pv" / PRESIDENT
    headers = {
        file.name: file.read_text("utf-8").partition("\n")[0].split(",")[14:]
        for file in folder.iterdir()
    }
    assert (
        headers[regular_file] == list(VOTE_LABELS)
        and [*VOTE_LABELS, "Nota", "Votos"] in headers.values()
    )
    assert quarantined(output, "reason") == [("overlong",)]


def test_restart_writes_only_missing_unit_files(spark, tables, output):
    _, missing_file = add_two_units(tables)
    export_unit_files(spark, tables.save(), output=output)
    (Path(output) / "units" / "pv" / PRESIDENT / missing_file).unlink()
    for table_code in ("t7", "t8"):
        tables.result(table_code, {"Ana": "99"}, minute=1)
    for overwrite, expected_votes in (
        (False, [("7",), ("99",)]),
        (True, [("99",), ("99",)]),
    ):
        export_df = export_unit_files(
            spark, tables.save(), overwrite=overwrite, output=output
        )
        assert (
            to_sorted_rows(export_df.filter("opcion = 'Ana'"), "votos")
            == expected_votes
        )


def test_interrupted_landing_preserves_committed_buckets(
    spark, tables, output, monkeypatch
):
    units = [str(number) for number in range(12)]
    for unit in units:
        tables.unit(unit, {f"p{unit}": [(f"t{unit}", "1V")]})
        tables.result(f"t{unit}", {"Ana": unit})
        tables.place_turnout(f"p{unit}", [("1V", "300", unit)])
    data_dir = tables.save()
    store = get_landing_store(spark, f"{output}/pv")
    original_write = StoredTable._write

    def fail_in_third_bucket(table, df, number, kind):
        return original_write(
            table,
            df.filter("raise_error('stopped')::boolean") if number == 2 else df,
            number,
            kind,
        )

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(StoredTable, "_write", fail_in_third_bucket)
        first_round_report(spark, data_dir, output)
    committed_mtimes = get_parquet_mtimes(store.folder)
    assert 0 < store.read().count() < 24

    assert_rows_equal(
        first_round_report(spark, data_dir, output).select("mesas_c", "votos"),
        [(f"t{n}", int(n)) for n in units],
    )
    assert (
        store.read().count() == 24
        and committed_mtimes.items() <= get_parquet_mtimes(store.folder).items()
    )


def test_written_report_keeps_all_presidential_labels(spark, tables, output):
    file_name, _ = add_two_units(tables)
    tables.add(
        "unit_files",
        election=PRESIDENT,
        file_name=file_name,
        csv_text=f"Nota,{HEADER}seen,7,p7,t7,1V,Ana,2\n",
    )
    tables.result(
        "t8", build_result_body([*VOTE_LABELS, "Mesa"], [("Ana", "8", "own")]), minute=1
    )
    returned_df = first_round_report(spark, tables.save(), output)
    written_df = spark.read.parquet(f"{output}/pv/report")
    assert written_df.columns == [*returned_df.columns, "Nota", "Mesa_2"]
    assert to_sorted_rows(written_df, "mesas_c", "Nota", "Mesa_2") == [
        ("t7", "seen", None),
        ("t8", None, "own"),
    ]


def test_results_at_level_uses_turnout_columns_for_turnout(spark, tables):
    add_two_units(tables)
    turnout_df = results_at_level(spark, tables.save(), PLACE, TURNOUT).filter(
        "NOT is_summary"
    )
    assert to_sorted_rows(turnout_df, "mesa", "total_electores", "total_votantes") == [
        ("1V", 1000, 7),
        ("1V", 1000, 8),
    ]


def test_subtree_export_uses_given_ancestor_path(spark, tables, output):
    add_two_units(tables)
    data_dir = tables.save()
    ancestor_path = ["1", "Given", "2", None]
    subtree_df = export_subtree(
        spark,
        data_dir,
        "pv",
        PRESIDENT,
        "distritos",
        "51",
        ancestor_path,
        output=output,
    )
    assert set(to_sorted_rows(subtree_df, "regiones_d", "distritos_c", "mesas_c")) == {
        ("Given", "61", "t7"),
        ("Given", "61", "t8"),
    }
    csv_dir = Path(output) / "units" / "circ_senatorial-51.csv"
    assert csv_dir.is_dir() and spark.read.csv(str(csv_dir), header=True).count() == 4
    with pytest.raises(ValueError, match="upper path"):
        export_subtree(spark, data_dir, "pv", PRESIDENT, "locales", "7", ancestor_path)


def test_merging_late_and_duplicate_fetches_matches_full_history_rebuild(
    spark, tables, output
):
    for minute, votes in (
        (0, "5"),
        (70, "5"),
        (130, "5"),
        (200, "s/i"),
        (270, None),
        (100, "6"),
    ):
        tables.result("1", {"Ana": votes}, minute=minute, fetch_id=minute)
    tables.result("2", {"Ana": "1"}, fetch_id=-1)
    fetches_df = read_table(spark, tables.save(), "result_docs")
    merge_history(fetches_df.filter("fetch_id != 100"), output)
    merged_df = merge_history(fetches_df.filter("fetch_id IN (70, 100)"), output)
    assert_rows_equal(merged_df, result_history(spark, tables.save()))
    assert spark.read.parquet(f"{output}/readings").count() == 7
    expected = [
        (1, 5, after_polls_close(0), after_polls_close(100)),
        (2, 6, after_polls_close(100), after_polls_close(130)),
        (3, 5, after_polls_close(130), after_polls_close(200)),
        (4, None, after_polls_close(200), None),
    ]
    assert_rows_equal(
        merged_df.filter("mesas_c = '1'").select(
            "version", "votos", "valid_from", "valid_to"
        ),
        expected,
    )


def test_correction_retracts_previously_reported_votes(spark, tables):
    tables.result("1", {"Ana": "9", "Luis": "1"})
    tables.result("2", {"Ana": "2"}, minute=15)
    tables.result("1", {"Ana": "3"}, minute=50)
    progress_df = count_progress(spark, tables.save())
    assert_rows_equal(
        progress_df.filter("opcion = 'Ana'").select("as_of", "votos"),
        [
            (after_polls_close(15), 9),
            (after_polls_close(30), 11),
            (after_polls_close(60), 5),
        ],
    )
    assert_rows_equal(
        progress_df.filter("opcion = 'Luis'").select("n_tables", "votos"),
        [(1, 1), (2, 1), (2, 0)],
    )


def test_cells_are_labelled_by_position(spark, tables, output):
    tables.result(
        "1",
        build_result_body(
            ["A", "", "A", "Unnamed: 3"], [range(5), ("x", "y")], [("p", "q", "r", "s")]
        ),
    )
    assert to_sorted_rows(
        result_cells(spark, tables.save(), output),
        "pos",
        "is_summary",
        "col_no",
        "label",
        "value",
    ) == [
        (1, False, 0, "A", "x"),
        (1, False, 2, "A_2", None),
        (2, True, 0, "A", "p"),
        (2, True, 2, "A_2", "r"),
    ]
    assert quarantined(output, "reason", "pos") == [("overlong", 0)]
