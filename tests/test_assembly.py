"""Tests for assembly exports and records, using synthetic members, votes and malformed documents."""

import csv
from datetime import datetime, timezone
from pathlib import Path

from escrutinio.plans.assembly.committees import (
    assembly_committees,
    attendance_rates,
    voted_while_absent,
)
from escrutinio.plans.assembly.exports import (
    assembly_export,
    assembly_members,
    plenary_sessions,
)
from escrutinio.plans.assembly.linked_tables import assembly_split
from escrutinio.plans.assembly.members import voter_name_repair
from tests.compare import assert_rows_equal, quarantined, to_sorted_rows


def element(tag, *children, **fields):
    field_elements = (f"<{name}>{text}</{name}>" for name, text in fields.items())
    return "".join([f"<{tag}>", *field_elements, *children, f"</{tag}>"])


def member(member_id, given_name, paternal="Soto", maternal="Ríos"):
    return element(
        "M",
        ConvencionalId=member_id,
        Nombres=given_name,
        ApellidoPaterno=paternal,
        ApellidoMaterno=maternal,
    )


def read_data_set(directory):
    records = []
    for part_file in Path(directory).glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def test_export_has_one_column_per_tag_and_overwrites_on_rerun(spark, tables, output):
    name = 'Ética, "faros"\ny más'
    committees = [element("C", ComisionID=code, Nombre=name) for code in ("01", "2")]
    tables.add("assembly_lists", kind="committees", body=element("L", *committees))
    for code, fields in (
        ("01", {"ID": "a", "Id": "b"}),
        ("2", {"pos": "c", "a.b": "d"}),
        ("1", {"Unlisted": "e"}),
    ):
        tables.add(
            "committee_docs",
            kind="votes",
            comision_id=code,
            body=element("R", **fields),
        )
    tables.add("committee_docs", 1, kind="votes", comision_id="2", body="<R><cut")
    data_dir = tables.save()

    for _ in range(2):
        summary = to_sorted_rows(assembly_export(spark, data_dir, output))
        assert summary == [
            ("attendance", 0, 0, 0),
            ("committees", 2, 2, 4),
            ("members", 0, 0, 0),
            ("votes", 2, 2, 6),
        ]
    assert {record["Nombre"] for record in read_data_set(f"{output}/committees")} == {
        name
    }
    assert set(read_data_set(f"{output}/votes")[0]) == {
        "comision_id",
        "ID",
        "Id_2",
        "pos_2",
        "a.b",
    }
    assert [
        part_file.read_text() for part_file in Path(output).glob("attendance/*.csv")
    ] == ["comision_id\n"]
    assert quarantined(output, "kind", "origin", "content") == [
        ("votes", "2", "<R><cut")
    ]


def test_member_deduplication_keeps_first_entry_of_latest_page(spark, tables, output):
    tables.add(
        "assembly_lists",
        kind="members",
        body=element("L", member("1", "Old"), member("2", "Eva", maternal="")),
    )
    latest_page = element(
        "L", member("1", "Ana"), member("1", "Again"), member("", "No id")
    )
    tables.add("assembly_lists", 1, kind="members", body=latest_page)
    members_df = assembly_members(spark, tables.save(), output)
    assert to_sorted_rows(members_df, "convencional_id", "nombre") == [
        ("1", "Soto Ríos, Ana"),
        ("2", None),
    ]
    assert {record["Nombre"] for record in read_data_set(f"{output}/members")} == {
        "Soto Ríos, Ana",
        "",
    }


def test_invalid_session_timestamps_parse_to_null(spark, tables):
    dates = [
        "2024-02-29T09:30:00",
        "2023-02-29T09:30:00",
        "2024-05-31T24:00:00",
        "2024-05-31T09:30:60",
        "2024-05-31",
    ]
    sessions = (element("S", SesionID=n, Fecha=date) for n, date in enumerate(dates))
    tables.add("assembly_lists", kind="sessions", body=element("L", *sessions))
    expected = [(datetime(2024, 2, 29, 9, 30, tzinfo=timezone.utc),)] + [(None,)] * 4
    assert_rows_equal(plenary_sessions(spark, tables.save()).select("fecha"), expected)


def test_voter_name_repair_requires_unique_closest_match(spark, tables):
    tables.add(
        "assembly_lists",
        kind="members",
        body=element("L", member("1", "Ana"), member("2", "Ada")),
    )
    names = [
        "Soto Ríos, Ana",
        "SOTO RIOS ANA",
        "Soto Ríos, Ama",
        "Soto Río, Ada",
        "Soto Ríos, Eva",
        "?",
    ]
    votes = element(
        "R", *(element("Voto", Convencional=name) for name in names), VotacionID=1
    )
    tables.add("committee_docs", kind="votes", comision_id="1", body=votes)
    assert_rows_equal(
        voter_name_repair(spark, tables.save()).drop("n_ballots"),
        [
            ("SOTO RIOS ANA", 0, 1, "1"),
            ("Soto Ríos, Ama", 1, 2, None),
            ("Soto Río, Ada", 1, 1, "2"),
            ("Soto Ríos, Eva", None, 0, None),
            ("?", None, 0, None),
        ],
    )


def test_flags_committees_with_missing_or_unreadable_documents(spark, tables):
    tables.add(
        "assembly_lists",
        kind="committees",
        body=element("L", *(element("C", ComisionID=n) for n in "12")),
    )
    for kind, body in (("votes", "<R/>"), ("votes", "<R"), ("attendance", None)):
        tables.add("committee_docs", kind=kind, comision_id="1", body=body)
    statuses = to_sorted_rows(
        assembly_committees(spark, tables.save()), "votes", "attendance"
    )
    assert statuses == [("landed", "unreadable"), ("missing", "missing")]


def test_later_attendance_record_overrides_absence_and_other_statuses_end_streak(
    spark, tables
):
    session_statuses = [
        ["Ausente"],
        ["Ausente"],
        [""],
        ["Ausente"],
        ["Ausente", "Presente"],
    ]
    sessions = (
        element(
            "S",
            *(element("A", Convencional="Ana", Estado=status) for status in statuses),
            SesionID=n,
        )
        for n, statuses in enumerate(session_statuses)
    )
    ballots = (
        element("V", SesionID=n, VotacionID=n, Convencional="Ana", Opcion="Si")
        for n in (2, 3, 4)
    )
    tables.add(
        "committee_docs",
        kind="attendance",
        comision_id="1",
        body=element("R", *sessions),
    )
    tables.add(
        "committee_docs", kind="votes", comision_id="1", body=element("R", *ballots)
    )
    data_dir = tables.save()
    assert to_sorted_rows(attendance_rates(spark, data_dir)) == [
        ("1", "Ana", 5, 1, 3, 0, 0.2, 2)
    ]
    assert to_sorted_rows(voted_while_absent(spark, data_dir), "sesion_id") == [("3",)]


def test_splits_records_into_tables_and_links_members_by_unique_name(
    spark, tables, output
):
    ana, eva = "Soto Ríos, Ana", "Soto Ríos, Eva"
    members = [member("1", "Ana"), member("2", "Eva"), member("3", "Eva")]
    tables.add("assembly_lists", kind="members", body=element("L", *members))
    tables.add(
        "assembly_lists",
        kind="committees",
        body=element("L", element("C", ComisionID="c")),
    )
    ballots = [
        element("Voto", Convencional=name, Opcion=vote)
        for name, vote in ((ana, "No"), (ana, "Si"), (eva, ""))
    ]
    roll_calls = [
        element(
            "Votacion",
            *ballots,
            VotacionID="v",
            Fecha="2024-02-30T08:00:00",
            Materia="Faros",
            TotalSi="1",
        ),
        element("Votacion", VotacionID="w", Fecha="2024-05-31T09:30:00"),
    ]
    votes = element("R", element("Sesion", *roll_calls, SesionID="s"))
    statuses = {"s": "Presente", "t": "Ausente"}
    marks = (
        element("Sesion", SesionID=code, Convencional=ana, Estado=status)
        for code, status in statuses.items()
    )
    for code, kind, body in (
        ("c", "votes", votes),
        ("x", "votes", votes),
        ("c", "attendance", element("R", *marks)),
    ):
        tables.add("committee_docs", kind=kind, comision_id=code, body=body)
    tables.add("committee_docs", 1, kind="votes", comision_id="c", body="<R><cut")
    data_dir = tables.save()

    start = datetime(2024, 5, 31, 9, 30, tzinfo=timezone.utc)
    expected = {
        "sessions": [
            ("c", "s", start, 2, 2, 1, 1, 1, 1),
            ("c", "t", None, 0, 0, 1, 0, 1, 0),
        ],
        "roll_calls": [
            ("c", "v", "s", None, "Faros", 1, None, None),
            ("c", "w", "s", start, None, None, None, None),
        ],
        "ballots": [("c", "s", ana, "1", "v", "Si"), ("c", "s", eva, None, "v", None)],
        "attendance_marks": [
            ("c", "s", ana, "1", "Presente", None),
            ("c", "t", ana, "1", "Ausente", None),
        ],
    }
    for _ in range(2):
        assert_rows_equal(assembly_split(spark, data_dir, output), expected["sessions"])
    for name, rows in expected.items():
        assert_rows_equal(spark.read.parquet(f"{output}/{name}"), rows)
    assert quarantined(output, "content") == [("<R><cut",)]
