"""Tests for running jobs through `python -m escrutinio`."""

import csv
from pathlib import Path

import pytest

from escrutinio.__main__ import build_parser, main
from tests.compare import to_sorted_rows


def test_passes_options_to_job_and_saves_result(spark, tables, output):
    for place in "123":
        tables.votes(place, {"Ana": place, "Luis": 5}, locales_c=place)
    main(
        [
            "candidate_strongholds",
            tables.save(),
            "--top",
            "1",
            "--min-votes",
            "7",
            "--save",
            output,
        ]
    )
    assert to_sorted_rows(spark.read.parquet(output), "opcion", "locales_c") == [
        ("Ana", "3"),
        ("Luis", "2"),
    ]


def test_saves_result_as_csv(spark, tables, output):
    tables.votes("1", {'Ana "La Roja", hija': 5})
    main(["comuna_winners", tables.save(), "--save", output, "--csv"])
    (part_file,) = Path(output).glob("*.csv")
    assert [
        row["winner"] for row in csv.DictReader(part_file.read_text().splitlines())
    ] == ['Ana "La Roja", hija']


def test_prints_result_by_default(spark, tables, capsys):
    tables.votes("1", {"Ana": 5})
    main(["national_result", tables.save()])
    assert "Ana" in capsys.readouterr().out


def test_parameters_without_a_default_are_required(capsys):
    args = build_parser().parse_args(
        ["ronda_report", "tables", "--ronda", "sv", "--overwrite"]
    )
    assert (args.ronda, args.overwrite, args.strict) == ("sv", True, False)
    with pytest.raises(SystemExit):
        build_parser().parse_args(["ronda_report", "tables"])
    assert "--ronda" in capsys.readouterr().err
