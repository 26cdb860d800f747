"""Tests that jobs do not limit the number of labels or candidates."""

import csv
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from escrutinio.jobs import all_jobs
from escrutinio.vocabulary import PRESIDENT
from tests.builders import VOTE_LABELS, TablesBuilder, build_result_body
from tests.compare import to_sorted_rows

JOBS = all_jobs()
LABELS = [f"Extra{i}" for i in range(2_500)]
NAMES = [f"Name {i:04d}" for i in range(1_200)]


@pytest.mark.parametrize(
    ("job", "written"),
    [
        ("president_results", "president/cleaned"),
        ("gather_unit_files", f"gathered/{PRESIDENT}"),
        ("committee_votes", None),
    ],
)
def test_exports_all_columns_of_wide_input(spark, tables, output, job, written):
    tables.unit("7", {"9": [("1", "1V")]})
    tables.result(
        "1", build_result_body([*VOTE_LABELS, *LABELS], [("Ana", "5", *LABELS)])
    )
    tables.add(
        "unit_files",
        election=PRESIDENT,
        file_name="a.csv",
        csv_text=f"{','.join(LABELS)}\n" * 2,
    )
    committees_xml = (
        "<r><Comision><ComisionID>1</ComisionID><Nombre>Una</Nombre></Comision></r>"
    )
    tables.add("assembly_lists", kind="committees", body=committees_xml)
    tags = "".join(f"<{label}>{label}</{label}>" for label in LABELS)
    tables.add(
        "committee_docs",
        kind="votes",
        comision_id="1",
        body=f"<r><Voto>{tags}</Voto></r>",
    )

    assert JOBS[job](spark, tables.save(), output).count() == 1
    if written:
        (row,) = pq.read_table(f"{output}/{written}").to_pylist()
    else:
        (row,) = (
            row
            for file in Path(output).rglob("*.csv")
            for row in csv.DictReader(file.read_text().splitlines())
        )
    assert [row[label] for label in LABELS] == LABELS


@pytest.fixture(scope="module")
def long_ballot(tmp_path_factory) -> str:
    """Write 12 single-table polling places, each with votes for a different 100 of 1,200 candidates."""
    tables = TablesBuilder(tmp_path_factory.mktemp("long_ballot"))
    rng = random.Random(1)
    for place in range(12):
        place_kwargs = {
            "locales_c": str(place),
            "comunas_c": str(place),
            "minute": place,
        }
        tables.votes(
            str(place),
            {name: int(name[-4:]) + 1 for name in NAMES[place::12]},
            **place_kwargs,
        )
        tables.votes(
            str(place),
            {name: rng.randint(1, 99) for name in NAMES[:2]},
            ronda="sv",
            **place_kwargs,
        )
    return tables.save()


def test_vote_matrix_supports_many_candidates(spark, long_ballot):
    matrix_df = JOBS["table_vote_matrix"](spark, long_ballot)
    ((votes,),) = to_sorted_rows(
        matrix_df.filter("ronda = 'pv' AND mesas_c = '3'"), "votos"
    )
    assert votes == tuple(i + 1 if i % 12 == 3 else None for i in range(1_200))


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        ("vote_transfers", 2_400),
        ("runoff_share_model", 12),
        ("night_projection", 2),
        ("table_anomaly_model", 24),
        ("place_clusters", 12),
        ("similar_places", 60),
    ],
)
def test_models_support_many_candidates(spark, long_ballot, job, n_rows):
    assert len(JOBS[job](spark, long_ballot).dropna().collect()) == n_rows
