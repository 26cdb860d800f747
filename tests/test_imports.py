"""End-to-end tests that import directories of downloaded files and build reports. All downloads are synthetic."""

import os
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from escrutinio.plans.assembly.exports import committee_votes
from escrutinio.plans.crawl.imports import (
    import_assembly_downloads,
    import_earlier_run,
    import_site_mirror,
)
from escrutinio.plans.landing.units import resume_landing
from escrutinio.plans.results.reports import second_round_report
from escrutinio.vocabulary import PRESIDENT, UNIT_LIST_COLUMNS
from tests.compare import to_sorted_rows


def write(path: Path, text: str, seconds: int = 1) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, "utf-8")
    os.utime(path, (seconds, seconds))
    return str(path)


def test_mirror_import_reloads_only_changed_files(spark, tables, tmp_path):
    tables.unit("7", {"9": [("1", "1V")]}, "sv")
    tables.place_turnout("9", [("1V", "300", "5")])
    tally = tables.result("1", {"Ana": "5"})
    source_dir = tables.save()
    mirror_dir = tmp_path / "mirror"
    data_dir = str(tmp_path / "imported")
    for table in ("list_docs", "result_docs"):
        for fetch in pq.read_table(f"{source_dir}/{table}.parquet").to_pylist():
            write(mirror_dir / urlsplit(fetch["url"]).path[1:], fetch["body"])
    write(mirror_dir / "modules" / "menu" / "config.json", "[]")

    def run_import():
        return dict(
            to_sorted_rows(import_site_mirror(spark, data_dir, str(mirror_dir), "sv"))
        )

    assert run_import() == {"menu_docs": 1, "list_docs": 13, "result_docs": 2}
    write(
        mirror_dir / urlsplit(tally["url"]).path[1:],
        tally["body"].replace("5", "6"),
        seconds=2,
    )
    assert run_import() == {"menu_docs": 0, "list_docs": 0, "result_docs": 1}
    assert to_sorted_rows(
        second_round_report(spark, data_dir), "opcion", "votos", "total_electores"
    ) == [("Ana", 6, 300)]


def test_resumes_earlier_run_from_its_files(spark, tmp_path):
    csv_lines = [
        ",".join(UNIT_LIST_COLUMNS),
        '01,"Norte, Alto",2,,3,,04,C,7,U',
        "01,,2,,3,,04,C,8,V",
    ]
    level_file = write(tmp_path / "levels.csv", "\r\n".join(csv_lines))
    data_dir = str(tmp_path / "imported")
    write(tmp_path / "units" / "01-Norte, Alto-04-C-7-U.csv", "Votos\n1\n2\n")
    for n_files, n_units in ((1, 2), (0, 0)):
        import_counts_df = import_earlier_run(
            spark, data_dir, str(tmp_path / "units"), "pv", PRESIDENT, level_file
        )
        assert dict(to_sorted_rows(import_counts_df)) == {
            "unit_files": n_files,
            "level_cache": n_units,
        }
    assert to_sorted_rows(
        resume_landing(spark, data_dir), "file_name", "action", "n_rows"
    ) == [
        ("01--04-C-8-V.csv", "nothing", 0),
        ("01-Norte, Alto-04-C-7-U.csv", "kept", 2),
    ]


def test_routes_assembly_downloads_to_list_and_committee_tables(spark, tmp_path):
    download_dir = tmp_path / "xml"
    data_dir = str(tmp_path / "imported")
    write(
        download_dir / "committees" / "page.xml",
        "<L><C><ComisionID>07</ComisionID></C></L>",
    )
    write(download_dir / "members" / "page.xml", "<L/>")
    write(download_dir / "votes" / "07.xml", "<R><Voto><Opcion>Si</Opcion></Voto></R>")
    write(download_dir / "notes" / "07.xml", "<R/>")
    import_counts_df = import_assembly_downloads(spark, data_dir, str(download_dir))
    assert dict(to_sorted_rows(import_counts_df)) == {
        "assembly_lists": 2,
        "committee_docs": 1,
    }
    assert to_sorted_rows(
        committee_votes(spark, data_dir), "comision_id", "opcion"
    ) == [("07", "Si")]
