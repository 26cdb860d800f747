"""Build small landing tables for tests. All names and figures are synthetic."""

import itertools
import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from escrutinio.sources.tables import SCHEMAS
from escrutinio.vocabulary import (
    LEVELS,
    PARENT_URL_SEGMENTS,
    PRESIDENT,
    TURNOUT,
    UNIT_LIST_COLUMNS,
)

POLLS_CLOSE = datetime(2025, 3, 9, 21, tzinfo=timezone.utc)
VOTE_LABELS = ("Nombre de los Candidatos", "Votos")
TURNOUT_LABELS = ("Mesa", "Total Electores", "Total Votantes")
UPPER_PATH = (
    ("3015", "Norte"),
    ("51", "Senatorial"),
    ("61", "Distrito"),
    ("0301", "Comuna"),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def after_polls_close(minute: float) -> datetime:
    """Return the timestamp `minute` minutes after the polls close."""
    return POLLS_CLOSE + timedelta(minutes=minute)


def arrow_schema(table: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
    )


def build_result_body(labels, rows, summary=()) -> str:
    """Build a JSON result document from header labels, data rows and summary rows."""

    def to_record(values):
        return {f"k{n}": value for n, value in enumerate(values)}

    return json.dumps(
        {
            "title": to_record(labels),
            "data": list(map(to_record, rows)),
            "resumen": list(map(to_record, summary)),
        }
    )


class TablesBuilder:
    """Buffer rows for the landing tables. Each `save` appends the new rows as one Parquet file per table."""

    def __init__(self, folder: Path):
        self.folder = folder
        self._rows = defaultdict(list)
        self._ids = itertools.count(1)
        self._saves = itertools.count()

    def save(self) -> str:
        part_number = next(self._saves)
        for name in SCHEMAS:
            rows = self._rows.pop(name, [])
            if rows or part_number == 0:
                table_dir = self.folder / f"{name}.parquet"
                table_dir.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    pa.Table.from_pylist(rows, arrow_schema(name)),
                    table_dir / f"part-{part_number}.parquet",
                )
        return str(self.folder)

    def add(self, table: str, minute: float = 0, **overrides) -> dict:
        """Add a row with ronda `pv` and a generated id, unless set in `overrides`."""
        ids = dict.fromkeys(("fetch_id", "page_id", "row_id"), next(self._ids))
        timestamps = dict.fromkeys(
            ("fetched_at", "written_at", "landed_at"), after_polls_close(minute)
        )
        row = {"ronda": "pv", **ids, **timestamps, **overrides}
        self._rows[table].append(row)
        return row

    def download(
        self, table: str, url_path: str, body, host: str = "a.example", **overrides
    ) -> dict:
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        return self.add(table, url=f"https://{host}{url_path}", body=text, **overrides)

    def listing(
        self, level: str, parent, nodes, election: str = PRESIDENT, **overrides
    ) -> dict:
        """Add a list document from (code, name) nodes or raw text. `parent` is None for a root list."""
        parent_path = (
            "all"
            if parent is None
            else f"{PARENT_URL_SEGMENTS[LEVELS[LEVELS.index(level) - 1]]}/{parent}"
        )
        body = (
            [{"c": code, "d": name} for code, name in nodes]
            if isinstance(nodes, list)
            else nodes
        )
        return self.download(
            "list_docs",
            f"/data/{election}/filters/{level}/{parent_path}.json",
            body,
            **overrides,
        )

    def result(
        self,
        code: str,
        body,
        level: str = "mesas",
        election: str = PRESIDENT,
        **overrides,
    ) -> dict:
        """Add a result document from raw text or a dictionary of vote counts."""
        endpoint = "computomesas" if level == "mesas" else f"computo/{level}"
        text = (
            build_result_body(VOTE_LABELS, body.items())
            if isinstance(body, dict)
            else body
        )
        return self.download(
            "result_docs", f"/data/{election}/{endpoint}/{code}.json", text, **overrides
        )

    def unit(
        self, code: str, places: dict, ronda: str = "pv", saved: bool = True
    ) -> str:
        """Add a unit's list documents for both elections and return its file name.

        `places` maps each polling place to its (code, label) polling tables.
        """
        path = [*UPPER_PATH, (code, f"Unidad {code}")]
        for election in (PRESIDENT, TURNOUT):
            for level, parent, node in zip(
                LEVELS, [None, *(code for code, _ in path)], path
            ):
                self.listing(level, parent, [node], election, ronda=ronda)
            self.listing(
                "locales",
                code,
                [(place, f"Escuela {place}") for place in places],
                election,
                ronda=ronda,
            )
            if saved:
                columns = dict(zip(UNIT_LIST_COLUMNS, itertools.chain(*path)))
                self.add("level_cache", ronda=ronda, election=election, **columns)
        for place, polling_tables in places.items():
            self.listing("mesas", place, polling_tables, ronda=ronda)
        return f"3015-Norte-0301-Comuna-{code}-Unidad {code}.csv"

    def place_turnout(self, place: str, rows, **overrides) -> dict:
        body = build_result_body(TURNOUT_LABELS, rows, [("TOTAL", "0", "0")])
        return self.result(place, body, "locales", TURNOUT, **overrides)

    def _stacked(self, table: str, **overrides) -> dict:
        default_codes = {f"{level}_c": "1" for level in LEVELS[:-1]}
        return self.add(table, **(default_codes | overrides))

    def votes(self, mesas_c: str, vote_counts: dict, **overrides) -> list[dict]:
        """Add one vote row per option for a polling table. Its label defaults to its code."""
        overrides = {"mesas_c": mesas_c, "mesas_d": mesas_c, **overrides}
        raw_counts = {
            opcion: None if votes is None else str(votes)
            for opcion, votes in vote_counts.items()
        }
        return [
            self._stacked("vote_rows", opcion=name, votos=text, **overrides)
            for name, text in raw_counts.items()
        ]

    def turnout(self, mesa, electors, voters, **overrides) -> dict:
        counts = {"total_electores": str(electors), "total_votantes": str(voters)}
        return self._stacked("turnout_rows", mesa=mesa, **counts, **overrides)
