"""Brute-force Python reference implementations of jobs that SQL cannot express, sharing no code with the jobs."""

import html
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timezone
from functools import cache
from itertools import combinations, groupby
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from escrutinio.statements import with_definitions
from tests.compare import run_sql

CAST_VOTE_OPTIONS = ("Si", "No", "Abstencion")
SESSION_TAGS = ("ID", "Nombre", "SesionID", "Fecha")
TOTAL_TAGS = ("TotalSi", "TotalNo", "TotalAbstencion")


def read(data_dir, table):
    """Read a table, deduplicated by its first column and sorted by fetch time, oldest first."""
    rows = {
        next(iter(row.values())): row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }
    return [
        row
        for _, row in sorted(
            rows.items(), key=lambda item: (item[1]["fetched_at"], item[0])
        )
    ]


def select(data_dir, sql):
    return [
        tuple(row.values())
        for row in run_sql(with_definitions(sql), data_dir).to_pylist()
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def parse_count(text):
    digits = re.sub("[. ]", "", text or "")
    return int(digits) if re.fullmatch("[0-9]{1,12}", digits) else None


def normalize_name(name, allowed_chars="a-zA-Z0-9"):
    return "".join(
        re.findall(f"[{allowed_chars}]", unicodedata.normalize("NFKD", name or ""))
    ).lower()


def slugify(name):
    return re.sub(r"[-\s]+", "-", normalize_name(name, r"a-zA-Z0-9_ \t\r\n-").strip())


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def find_connected_components(edges):
    """Map each node that has a neighbour to the smallest node in its connected component."""
    neighbours = group_by_key(
        pair for a, b in edges if a != b for pair in ((a, b), (b, a))
    )
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def parse_xml_root(body):
    try:
        return minidom.parseString(body or "").documentElement
    except ExpatError:
        return None


def elements(node):
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def scalars(node):
    values = {}
    for child in elements(node):
        if not elements(child):
            text = "".join(
                part.data for part in child.childNodes if isinstance(part, minidom.Text)
            )
            values.setdefault(child.localName, text.strip(" \t\r\n") or None)
    return values


def flatten(root):
    """Yield (depth, values) for each flattened row, merging in the scalar values of its ancestors."""
    cached_scalars = cache(scalars)
    for node in [root, *root.getElementsByTagName("*")]:
        if elements(node) and not any(map(elements, elements(node))):
            values, depth = dict(cached_scalars(node)), 0
            while node is not root:
                node, depth = node.parentNode, depth + 1
                values = cached_scalars(node) | values
            yield depth, values


@cache
def documents(data_dir):
    roots = (
        ((row["kind"], row["comision_id"]), parse_xml_root(row["body"]))
        for row in read(data_dir, "committee_docs")
    )
    return {key: list(flatten(root)) for key, root in roots if root}


def read_flat_rows(data_dir, kind):
    by_committee = {
        committee: rows
        for (doc_kind, committee), rows in documents(data_dir).items()
        if doc_kind == kind
    }
    return [
        (committee, pos, row)
        for committee, rows in by_committee.items()
        for pos, (_, row) in enumerate(rows)
    ]


def listed(data_dir, kind, id_tag):
    roots = (
        parse_xml_root(row["body"])
        for row in read(data_dir, "assembly_lists")
        if row["kind"] == kind
    )
    entries = (
        scalars(entry) for root in roots if root for entry in reversed(elements(root))
    )
    return {entry[id_tag]: entry for entry in entries if entry.get(id_tag)}


def members(data_dir):
    members_by_id = listed(data_dir, "members", "ConvencionalId")
    for member in members_by_id.values():
        parts = [
            member.get(tag) for tag in ("ApellidoPaterno", "ApellidoMaterno", "Nombres")
        ]
        member["Nombre"] = "{} {}, {}".format(*parts) if all(parts) else None
    return members_by_id


def read_listed_committee_rows(data_dir, kind):
    committees = listed(data_dir, "committees", "ComisionID")
    return [row for row in read_flat_rows(data_dir, kind) if row[0] in committees]


def read_latest_rows(data_dir, kind, event_id_tag):
    rows = read_flat_rows(data_dir, kind)
    keyed_rows = (
        ((committee, row.get(event_id_tag), row.get("Convencional")), row)
        for committee, _, row in rows
    )
    return {key: row for key, row in keyed_rows if None not in key}


def ballots(data_dir):
    return read_latest_rows(data_dir, "votes", "VotacionID")


def roll_calls(data_dir, options=CAST_VOTE_OPTIONS):
    """Return (name, option) ballots grouped by roll call."""
    ballot_options = {key: row.get("Opcion") for key, row in ballots(data_dir).items()}
    return group_by_key(
        (key[:2], (key[2], option))
        for key, option in ballot_options.items()
        if option in options
    )


def assembly_export(data_dir):
    datasets = {
        "committees": listed(data_dir, "committees", "ComisionID").items(),
        "members": members(data_dir).items(),
    }
    for kind in ("votes", "attendance"):
        datasets[kind] = [
            (code, row | {"comision_id": code})
            for code, _, row in read_listed_committee_rows(data_dir, kind)
        ]
    for name, rows in datasets.items():
        yield name, len(rows), len(dict(rows)), sum(
            value is not None for _, row in rows for value in row.values()
        )


def assembly_committees(data_dir):
    statuses = {
        (row["kind"], row["comision_id"]): "unreadable"
        for row in read(data_dir, "committee_docs")
    }
    statuses |= dict.fromkeys(documents(data_dir), "landed")
    for code, committee in listed(data_dir, "committees", "ComisionID").items():
        yield code, committee.get("Nombre"), *(
            statuses.get((kind, code), "missing") for kind in ("votes", "attendance")
        )


def assembly_members(data_dir):
    for member_id, member in members(data_dir).items():
        yield member_id, *map(
            member.get, ("Nombres", "ApellidoPaterno", "ApellidoMaterno", "Nombre")
        )


def parse_timestamp(text):
    try:
        timestamp = datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return (
        timestamp.replace(tzinfo=timezone.utc)
        if timestamp.isoformat() == text
        else None
    )


def plenary_sessions(data_dir):
    for session_id, session in listed(data_dir, "sessions", "SesionID").items():
        yield session_id, parse_count(session.get("Numero")), parse_timestamp(
            session.get("Fecha")
        ), session.get("Tipo")


def assembly_split(data_dir):
    def group_by_session(records):
        return group_by_key(
            ((key[0], row.get("SesionID")), row) for key, row in records
        )

    name_counts = Counter(member["Nombre"] for member in members(data_dir).values())
    votes, attendance = (
        group_by_session(
            (key, row)
            for *key, row in read_listed_committee_rows(data_dir, kind)
            if row.get("SesionID")
        )
        for kind in ("votes", "attendance")
    )
    latest_ballots = group_by_session(ballots(data_dir).items())
    latest_attendance = group_by_session(
        read_latest_rows(data_dir, "attendance", "SesionID").items()
    )
    for session in {*votes, *attendance}:
        timestamps = filter(
            None,
            (
                parse_timestamp(row.get("Fecha"))
                for row in votes[session] + attendance[session]
            ),
        )
        names = [
            row["Convencional"]
            for row in latest_ballots[session] + latest_attendance[session]
        ]
        matched_names = [name for name in names if name_counts[name] == 1]
        yield (
            *session,
            min(timestamps, default=None),
            len({row.get("VotacionID") for row in votes[session]} - {None}),
            len(latest_ballots[session]),
            len(latest_attendance[session]),
            sum(row.get("Estado") == "Presente" for row in latest_attendance[session]),
            len(set(matched_names)),
            len(names) - len(matched_names),
        )


def committee_votes(data_dir):
    tags = (
        *SESSION_TAGS,
        "VotacionID",
        "Materia",
        *TOTAL_TAGS,
        "Convencional",
        "Opcion",
        "Titulo",
    )
    return [
        (committee, pos, *map(row.get, tags))
        for committee, pos, row in read_listed_committee_rows(data_dir, "votes")
    ]


def committee_attendance(data_dir):
    tags = (*SESSION_TAGS, "Convencional", "Estado", "Motivo", "Organizacion")
    return [
        (committee, pos, *map(row.get, tags))
        for committee, pos, row in read_listed_committee_rows(data_dir, "attendance")
    ]


def xml_flat_cells(data_dir):
    for key, rows in documents(data_dir).items():
        for pos, (depth, row) in enumerate(rows):
            yield from (
                (*key, pos, tag, value, depth) for tag, value in row.items() if value
            )


def member_vote_record(data_dir):
    by_name = group_by_key(
        (name, (committee, row.get("Opcion")))
        for (committee, _, name), row in ballots(data_dir).items()
    )
    names = {
        member_id: member["Nombre"] for member_id, member in members(data_dir).items()
    }
    name_counts = Counter(filter(None, names.values()))
    for member_id, name in names.items():
        counts = [
            sum(option == target for _, option in by_name[name])
            for target in CAST_VOTE_OPTIONS
        ]
        yield member_id, name, name_counts[name] > 1, *counts, len(by_name[name]) - sum(
            counts
        ), len(dict(by_name[name]))


def voter_name_repair(data_dir):
    members_by_id = members(data_dir)
    name_tags = ("ApellidoPaterno", "ApellidoMaterno", "Nombres")
    member_names = {
        key: "".join(normalize_name(member.get(tag), "a-zA-Z") for tag in name_tags)
        for key, member in members_by_id.items()
    }
    for name, n_ballots in Counter(name for _, _, name in ballots(data_dir)).items():
        if all(member["Nombre"] != name for member in members_by_id.values()):
            normalized = normalize_name(name, "a-zA-Z")
            # Prefilter by character set: a single edit adds at most one distinct letter and removes at most one.
            prefiltered = {
                key: other
                for key, other in member_names.items()
                if len(set(other) ^ set(normalized)) <= 2
            }
            candidates = {
                key: other for key, other in prefiltered.items() if other and normalized
            }
            by_distance = group_by_key(
                (edit_distance(normalized, other), key)
                for key, other in candidates.items()
            )
            distance = next(
                (n_edits for n_edits in (0, 1) if n_edits in by_distance), None
            )
            matches = by_distance[distance]
            yield name, n_ballots, distance, len(matches), (
                matches[0] if len(matches) == 1 else None
            )


def roll_call_tallies(data_dir):
    by_roll_call = group_by_key(
        ((committee, row.get("VotacionID")), row)
        for committee, _, row in read_flat_rows(data_dir, "votes")
    )
    for key, rows in by_roll_call.items():
        if key[1]:
            options = list(
                {
                    row["Convencional"]: row.get("Opcion")
                    for row in rows
                    if row.get("Convencional")
                }.values()
            )
            counted = list(map(options.count, CAST_VOTE_OPTIONS))
            declared = [parse_count(rows[0].get(tag)) for tag in TOTAL_TAGS]
            status_checks = {
                "no_ballots": not options,
                "undeclared": None in declared,
                "differs": counted != declared,
            }
            yield *key, *counted, *declared, next(
                filter(status_checks.get, status_checks), "agrees"
            )


def attendance_rates(data_dir):
    by_committee_member = group_by_key(
        (key[::2], row)
        for key, row in read_latest_rows(data_dir, "attendance", "SesionID").items()
    )
    for member_key, records in by_committee_member.items():
        records.sort(
            key=lambda record: (
                not record.get("Fecha"),
                record.get("Fecha") or "",
                record["SesionID"],
            )
        )
        statuses = [record.get("Estado") for record in records]
        n_excused = sum(
            status == "Ausente" and bool(record.get("Motivo"))
            for status, record in zip(statuses, records)
        )
        max_absence_streak = max(
            (
                len(list(run))
                for status, run in groupby(statuses)
                if status == "Ausente"
            ),
            default=0,
        )
        n_present = statuses.count("Presente")
        yield *member_key, len(records), n_present, statuses.count(
            "Ausente"
        ), n_excused, n_present / len(records), max_absence_streak


def voted_while_absent(data_dir):
    cast_ballots = (
        (key, row)
        for key, row in ballots(data_dir).items()
        if row.get("Opcion") in CAST_VOTE_OPTIONS
    )
    roll_call_ids = group_by_key(
        ((committee, row.get("SesionID"), name), roll_call_id)
        for (committee, roll_call_id, name), row in cast_ballots
    )
    for key, record in read_latest_rows(data_dir, "attendance", "SesionID").items():
        if record.get("Estado") == "Ausente" and key in roll_call_ids:
            yield *key, len(roll_call_ids[key]), min(roll_call_ids[key]), record.get(
                "Motivo"
            )


def count_pair_agreements(roll_call_votes, min_shared=10):
    pairs = group_by_key(
        ((a, b), x == y)
        for votes in roll_call_votes
        for (a, x), (b, y) in combinations(sorted(votes), 2)
    )
    return [
        (*pair, len(agreements), sum(agreements))
        for pair, agreements in pairs.items()
        if len(agreements) >= min_shared
    ]


def member_agreement(data_dir):
    return [
        (*pair, pair[3] / pair[2])
        for pair in count_pair_agreements(roll_calls(data_dir).values())
    ]


def voting_blocs(data_dir):
    edges = [
        (a, b)
        for a, b, n_shared, n_agreed, _ in member_agreement(data_dir)
        if 10 * n_agreed >= 9 * n_shared
    ]
    blocs = {
        name: name for votes in roll_calls(data_dir).values() for name, _ in votes
    } | find_connected_components(edges)
    sizes = Counter(blocs.values())
    degrees = Counter(name for edge in edges for name in edge)
    return [(name, bloc, sizes[bloc], degrees[name]) for name, bloc in blocs.items()]


def document_quarantine(data_dir):
    yield from select(
        data_dir,
        """SELECT source, fetch_id, fetched_at, reason, bool_or(is_current) OVER (PARTITION BY source, ronda, address)
        FROM json_downloads QUALIFY reason IS NOT NULL""",
    )
    for table in ("assembly_lists", "committee_docs"):
        for row in read(data_dir, table):
            if not parse_xml_root(row["body"]):
                has_valid_copy = (
                    (row["kind"], row["comision_id"]) in documents(data_dir)
                    if "comision_id" in row
                    else None
                )
                yield table, row["fetch_id"], row["fetched_at"], (
                    "malformed" if row["body"] else "empty"
                ), has_valid_copy


def contents(tag, markup):
    return re.findall(rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}>", markup)


def extract_tag_texts(tag, markup):
    return [
        html.unescape(re.sub("<[^>]*>", "", content)).strip()
        for content in contents(tag, markup)
    ]


def pages(data_dir):
    """Map each dropdown selection to (page id, rows, options) of its latest valid page. Assumes tags are closed."""
    latest_pages = {}
    for page in read(data_dir, "result_pages"):
        markup = re.sub(r"(?is)<script.*?</script>|<!--.*?-->", "", page["html"] or "")
        if bodies := contents("tbody", markup.partition('id="basic-table"')[2]):
            rows = [extract_tag_texts("td", row) for row in contents("tr", bodies[0])]
            options = [
                extract_tag_texts("option", content)
                for content in contents("select", markup)
            ]
            latest_pages[tuple(page["chosen"])] = page["page_id"], rows, options
    return latest_pages


def is_chosen(labels):
    return not any(label and label.endswith("...") for label in labels)


def read_page_rows(data_dir):
    for selection, (page_id, rows, _) in pages(data_dir).items():
        heading = None
        for row_no, cells in enumerate(rows if is_chosen(selection) else []):
            if cells and cells[0]:
                cells = [*cells, None, None, None]
                is_candidate = cells[0][0] in "0123456789"
                heading = (
                    heading
                    if is_candidate
                    else (page_id, row_no, cells[0], parse_count(cells[2]))
                )
                yield page_id, row_no, [*selection, *[None] * 4][:4], heading, (
                    cells if is_candidate else None
                )


def page_results_export(data_dir):
    for page_id, row_no, selection, heading, cells in read_page_rows(data_dir):
        if cells:
            yield page_id, row_no, *selection, heading and heading[2], cells[0], cells[
                1
            ], parse_count(cells[2]), cells[3]


def page_list_check(data_dir):
    for heading, rows in group_by_key(
        (heading, cells) for *_, heading, cells in read_page_rows(data_dir) if heading
    ).items():
        candidate_total = sum(parse_count(cells[2]) or 0 for cells in rows[1:])
        yield *heading, len(rows) - 1, candidate_total, (
            None if heading[3] is None else heading[3] == candidate_total
        )


def dropdown_paths(data_dir):
    latest_pages = pages(data_dir)
    available_paths = {
        (*selection[:n], option)
        for selection, (*_, dropdowns) in latest_pages.items()
        for n, options in enumerate(dropdowns[: len(selection)])
        for option in options
    }
    for path in filter(is_chosen, filter(all, available_paths)):
        yield path, len(path), sum(
            is_chosen(selection)
            for selection in latest_pages
            if selection[: len(path)] == path
        )


def node_slugs(data_dir):
    entries_sql = """SELECT *, unnest(json_extract(doc, '$[*]')) AS entry,
        generate_subscripts(json_extract(doc, '$[*]'), 1) AS pos
        FROM json_downloads WHERE source = 'list_docs' AND reason IS NULL"""
    nodes_sql = f"""SELECT first(entry ->> 'd' ORDER BY fetched_at DESC, fetch_id DESC, pos) AS name
        FROM ({entries_sql}) WHERE (entry ->> 'c') IS NOT NULL GROUP BY ronda, address, entry ->> 'c'"""
    names = select(data_dir, f"SELECT name FROM ({nodes_sql}) WHERE name IS NOT NULL")
    slugs = {name: slugify(name) for (name,) in names}
    slug_counts = Counter(slugs.values())
    return [(name, slug, slug_counts[slug]) for name, slug in slugs.items()]


def place_linkage(data_dir):
    places_sql = """SELECT comunas_c, circ_electoral_d, locales_c, locales_d FROM walks
        WHERE election = 'elecciones_presidente' AND level = 'locales' AND ronda = '{}' AND top = '{}'"""
    old_places, new_places = (
        select(data_dir, places_sql.format(*params))
        for params in (("old", "comunas"), ("pv", "regiones"))
    )
    blocks = group_by_key(
        ((comuna, normalize_name(unit)), (code, normalize_name(name)))
        for comuna, unit, code, name in new_places
    )
    matches = {}
    for comuna, unit, old_code, name in old_places:
        candidates = matches.setdefault((comuna, old_code), [])
        for code, new_name in blocks[comuna, normalize_name(unit)]:
            distance = edit_distance(normalize_name(name), new_name)
            if (
                normalize_name(name)
                and new_name
                and 3 * distance <= max(len(normalize_name(name)), len(new_name))
            ):
                candidates.append((distance, code))
    return [
        (*place, *min(candidates, default=(None, None))[::-1])
        for place, candidates in matches.items()
    ]


REFERENCE_IMPLEMENTATIONS = {
    implementation.__name__: implementation
    for implementation in (
        assembly_export,
        assembly_committees,
        assembly_members,
        assembly_split,
        plenary_sessions,
        committee_votes,
        committee_attendance,
        xml_flat_cells,
        member_vote_record,
        voter_name_repair,
        roll_call_tallies,
        attendance_rates,
        voted_while_absent,
        member_agreement,
        voting_blocs,
        document_quarantine,
        page_results_export,
        page_list_check,
        dropdown_paths,
        node_slugs,
        place_linkage,
    )
}
