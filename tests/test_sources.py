"""Tests for JSON, CSV, XML and HTML parsing. The malformed inputs are synthetic."""

import csv
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from escrutinio.operators.hierarchy import list_fetches, list_nodes
from escrutinio.operators.landing import file_records
from escrutinio.sources.csv_files import parse_csv_files
from escrutinio.sources.folders import read_committee_folder, read_site_mirror
from escrutinio.sources.html_pages import validate_pages
from escrutinio.sources.json_documents import (
    LEGACY_RESULT,
    LIST,
    MENU,
    RESULT,
    validate_json,
)
from escrutinio.sources.xml_documents import (
    flatten_to_cells,
    flatten_to_rows,
    screen_xml,
)
from tests.brute_force import flatten, parse_xml_root
from tests.builders import arrow_schema
from tests.compare import assert_rows_equal, to_sorted_rows


def make_text_df(spark, values, column="body"):
    return spark.createDataFrame(list(enumerate(values)), f"n int, {column} string")


def collect_in_order(df, *columns):
    return [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.orderBy("n").select(*columns).collect()
    ]


@pytest.mark.parametrize(
    ("shape", "reason", "bodies"),
    [
        (
            RESULT,
            None,
            [
                '{"title":{}}',
                ' {"title":{},"data":null,"resumen":[{}]}\n',
                '<PRE a="b">{"title":{}}</PRE>',
            ],
        ),
        (RESULT, "empty", [None, ""]),
        (
            RESULT,
            "malformed",
            [" ", '{"title":{}', '{"title":{}} x', '{"title":{}},{}', '{"title":{}}]}'],
        ),
        (
            RESULT,
            "malformed",
            [
                "{'title':{}}",
                '{"title":{"a":NaN}}',
                '{"title":{},}',
                '{"title":{"a":01}}',
            ],
        ),
        (
            RESULT,
            "malformed",
            ["<html>503</html>", '<pre>{"title":{}}', '<preview>{"title":{}}</pre>'],
        ),
        (
            RESULT,
            "malformed",
            ['{"title":{}},null]} rubbish', '{"title":{}},null],"seal":0} rubbish'],
        ),
        (
            RESULT,
            "shape",
            ["null", "5", '[{"title":{}}]', '{"error":"x"}', '{"title":[]}'],
        ),
        (
            RESULT,
            "shape",
            [
                '{"title":{},"data":{}}',
                '{"title":{},"data":[null]}',
                '{"title":{},"resumen":[1]}',
            ],
        ),
        (LIST, None, ["[]", "[{}]", '[{"c":[1],"d":{"a":1}}]']),
        (LIST, "shape", ['{"c":1}', "null", "[null]", "[[]]"]),
        (MENU, None, ["[]", '[{"data":null}]', '[{"activo":1,"data":[{}]}]']),
        (
            MENU,
            "shape",
            ['{"data":[]}', "null", "[null]", '[{"data":[null]}]', '[{"data":3}]'],
        ),
        (
            LEGACY_RESULT,
            None,
            ['{"data":[]}', '{"colegioEscrutador":null,"data":[{"sd":null}]}'],
        ),
        (LEGACY_RESULT, "shape", ['{"data":null}', '{"resumen":[]}']),
    ],
)
def test_json_validation_is_strict(spark, shape, reason, bodies):
    validated_df = validate_json(make_text_df(spark, bodies), shape).selectExpr(
        "*", "doc IS NOT NULL AS parsed"
    )
    assert collect_in_order(validated_df, "reason", "readable", "parsed") == [
        (reason, not reason, not reason)
    ] * len(bodies)


def test_json_values_are_parsed_as_strings_and_html_unescaped_once(spark):
    body = '<pre>[{"c": 301, "d": "a &amp;lt; &lt;b&gt;"}, {"c": "0301", "d": [1, true]}]</pre><pre>[]</pre>'
    assert collect_in_order(
        validate_json(make_text_df(spark, [body]), LIST), "doc"
    ) == [[("301", "a &lt; <b>"), ("0301", "[1,true]")]]


def test_csv_statuses(spark):
    cases = {
        "": ("empty", None, []),
        "\N{ZERO WIDTH NO-BREAK SPACE}\r\n\n": ("empty", None, []),
        "a,b": ("header_only", ["a", "b"], []),
        "a,b\n1": ("short", ["a", "b"], [["1"]]),
        "a,b\n1,2,": ("damaged", None, []),
        'a,b\n1,2\n3,"cut': ("damaged", None, []),
        'a,b\n1,"cut""': ("damaged", None, []),
        '\N{ZERO WIDTH NO-BREAK SPACE}"a",\r\n\r\n"",S\\N \r\n': (
            "ok",
            ["a", ""],
            [["", "S\\N "]],
        ),
        'a,b\n5" pipe,"x\n\n""y"",z"': ("ok", ["a", "b"], [['5" pipe', 'x\n\n"y",z']]),
    }
    parsed_df = parse_csv_files(make_text_df(spark, cases, "csv_text"))
    assert collect_in_order(parsed_df, "status", "labels", "records") == list(
        cases.values()
    )


def test_csv_parser_matches_standard_library_on_random_input(spark):
    rng = random.Random(1)
    csv_texts = [
        "h" + ",h" * 14 + "\n" + "".join(rng.choices('ab,,""\n\r ñ\\', k=14))
        for _ in range(3_000)
    ]
    parsed = collect_in_order(
        parse_csv_files(make_text_df(spark, csv_texts, "csv_text")), "status", "records"
    )
    for text, (status, records) in zip(csv_texts, parsed):
        _, *expected, last = filter(
            None, csv.reader(io.StringIO(text + "\nend", newline=""))
        )
        assert (status == "damaged") == (last != ["end"])
        assert status == "damaged" or records == expected


def test_empty_and_missing_csv_values_are_null(spark):
    parsed_df = parse_csv_files(
        make_text_df(spark, ['Votos,Mesa,Partido,Electo\n,"", \n'], "csv_text")
    )
    fields = ("votos", "mesa", "partido", "electo", "opcion")
    assert to_sorted_rows(file_records(parsed_df, *fields), *fields) == [
        (None, None, " ", None, None)
    ]


def test_long_csv_value_with_escaped_quotes_is_not_truncated(spark):
    value = 'a"\n,' * 200_000
    text = 'h\n"' + value.replace('"', '""') + '"\n'
    assert collect_in_order(
        parse_csv_files(make_text_df(spark, [text], "csv_text")), "records"
    ) == [[[value]]]


def test_xml_rows_inherit_ancestor_fields(spark):
    body = """<R xmlns="urn:a" xmlns:b="urn:b">
        <C k="ignored"><ID>01</ID>
            <S><V><b:N> A<!-- note -->na </b:N><N>second</N></V><X><ID/></X>
                <V><N><![CDATA[<L>]]>&amp;</N></V><F>f</F></S>
        </C><C><ID>2</ID></C></R>"""
    flattened_df = flatten_to_rows(
        make_text_df(spark, [body, "<R/>", "<R><F>only</F></R>"]),
        ["n"],
        {"id": "ID", "f": "F", "name": "N"},
    )
    assert to_sorted_rows(flattened_df) == [
        (0, 0, 3, "01", "f", "Ana"),
        (0, 1, 3, None, "f", None),
        (0, 2, 3, "01", "f", "<L>&"),
        (0, 3, 1, "2", None, None),
        (2, 0, 0, None, "only", None),
    ]


def test_flattens_deeply_nested_xml(spark):
    body = (
        "<r><top>a b</top>"
        + "<e>" * 5_000
        + "<x.y>1</x.y><none/>"
        + "</e>" * 5_000
        + "</r>"
    )
    cells_df = flatten_to_cells(make_text_df(spark, [body, "<r><none/></r>"]), ["n"])
    assert to_sorted_rows(cells_df) == [
        (0, 0, "top", "a b", 5_000),
        (0, 0, "x.y", "1", 5_000),
    ]


def element(contents):
    return st.builds(
        "<{0}>{1}</{0}>".format, st.sampled_from(["a", "A", "b"]), contents
    )


TREES = st.recursive(
    element(st.text("01 \n")),
    lambda children: element(st.lists(children, max_size=4).map("".join)),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(bodies=st.lists(TREES, min_size=20, max_size=20))
def test_xml_cells_match_brute_force_reference(spark, bodies):
    expected = [
        (n, pos, tag, value, depth)
        for n, body in enumerate(bodies)
        for pos, (depth, row) in enumerate(flatten(parse_xml_root(body)))
        for tag, value in row.items()
        if value
    ]
    assert_rows_equal(flatten_to_cells(make_text_df(spark, bodies), ["n"]), expected)


@pytest.mark.parametrize("list_tags", [False, True])
def test_malformed_xml_is_rejected(spark, list_tags):
    external_entity_xml = (
        '<!DOCTYPE a [<!ENTITY e SYSTEM "file:///made-up">]><a>&e;</a>'
    )
    bodies = [
        "<a/>",
        None,
        "",
        "<a>",
        "<a/><b/>",
        "{}",
        '<!DOCTYPE a SYSTEM "a.dtd"><a>&nbsp;</a>',
        external_entity_xml,
    ]
    reasons = collect_in_order(
        screen_xml(make_text_df(spark, bodies), list_tags), "reason"
    )
    assert reasons == [None, "empty", "empty", *["malformed"] * 5]


@pytest.mark.parametrize(
    "read", [screen_xml, lambda df: flatten_to_rows(df, ["n"], {"a": "a"})]
)
def test_xml_readers_limit_arrow_batch_size_without_splitting_documents(spark, read):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch([[batch.nbytes]], ["n_bytes"])

    body_expr = (
        "concat('<r><a>', repeat('x', if(id = 0, 5000000, 100000)), '</a></r>') AS body"
    )
    documents_df = (
        spark.newSession().range(0, 300, 1, 1).selectExpr("id AS n", body_expr)
    )
    assert (
        read(documents_df)
        .filter("readable" if read is screen_xml else "length(a) IN (5000000, 100000)")
        .count()
        == 300
    )
    assert (
        max(
            documents_df.mapInArrow(get_batch_sizes, "n_bytes bigint").collect()
        ).n_bytes
        < 5 * 2**20
    )


def test_html_parser_extracts_only_target_table(spark):
    decoy = "<tbody><tr><td>decoy</td></tr></tbody>"
    cases = {
        None: None,
        f"<div id='basic-table'>loading</div><table>{decoy}</table>": None,
        "<div id=basic-table><table><tbody></tbody></table></div>": [],
        f"""<script>'<p id="basic-table">{decoy}'</script><table>{decoy}</table>
        <DIV ID="basic-table"><div></div><table><thead><tr><td>head</td></tr></thead><TBODY><!-- {decoy} -->
        <tr><TD>&nbsp;<b>A &amp;</b> &oacute;<script>x</script> </TD><td></td></tr><tr><th>h</th></tr></TBODY>{decoy}
        </table></DIV>""": [
            ["A & ó", ""],
            [],
        ],
        "<table id=basic-table><tbody><tr><td>1<td>2<tr><td>3<tbody><tr><td>later</table>": [
            ["1", "2"],
            ["3"],
        ],
        f"<p id=basic-table><tbody><tr><td><table>{decoy}</table><td>2</tbody>": [
            ["decoy", "2"]
        ],
    }
    assert collect_in_order(
        validate_pages(make_text_df(spark, cases, "html")), "rows"
    ) == list(cases.values())


def test_html_options_are_grouped_by_select_element(spark):
    page = "<option>stray<select><option>Región...<option selected> A </select>x<select></select><![odd]>"
    assert collect_in_order(
        validate_pages(make_text_df(spark, [page], "html")), "options"
    ) == [[["Región...", "A"], []]]


def test_download_directories_are_read_as_landing_tables(spark, tmp_path):
    list_path = tmp_path / "data" / "e" / "filters" / "regiones" / "all.json"
    list_path.parent.mkdir(parents=True)
    list_path.write_text('[{"c":1,"d":"Ñuble"}]', "utf-8")
    (tmp_path / "07.xml").write_text("<r/>")

    mirror_df = read_site_mirror(spark, str(tmp_path), "pv", "a.example")
    committees_df = read_committee_folder(spark, str(tmp_path), "votes")
    assert mirror_df.columns == arrow_schema("list_docs").names
    assert to_sorted_rows(
        list_nodes(list_fetches(mirror_df)), "ronda", "election", "code", "name"
    ) == [("pv", "e", "1", "Ñuble")]
    assert committees_df.columns == arrow_schema("committee_docs").names
    assert to_sorted_rows(committees_df, "kind", "comision_id", "body") == [
        ("votes", "07", "<r/>")
    ]
