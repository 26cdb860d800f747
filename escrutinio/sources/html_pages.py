"""Extract the result table and drop-down options from captured HTML pages."""

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.columns import with_columns_evaluated_once

# The id of the element that contains a page's result table.
RESULT_TABLE_ID = "basic-table"

TextFragments = list[str]


class _ResultPageParser(HTMLParser):
    """Collects the text of the result table's cells and of every `select` element's options."""

    def __init__(self) -> None:
        super().__init__()
        self.rows: list[list[TextFragments]] | None = None
        self.selects: list[list[TextFragments]] = []
        self._holder: list[str] = []
        self._table_depth = 0
        self._in_select = False
        self._cell: TextFragments | None = None
        self._option: TextFragments | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in self._holder[:1] or (
            not self._holder and ("id", RESULT_TABLE_ID) in attrs
        ):
            self._holder.append(tag)
        if tag == "select":
            self._in_select = True
            self.selects.append([])
        elif tag == "option" and self._in_select:
            self._option = []
            self.selects[-1].append(self._option)
        elif tag == "tbody" and self._holder and self.rows is None:
            self.rows, self._table_depth = [], 1
        elif tag == "table" and self._table_depth:
            self._table_depth += 1
        elif self._table_depth == 1:
            self._start_in_result_table(tag)

    def _start_in_result_table(self, tag: str) -> None:
        """Handle a start tag. End tags are optional in tables, so it also closes the previous element."""
        if tag in ("tbody", "thead", "tfoot"):
            self._table_depth, self._cell = 0, None
        elif tag == "tr":
            self.rows.append([])
            self._cell = None
        elif tag == "td" and self.rows:
            self._cell = []
            self.rows[-1].append(self._cell)
        elif tag == "th":
            self._cell = None

    def handle_endtag(self, tag: str) -> None:
        if tag in self._holder[:1]:
            self._holder.pop()
        if tag in ("option", "select"):
            self._option, self._in_select = None, self._in_select and tag == "option"
        elif self._table_depth > 1:
            self._table_depth -= tag == "table"
        elif tag in ("tbody", "table") or not self._holder:
            self._table_depth, self._cell = 0, None
        elif tag in ("td", "tr"):
            self._cell = None

    def handle_data(self, data: str) -> None:
        for fragments in (self._cell, self._option):
            if fragments is not None and self.cdata_elem not in ("script", "style"):
                fragments.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(start, report)


def _join_text_fragments(
    groups: list[list[TextFragments]] | None,
) -> list[list[str]] | None:
    return groups and [
        ["".join(fragments).strip() for fragments in group] for group in groups
    ]


def _parse_page_batch(pages: pa.Array) -> pa.Array:
    parsed_pages = []
    for html in pages:
        parser = _ResultPageParser()
        parser.feed(html.as_py() or "")
        parser.close()
        parsed_pages.append(
            (_join_text_fragments(parser.rows), _join_text_fragments(parser.selects))
        )
    field_type = pa.list_(pa.list_(pa.string()))
    return pa.array(
        parsed_pages, pa.struct([("rows", field_type), ("options", field_type)])
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once, add `rows`, `options`, `readable` and `reason`, and rename `html` to `body`.

    `rows` holds the cell texts of the first table body in the result element, and a page without
    one is marked unreadable. `options` holds the option texts of each drop-down, in document order.
    """
    parse_udf = F.arrow_udf(
        _parse_page_batch, "rows array<array<string>>, options array<array<string>>"
    )
    is_readable = F.col("rows").isNotNull()
    return (
        with_columns_evaluated_once(pages, contents=parse_udf("html"))
        .select(*pages.columns, "contents.*")
        .withColumnRenamed("html", "body")
        .withColumns(
            {"readable": is_readable, "reason": F.when(~is_readable, "no_result_table")}
        )
    )
