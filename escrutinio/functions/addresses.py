"""Build the addresses of the site's documents, and parse election, level and code from them.

An address is a URL without its scheme and host, so it is the same across all mirrors of a document.
"""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from escrutinio.functions.columns import ColumnOrName, as_column
from escrutinio.functions.text import empty_as_null, null_as_empty
from escrutinio.vocabulary import (
    COMUNA,
    LEVELS,
    PARENT_URL_SEGMENTS,
    PLACE,
    REGION,
    TABLE,
    TURNOUT,
    UNIT,
)

_CHILD_LIST_PATHS = {
    parent: f"{child}/{PARENT_URL_SEGMENTS[parent]}"
    for parent, child in pairwise(LEVELS)
}

# Each pattern captures election and level; the first two also capture a code.
_LIST_PATTERN = (
    r"\A/data/([^/]+)/filters/(?=([^/]+))"
    rf"(?:(?:{REGION}|{COMUNA})/all|(?:{'|'.join(_CHILD_LIST_PATHS.values())})/([^/]+))\.json\z"
)
_RESULT_PATTERN = (
    rf"\A/data/([^/]+)/computo(?:(?={TABLE}/)|/(?!{TABLE}/))([^/]+)/([^/]+)\.json\z"
)
_ANY_LIST_PATTERN = r"(?s)\A/data/([^/]+)/filters/([^/]+)/.*\.json\z"
_ANY_RESULT_PATTERN = rf"\A/data/([^/]+)/computo(?:(?={TABLE}/)|/)([^/]+)/[^/]+\.json\z"
# Captures election and level, plus the parent's URL segment and code unless the list covers the whole level.
_LEVEL_LIST_PATTERN = (
    rf"\A/data/([^/]+)/filters/({'|'.join(LEVELS)})/"
    rf"(?:[^/]+|({'|'.join(PARENT_URL_SEGMENTS.values())})/([^/]+))\.json\z"
)


def address_of(url: ColumnOrName = "url") -> Column:
    """Return the URL from its third slash onward, or an empty string if it has no third slash."""
    return F.substr(url, F.length(F.substring_index(url, "/", 3)) + 1)


def build_url(host: str, address: ColumnOrName = "address") -> Column:
    """Build the HTTPS URL for an address on `host`."""
    return F.concat(F.lit(f"https://{host}"), address)


def root_list_address(election: ColumnOrName, level: ColumnOrName) -> Column:
    """Build the address of the top-level node list: regions, or comunas on the older site."""
    return F.concat(
        F.lit("/data/"), election, F.lit("/filters/"), level, F.lit("/all.json")
    )


def child_list_address(
    election: ColumnOrName, level: ColumnOrName, code: ColumnOrName
) -> Column:
    """Build the address of a node's child list; null for polling tables, which have no children."""
    paths_by_level = F.create_map(
        *(F.lit(text) for pair in _CHILD_LIST_PATHS.items() for text in pair)
    )
    list_path = F.try_element_at(paths_by_level, as_column(level))
    return F.concat(
        F.lit("/data/"),
        election,
        F.lit("/filters/"),
        list_path,
        F.lit("/"),
        code,
        F.lit(".json"),
    )


def result_address(
    election: ColumnOrName, level: ColumnOrName, code: ColumnOrName
) -> Column:
    """Build the address of a node's result document."""
    action = F.when(as_column(level) == TABLE, "/computo").otherwise("/computo/")
    return F.concat(
        F.lit("/data/"), election, action, level, F.lit("/"), code, F.lit(".json")
    )


def _extract_groups(
    address: ColumnOrName, pattern: str, *names: str
) -> dict[str, Column]:
    return {
        name: empty_as_null(F.regexp_extract(address, pattern, n))
        for n, name in enumerate(names, 1)
    }


def list_address_parts(address: ColumnOrName = "address") -> dict[str, Column]:
    """Extract `election`, `level` and `parent_code` from a root or child list address; all null for other addresses."""
    return _extract_groups(address, _LIST_PATTERN, "election", "level", "parent_code")


def list_scope(address: ColumnOrName = "address") -> dict[str, Column]:
    """Extract the scope declared by a list address: `election`, `level`, `parent_level` and `parent_code`.

    `form` is `whole` if there is no parent, `child` if the parent is one level up, and `skip` if it is
    higher. It is null for any other address.
    """
    parts = _extract_groups(
        address, _LEVEL_LIST_PATTERN, "election", "level", "parent_word", "parent_code"
    )
    levels = F.lit(list(LEVELS))
    parent_segment = parts.pop("parent_word")
    parent_depth = F.array_position(
        F.lit([PARENT_URL_SEGMENTS[level] for level in LEVELS[:-1]]), parent_segment
    ).cast("int")
    distance = F.array_position(levels, parts["level"]) - parent_depth
    is_whole_level = parts["level"].isNotNull() & parent_segment.isNull()
    form = (
        F.when(is_whole_level, "whole")
        .when(distance == 1, "child")
        .when(distance > 1, "skip")
    )
    return parts | {"parent_level": F.get(levels, parent_depth - 1), "form": form}


def result_address_parts(address: ColumnOrName = "address") -> dict[str, Column]:
    """Extract `election`, `level` and `code` from a result address; all null for other addresses."""
    return _extract_groups(address, _RESULT_PATTERN, "election", "level", "code")


def classify_address(address: ColumnOrName = "address") -> dict[str, Column]:
    """Extract `election`, `action` and `level` from any list-like or result-like address; empty strings otherwise."""
    address = as_column(address)
    is_list = address.rlike(_ANY_LIST_PATTERN)

    def extract_group(n: int) -> Column:
        list_group, result_group = (
            F.regexp_extract(address, pattern, n)
            for pattern in (_ANY_LIST_PATTERN, _ANY_RESULT_PATTERN)
        )
        return F.when(is_list, list_group).otherwise(result_group)

    action = (
        F.when(is_list, "filtro")
        .when(address.rlike(_ANY_RESULT_PATTERN), "computo")
        .otherwise("")
    )
    return {"election": extract_group(1), "action": action, "level": extract_group(2)}


def leaf_level(election: ColumnOrName = "election") -> Column:
    """Return the lowest level of each row's election. Column equivalent of `vocabulary.lowest_level`."""
    return F.when(as_column(election) == TURNOUT, PLACE).otherwise(TABLE)


def unit_file_name() -> Column:
    """Build a unit's CSV file name from the region, comuna and unit columns of its path."""
    parts = [
        null_as_empty(f"{level}_{suffix}")
        for level in (REGION, COMUNA, UNIT)
        for suffix in "cd"
    ]
    return F.concat(F.concat_ws("-", *parts), F.lit(".csv"))
