"""The names that the results site uses: levels, elections, column labels and summary rows."""

# Levels of the electoral hierarchy, from top to bottom. A circ_electoral is a unit of work, locales are
# polling places and mesas are polling tables.
LEVELS = (
    "regiones",
    "circ_senatorial",
    "distritos",
    "comunas",
    "circ_electoral",
    "locales",
    "mesas",
)
REGION = "regiones"
COMUNA = "comunas"
UNIT = "circ_electoral"
PLACE = "locales"
TABLE = "mesas"

# The URL path segment that identifies a parent at each level.
PARENT_URL_SEGMENTS = {
    "regiones": "byregion",
    "circ_senatorial": "bycirc_senatorial",
    "distritos": "bydistrito",
    "comunas": "bycomuna",
    "circ_electoral": "bycirc_electoral",
    "locales": "bylocales",
}

# Level and code under which national totals are published.
COUNTRY, COUNTRY_CODE = "pais", "8056"

# Election identifiers as they appear in URLs.
PRESIDENT = "elecciones_presidente"
TURNOUT = "participacion"
COUNCIL = "concejal"

# A ronda is one polling day: the first ballot, the runoff, or the one hosted on the legacy site.
FIRST_BALLOT, RUNOFF, OLD_SITE = "pv", "sv", "old"

# Columns of a saved list of units: code and name of each level from regiones to circ_electoral.
UNIT_LIST_COLUMNS = (
    "cod_reg",
    "reg",
    "cod_cs",
    "cs",
    "cod_dis",
    "dis",
    "cod_com",
    "com",
    "cod_circ",
    "circ",
)

# Maps each field to its column label in documents and unit files.
FIELD_LABELS = {
    "opcion": "Nombre de los Candidatos",
    "partido": "Partido",
    "votos": "Votos",
    "porcentaje": "Porcentaje",
    "electo": "Electo",
    "mesa": "Mesa",
    "total_electores": "Total Electores",
    "total_votantes": "Total Votantes",
    "participacion": "Participación",
}
COUNT_FIELDS = ("votos", "total_electores", "total_votantes")

# Labels of a tally's non-candidate rows, and of a polling place's turnout total row.
VALID = "Válidamente Emitidos"
SPOILT = "Votos Nulos"
BLANK = "Votos en Blanco"
TOTAL = "Total Votación"
TURNOUT_TOTAL = "TOTAL"


def lowest_level(election: str) -> str:
    """Return an election's lowest published level: polling places for turnout, otherwise polling tables."""
    return PLACE if election == TURNOUT else TABLE


def levels_between(top: str, leaf: str) -> tuple[str, ...]:
    """Return the levels from `top` down to `leaf`, inclusive."""
    for level in (top, leaf):
        if level not in LEVELS:
            raise ValueError(
                f"Unknown level {level!r}; choose one of {', '.join(LEVELS)}"
            )
    if LEVELS.index(leaf) < LEVELS.index(top):
        raise ValueError(f"Level {leaf!r} does not lie at or below {top!r}")
    return LEVELS[LEVELS.index(top) : LEVELS.index(leaf) + 1]


def path_columns(leaf: str, top: str = REGION) -> list[str]:
    """Return the code (`_c`) and name (`_d`) columns of a hierarchy path from `top` down to `leaf`."""
    return [
        f"{level}_{suffix}" for level in levels_between(top, leaf) for suffix in "cd"
    ]
