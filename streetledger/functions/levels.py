"""Mappings from object levels to detail tables, address formats and search weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registry level codes.
SUBJECT = 1
CITY = 5
PLOT = 9
HOUSE = 10
APARTMENT = 11
ROOM = 12
CARPLACE = 17
DISTRICT_LEVELS = (2, 3)
TERRITORY_LEVELS = (SUBJECT, *DISTRICT_LEVELS)
LOCALITY_LEVELS = (4, CITY, 6)
STREET_LEVELS = (7, 8)
PLACE_LEVELS = (*TERRITORY_LEVELS, *LOCALITY_LEVELS, *STREET_LEVELS)
PREMISES_LEVELS = (PLOT, HOUSE, APARTMENT, ROOM, CARPLACE)
KNOWN_LEVELS = (*PLACE_LEVELS, *PREMISES_LEVELS)

# Levels stored in each source detail table.
DETAIL_TABLES = {
    "addr_obj": PLACE_LEVELS,
    "steads": (PLOT,),
    "houses": (HOUSE,),
    "apartments": (APARTMENT,),
    "rooms": (ROOM,),
    "carplaces": (CARPLACE,),
}

# Serving table for each detail table.
SERVING_TABLES = {
    "addr_obj": "gar_addresses",
    "steads": "gar_steads",
    "houses": "gar_houses",
    "apartments": "gar_apartments",
    "rooms": "gar_rooms",
    "carplaces": "gar_carplaces",
}

# Levels included in each address format. OWN_FORMAT shows the object without its ancestors.
FULL_FORMAT, OWN_FORMAT = 1, 9
LEVELS_BY_FORMAT = {
    FULL_FORMAT: KNOWN_LEVELS,
    2: (*LOCALITY_LEVELS, *STREET_LEVELS, *PREMISES_LEVELS),
    3: (*STREET_LEVELS, *PREMISES_LEVELS),
    4: (*TERRITORY_LEVELS, *LOCALITY_LEVELS),
    5: TERRITORY_LEVELS,
    6: LOCALITY_LEVELS,
    7: STREET_LEVELS,
    8: PREMISES_LEVELS,
    OWN_FORMAT: KNOWN_LEVELS,
}

# Levels for each search weight, highest first. All other levels default to D.
LEVELS_BY_SEARCH_WEIGHT = {
    "A": (*STREET_LEVELS, HOUSE),
    "B": (APARTMENT, ROOM),
    "C": (CITY, 6, PLOT, CARPLACE),
}


def _map_level_to_group(level: Column, groups: Mapping[str, Sequence[int]]) -> Column:
    return F.coalesce(
        *[F.when(level.isin(*levels), name) for name, levels in groups.items()]
    )


def is_place(level: Column) -> Column:
    """Return whether the level is between region and street, inclusive."""
    return level.between(min(PLACE_LEVELS), max(PLACE_LEVELS))


def is_known_level(level: Column) -> Column:
    """Return whether the level has a detail table. False for a null level."""
    return F.coalesce(level.isin(*KNOWN_LEVELS), F.lit(False))


def detail_table(level: Column) -> Column:
    """Return the name of the level's source detail table, or null if there is none."""
    return _map_level_to_group(level, DETAIL_TABLES)


def classify_level(level: Column) -> Column:
    """Return the name of the level's serving table, or null if there is none."""
    levels_by_table = {
        SERVING_TABLES[source]: levels for source, levels in DETAIL_TABLES.items()
    }
    return _map_level_to_group(level, levels_by_table)


def level_weight(level: Column) -> Column:
    """Return the level's search weight, from A (streets and buildings) down to D."""
    return F.coalesce(_map_level_to_group(level, LEVELS_BY_SEARCH_WEIGHT), F.lit("D"))


def get_hidden_levels(address_format: int) -> list[int]:
    """Return the levels a format omits. Unknown levels are never hidden, so they get noticed."""
    if address_format not in LEVELS_BY_FORMAT:
        raise ValueError(f"unknown address format: {address_format!r}; expected 1 to 9")
    return [
        level for level in KNOWN_LEVELS if level not in LEVELS_BY_FORMAT[address_format]
    ]


def is_level_in_format(level: Column, address_format: int) -> Column:
    """Return whether the address format includes this level."""
    return level.isNull() | ~level.isin(get_hidden_levels(address_format))
