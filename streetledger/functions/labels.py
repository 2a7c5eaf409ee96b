"""Address label formatting for each object type. Null components are omitted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from streetledger.functions import levels


def place_label(level: Column, type_word: Column, name: Column) -> Column:
    """Format a place label: name first for regions and districts, type first for lower levels.

    For example, `Северный р-н` and `ул. Садовая`.
    """
    name_first = F.when(
        level.isin(*levels.TERRITORY_LEVELS), F.concat_ws(" ", name, type_word)
    )
    return name_first.otherwise(F.concat_ws(" ", type_word, name))


def house_label(*pairs: tuple[Column, Column]) -> Column:
    """Format a building label from (type word, number) pairs, e.g. `д. 12 корп. 3`."""
    return F.concat_ws(" ", *[component for pair in pairs for component in pair])


def unit_label(type_word: Column, number: Column) -> Column:
    """Format an apartment or room label, e.g. `кв. 45`.

    Plots and parking spaces have no type word, so their label is just the number.
    """
    return F.concat_ws(" ", type_word, number)


def unknown_level_label(level: Column, objectid: Column) -> Column:
    """Return a visible placeholder label for an object whose level has no detail table."""
    level_text = F.coalesce(level.cast("string"), F.lit("null"))
    return F.concat(
        F.lit("unknown levelid: "), level_text, F.lit(" for objectid: "), objectid
    )
