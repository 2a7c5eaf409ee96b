"""Column expressions for names, type words and search text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short type names that take no trailing dot: contractions, dotted forms and two full words.
NO_DOT_PATTERN = "[-.]|парк|край"
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Escapes for XML attribute values. The ampersand must come first to avoid double escaping.
XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def abbreviate(short_name: Column) -> Column:
    """Append a dot to a short type name if needed: `ул` becomes `ул.`, `р-н` is unchanged."""
    dotted = F.concat(short_name, F.lit("."))
    return F.when(short_name.rlike(NO_DOT_PATTERN), short_name).otherwise(dotted)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def tokenize(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens. Null input yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def xml_element(name: Column, attributes: Column) -> Column:
    """Serialize a self-closing XML element on one line, with attributes in map order."""

    def format_attribute(entry: Column) -> Column:
        value = entry["value"]
        for character, entity in XML_ESCAPES.items():
            value = F.replace(value, F.lit(character), F.lit(entity))
        return F.concat(F.lit(" "), entry["key"], F.lit('="'), value, F.lit('"'))

    attributes_text = F.array_join(
        F.transform(F.map_entries(attributes), format_attribute), ""
    )
    return F.concat(F.lit("<"), name, attributes_text, F.lit(" />"))
