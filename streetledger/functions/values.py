"""Strict parsing of source strings into typed values.

Spark's casts trim whitespace and accept values such as `2025-3` or `yes`. To avoid loading corrupt
data, a value must match the source format exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:1|0|true|false)",
    "uuid": r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
}


def parse_value(text: Column, data_type: str) -> Column:
    """Parse `text` as the given logical type, returning null if it is malformed."""
    if data_type == "text":
        return text
    value = F.lower(text) if data_type == "uuid" else text.try_cast(data_type)
    return F.when(text.rlike(rf"\A{VALUE_PATTERNS[data_type]}\z"), value)


def column_name(attribute: Column) -> Column:
    """Map an XML attribute to its column name. `DESC`, a SQL keyword, becomes `description`."""
    name = F.lower(attribute)
    return F.when(name == "desc", "description").otherwise(name)
