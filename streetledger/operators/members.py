"""Selection of archive members and routing to their target table and region.

Archives are named `<release>_full.zip` or `<release>_delta.zip`, and members like
`07/AS_HOUSES_20250314_0a1b.XML`. Members at the archive root are dictionary tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.functions.text import null_if_empty
from streetledger.model import DICTIONARY_REGION, STANDARD_LAYOUT, Layout

ARCHIVE_PATTERN = r"\A([0-9]+)_(full|delta)\.zip\z"
TABLE_PATTERN = r"(?s)AS_(.*?)_[0-9]"

# Members whose name contains one of these substrings are skipped unless a job overrides the list.
DEFAULT_SKIP = ("NORMATIVE_DOCS", "MUN_HIERARCHY", "CHANGE_HISTORY")


def build_archive_name(version_id: Column, kind: Column) -> Column:
    """Build the file name of a release's `full` or `delta` archive."""
    return F.concat(version_id, F.lit("_"), kind, F.lit(".zip"))


def route_members(members: DataFrame) -> DataFrame:
    """Filter to XML members and parse their `version_id`, `kind`, `region` and `table_name`."""
    member = F.col("member")
    folder_region = F.regexp_extract(member, r"\A([0-9]+)/", 1).try_cast("bigint")
    routing_columns = {
        "version_id": F.regexp_extract("file_name", ARCHIVE_PATTERN, 1).try_cast(
            "bigint"
        ),
        "kind": F.regexp_extract("file_name", ARCHIVE_PATTERN, 2),
        "region": F.when(member.contains("/"), folder_region).otherwise(
            DICTIONARY_REGION
        ),
        "table_name": null_if_empty(
            F.lower(F.regexp_extract(member, TABLE_PATTERN, 1))
        ),
    }
    routed = members.filter(member.endswith(".XML")).withColumns(routing_columns)
    return routed.dropna(subset=["version_id", "region"])


def select_members(
    members: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    skip: Sequence[str] = DEFAULT_SKIP,
) -> DataFrame:
    """Return the routed members to read. `is_kept` flags those with a target table in `layout`."""
    selected = route_members(members).filter(F.col("table_name").isNotNull())
    for substring in skip:
        selected = selected.filter(~F.col("member").contains(substring))
    regional_tables = [name for name, table in layout.items() if table.is_regional]
    dictionary_tables = [name for name in layout if name not in regional_tables]
    is_kept = F.when(
        F.col("region") == DICTIONARY_REGION,
        F.col("table_name").isin(dictionary_tables),
    )
    return selected.withColumn(
        "is_kept", is_kept.otherwise(F.col("table_name").isin(regional_tables))
    )
