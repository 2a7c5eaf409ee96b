"""Read and parse the manifest, the publisher's JSON array of releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetledger import files
from streetledger.functions.values import parse_value
from streetledger.sources.parquet import create_empty_df

MANIFEST_NAME = "manifest.json"
ENTRY_DDL = "VersionId bigint, Date string, GarXMLDeltaURL string, GarXMLFullURL string"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the releases from a manifest file. A missing file yields an empty DataFrame."""
    if not files.exists(spark, path):
        return parse_manifest(create_empty_df(spark, "value string"))
    return parse_manifest(spark.read.text(path, wholetext=True))


def parse_manifest(raw_df: DataFrame) -> DataFrame:
    """Parse the JSON in `value` into one row per release: `version_id`, `export_date`, both URLs.

    Entries are parsed individually, so a malformed one doesn't affect the others. They are
    deduplicated by version, keeping the first. Dates are `dd.MM.yyyy` or ISO. Text that is not a
    JSON array yields no rows.
    """
    text = F.regexp_replace("value", r"\A\uFEFF", "")
    # The parser stops after the first value, so wrap the text in an array to detect trailing data.
    is_valid_json = F.json_array_length(F.format_string("[%s, 0]", text)) == 2
    entries = F.when(is_valid_json, F.from_json(text, "array<string>", STRICT_JSON))
    iso_date = F.regexp_replace(
        "entry.Date", r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"
    )
    return (
        raw_df.select(F.posexplode(entries).alias("position", "json"))
        .select("position", F.from_json("json", ENTRY_DDL).alias("entry"))
        .groupBy(F.col("entry.VersionId").alias("version_id"))
        .agg(F.min_by("entry", "position").alias("entry"))
        .filter(F.col("version_id").isNotNull())
        .select(
            "version_id",
            parse_value(iso_date, "date").alias("export_date"),
            F.col("entry.GarXMLDeltaURL").alias("delta_url"),
            F.col("entry.GarXMLFullURL").alias("full_url"),
        )
    )
