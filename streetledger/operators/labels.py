"""Type name lookups against the dictionary tables, and per-object labels."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.functions import labels, levels
from streetledger.functions.text import abbreviate, null_if_empty
from streetledger.plans.relational import get_latest_by_key, skew_join
from streetledger.plans.scratch import materialize_small

# Maps each value of the address functions' `abbr` argument to its label column.
LABEL_COLUMNS = {True: "short_label", False: "full_label", None: "bare_label"}

# Maps each level with a numeric type code to its detail column and the dictionary it references.
TYPE_CODES = {
    levels.HOUSE: ("housetype", "house_types"),
    levels.APARTMENT: ("aparttype", "apartment_types"),
    levels.ROOM: ("roomtype", "room_types"),
}
ADDITIONAL_TYPES = ("addtype1", "addtype2")


def _build_place_key(level_column: str, short_name_column: str) -> Column:
    return F.concat(
        F.lit("addr_obj_types:"), level_column, F.lit(":"), short_name_column
    )


def _build_code_key(dictionary_name: Column, code_column: str) -> Column:
    return F.concat(dictionary_name, F.lit(":"), code_column)


def _build_type_keys() -> dict[str, Column]:
    """Build the lookup keys for a detail record's main type and its two additional types."""
    level = F.col("levelid")
    dictionary_name = F.coalesce(
        *[F.when(level == level_id, name) for level_id, (_, name) in TYPE_CODES.items()]
    )
    main_key = F.coalesce(
        _build_place_key("levelid", "typename"),
        _build_code_key(dictionary_name, "type_id"),
    )
    additional_keys = {
        name: _build_code_key(F.lit("house_types"), name) for name in ADDITIONAL_TYPES
    }
    return {"type": main_key, **additional_keys}


def _build_type_lookup(type_words: DataFrame) -> DataFrame:
    """Combine all dictionaries into one lookup table.

    Inactive entries are kept because records still reference them.
    """
    key = F.when(
        F.col("source_table") == "addr_obj_types",
        _build_place_key("level", "shortname"),
    )
    type_names = F.struct(
        F.lower(abbreviate(F.col("shortname"))).alias("short_word"),
        F.lower("name").alias("full_word"),
    )
    entries = type_words.select(
        key.otherwise(_build_code_key(F.col("source_table"), "id")).alias("type_key"),
        type_names.alias("words"),
        "id",
    )
    return materialize_small(get_latest_by_key(entries, ["type_key"], ["words"]))


def _join_type_words(
    details: DataFrame, type_words: DataFrame, *type_fields: str
) -> DataFrame:
    type_lookup = _build_type_lookup(type_words)
    join_keys = _build_type_keys()
    for name in type_fields:
        details = details.withColumn("type_key", join_keys[name]).join(
            type_lookup, "type_key", "left"
        )
        details = details.withColumnRenamed("words", f"{name}_words").drop("type_key")
    return details


def get_type_labels(details: DataFrame, type_words: DataFrame) -> DataFrame:
    """Return the short and full type names of nodes that have a detail record and a typed level."""
    has_type = (
        F.col("levelid").isin(*levels.PLACE_LEVELS, *TYPE_CODES)
        & F.col("detail_id").isNotNull()
    )
    enriched = _join_type_words(details.filter(has_type), type_words, "type")
    return enriched.select("objectid", "levelid", "type_words.*")


def object_labels(
    details: DataFrame,
    type_words: DataFrame,
    modes: Iterable[bool | None] = tuple(LABEL_COLUMNS),
) -> DataFrame:
    """Add the `LABEL_COLUMNS` for the given `abbr` modes: short, full or no type names."""
    type_fields = ("type", *ADDITIONAL_TYPES)
    level = F.col("levelid")
    label_parts = {
        f"_{name}": null_if_empty(F.col(name))
        for name in ("title", "addnum1", "addnum2")
    }
    label_parts["_unknown"] = labels.unknown_level_label(level, F.col("objectid"))
    title, addnum1, addnum2, fallback_label = map(F.col, label_parts)

    def build_label(abbr: bool | None) -> Column:
        name_field = "short_word" if abbr else "full_word"
        main_type, addtype1, addtype2 = (
            F.lit(None) if abbr is None else F.col(f"{name}_words.{name_field}")
            for name in type_fields
        )
        house_parts = (main_type, title), (addtype1, addnum1), (addtype2, addnum2)
        return null_if_empty(
            F.when(level == levels.HOUSE, labels.house_label(*house_parts))
            .when(
                level.isin(*levels.PREMISES_LEVELS), labels.unit_label(main_type, title)
            )
            .when(levels.is_place(level), labels.place_label(level, main_type, title))
            .otherwise(fallback_label)
        )

    label_columns = [build_label(abbr).alias(LABEL_COLUMNS[abbr]) for abbr in modes]
    normalized_types = type_words.withColumn("name", null_if_empty(F.col("name")))
    enriched = _join_type_words(details, normalized_types, *type_fields)
    return enriched.withColumns(label_parts).select(*details.columns, *label_columns)


def find_objects_using_types(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the `objectid` of each detail record that may reference the dictionary `entries`."""
    is_place_type = F.col("source_table").startswith("addr_obj")
    entry_key = F.when(is_place_type, F.col("shortname"))
    entry_key = entry_key.otherwise(_build_code_key(F.col("source_table"), "id"))
    dictionary_name = F.regexp_replace("source_table", "s$", "_types")
    code_keys = [
        _build_code_key(dictionary_name, name)
        for name in ("type_id", *ADDITIONAL_TYPES)
    ]
    type_refs = records.select(
        "objectid", F.explode(F.array("typename", *code_keys)).alias("type_key")
    )
    entry_keys = entries.select(entry_key.alias("type_key")).distinct()
    return skew_join(type_refs, entry_keys, "type_key", "left_semi").select("objectid")


def find_unmatched_types(details: DataFrame, type_words: DataFrame) -> DataFrame:
    """Find referenced type codes with no dictionary entry, which addresses silently omit."""
    main_column = F.coalesce(
        *[
            F.when(F.col("levelid") == level_id, name)
            for level_id, (name, _) in TYPE_CODES.items()
        ],
        F.lit("typename"),
    )
    keys = _build_type_keys()
    type_refs = [
        (
            main_column,
            F.coalesce("typename", F.col("type_id").cast("string")),
            keys["type"],
        )
    ]
    type_refs += [
        (F.lit(name), F.col(name).cast("string"), keys[name])
        for name in ADDITIONAL_TYPES
    ]
    unpivoted = F.stack(
        F.lit(len(type_refs)), *[field for type_ref in type_refs for field in type_ref]
    )
    usage_counts = (
        details.select(
            "objectid",
            "levelid",
            unpivoted.alias("column_name", "type_value", "type_key"),
        )
        .filter(F.col("type_value").isNotNull())
        .groupBy("levelid", "column_name", "type_value", "type_key")
        .agg(F.count("*").alias("n_objects"), F.min("objectid").alias("first_objectid"))
    )
    return usage_counts.join(
        _build_type_lookup(type_words), "type_key", "left_anti"
    ).drop("type_key")
