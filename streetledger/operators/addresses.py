"""Build addresses by concatenating the labels of an object's ancestor chain from the top down.

An inactive or missing ancestor truncates the address. An object has no address if it is not a node,
if its chain runs into a cycle, or if no chain member included in the format has a label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.functions import levels
from streetledger.model import Registry
from streetledger.operators import walks
from streetledger.operators.labels import LABEL_COLUMNS, object_labels
from streetledger.operators.objects import (
    filter_active_records,
    get_detailed_nodes,
    join_object_details,
    materialize_nodes,
    get_non_node_objects,
)
from streetledger.plans.relational import diff_rows, lookup_join
from streetledger.plans.scratch import materialize

SEPARATOR = ", "
ADDRESS_FOLD = walks.make_concat_fold(SEPARATOR)
PART_DDL = "struct<levelid: bigint, short_label: string, full_label: string, bare_label: string>"
PARTS_DDL = f"struct<own: {PART_DDL}, chain: array<{PART_DDL}>>"

# The columns of the address dimension: an id column and a text column for each group of levels.
DIMENSION_COLUMNS = {
    ("subject_id", "subject_name"): (levels.SUBJECT,),
    ("district_id", "district_name"): levels.DISTRICT_LEVELS,
    ("locality_id", "locality_name"): levels.LOCALITY_LEVELS,
    ("street_id", "street_name"): levels.STREET_LEVELS,
    ("house_id", "housenum"): (levels.HOUSE,),
}


def get_labelled_nodes(registry: Registry, abbr: bool | None = True) -> DataFrame:
    """Return every node with its detail columns and its `label`."""
    labelled = object_labels(get_detailed_nodes(registry), registry.type_words, [abbr])
    return labelled.withColumnRenamed(LABEL_COLUMNS[abbr], "label")


def node_addresses(
    registry: Registry,
    address_format: int = levels.FULL_FORMAT,
    abbr: bool | None = True,
) -> DataFrame:
    """Return every node with its parent, level, region and `address`.

    `address_format` is a key of `levels.LEVELS_BY_FORMAT`. `abbr` is True for abbreviated type
    names, False for full ones and None to omit them.
    """
    is_in_format = levels.is_level_in_format(F.col("levelid"), address_format)
    visible_label = F.when(is_in_format, F.col("label")).alias("address")
    nodes = materialize_nodes(
        get_labelled_nodes(registry, abbr), "region", visible_label
    )
    if address_format != levels.OWN_FORMAT:
        nodes = walks.fold_chains(nodes, {"address": ADDRESS_FOLD})
    return nodes.select("objectid", "levelid", "parentobjid", "region", "address")


def format_addresses(
    registry: Registry,
    address_format: int = levels.FULL_FORMAT,
    abbr: bool | None = True,
) -> DataFrame:
    """Return every registered object, active or not, with its `region` and `address`."""
    addresses = node_addresses(registry, address_format, abbr)
    addresses = addresses.select("objectid", "region", "address")
    return addresses.unionByName(
        get_non_node_objects(registry), allowMissingColumns=True
    )


def with_addresses(objects: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add the `address` of each row's `objectid`."""
    return lookup_join(objects, addresses.select("objectid", "address"), "objectid")


def resolve_addresses(objects: DataFrame, registry: Registry) -> DataFrame:
    """Add each row's `address`, computing labels only for these objects and their ancestors."""
    objects = materialize(objects)
    seeds = objects.selectExpr("0 AS seed", "objectid")
    required_ids = materialize(
        walks.walk_up(seeds, filter_active_records(registry.edges)).select("objectid")
    )
    return with_addresses(objects, node_addresses(registry.only(required_ids)))


def build_chain_addresses(
    nodes: DataFrame, registry: Registry, *columns: str
) -> DataFrame:
    """Return `columns` and the full `address` of materialized nodes that include all ancestors.

    A Bloom filter prunes the details of other objects before the shuffle, and none of those objects
    is labelled.
    """
    details = join_object_details(nodes, registry.sieved(nodes))
    labelled = object_labels(details, registry.type_words, [True])
    materialized = materialize_nodes(
        labelled, *columns, F.col("short_label").alias("address")
    )
    return walks.fold_chains(materialized, {"address": ADDRESS_FOLD})


def build_address_formats(registry: Registry, abbr: bool | None = True) -> DataFrame:
    """Build every node's address in each of the nine formats in a single hierarchy traversal."""
    columns = {
        code: f"format_{code}"
        for code in levels.LEVELS_BY_FORMAT
        if code != levels.OWN_FORMAT
    }
    visible_labels = {
        name: F.when(levels.is_level_in_format(F.col("levelid"), code), F.col("label"))
        for code, name in columns.items()
    }
    nodes = materialize_nodes(get_labelled_nodes(registry, abbr), "label").withColumns(
        visible_labels
    )
    folded = walks.fold_chains(nodes, dict.fromkeys(visible_labels, ADDRESS_FOLD))
    columns[levels.OWN_FORMAT] = "label"
    pairs = [
        field for code, name in columns.items() for field in (F.lit(code), F.col(name))
    ]
    stacked = F.stack(F.lit(len(columns)), *pairs).alias("address_format", "address")
    return folded.select("objectid", stacked)


def build_address_parts(registry: Registry) -> DataFrame:
    """Return every node with the `parts` from which `render_sql` builds an address in any format.

    `parts.own` holds the node's level and three labels, and `parts.chain` the same for each member
    of its ancestor chain from the top down.
    """
    chains = walks.fold_chains(_build_part_nodes(registry), {"chain": walks.listed})
    parts = F.struct("own", F.reverse("chain").alias("chain"))
    return chains.select("objectid", parts.alias("parts"))


def build_normalized_address_parts(registry: Registry) -> tuple[DataFrame, DataFrame]:
    """Return `build_address_parts` normalized into two tables, so siblings share a parent's chain.

    One has every node with its `parentobjid` and `own` part, the other every parent's `chain`.
    """
    nodes = _build_part_nodes(registry)
    chains = walks.fold_chains(nodes.filter("is_parent"), {"chain": walks.listed})
    chains = chains.select("objectid", F.reverse("chain").alias("chain"))
    return nodes.select("objectid", "parentobjid", "own"), chains


def _build_part_nodes(registry: Registry) -> DataFrame:
    part = F.struct("levelid", *LABEL_COLUMNS.values())
    nodes = object_labels(get_detailed_nodes(registry), registry.type_words)
    materialized = materialize_nodes(nodes, *LABEL_COLUMNS.values())
    return materialized.withColumns({"own": part, "chain": F.array(part)})


def render_sql(parts: str, address_format: str, abbr: str) -> str:
    """Return a SQL expression for an address whose format and abbreviation vary per row.

    The arguments are SQL expressions too, so that queries and SQL functions can share the result.
    """
    hidden_levels = ", ".join(
        f"{code}, array({', '.join(map(str, levels.get_hidden_levels(code)))})"
        for code in levels.LEVELS_BY_FORMAT
    )
    members = (
        f"IF({address_format} = {levels.OWN_FORMAT}, array({parts}.own), {parts}.chain)"
    )
    label = f"""
        CASE WHEN array_contains(try_element_at(map({hidden_levels}), {address_format}), part.levelid)
                THEN NULL
            WHEN {abbr} THEN part.short_label
            WHEN NOT {abbr} THEN part.full_label
            ELSE part.bare_label
        END"""
    return (
        f"nullif(array_join(transform({members}, part -> {label}), '{SEPARATOR}'), '')"
    )


def resolve_address_lookups(lookups: DataFrame, registry: Registry) -> DataFrame:
    """Resolve lookups (`objectid`, `address_format`, `abbr`) to an `address` and a `status`.

    An invalid lookup is flagged in its status instead of failing the batch.
    """
    is_valid = F.coalesce(
        F.col("address_format").isin(*levels.LEVELS_BY_FORMAT), F.lit(False)
    )
    address = F.when(is_valid, F.expr(render_sql("parts", "address_format", "abbr")))
    status = (
        F.when(~is_valid, "bad_format")
        .when(F.col("parts").isNull(), "not_found")
        .when(F.col("address").isNull(), "empty")
        .otherwise("ok")
    )
    resolved = lookup_join(lookups, build_address_parts(registry), "objectid")
    resolved = resolved.withColumn("address", address)
    return resolved.select(*lookups.columns, "address", status.alias("status"))


def address_dimension(registry: Registry) -> DataFrame:
    """Return one row per node with the nearest region, district, locality, street and building."""
    level_structs = {
        id_column: F.when(
            F.col("levelid").isin(*level_ids), F.struct("objectid", "title")
        )
        for (id_column, _), level_ids in DIMENSION_COLUMNS.items()
    }
    nodes = materialize_nodes(get_detailed_nodes(registry), "title").withColumns(
        level_structs
    )
    folded = walks.fold_chains(nodes, dict.fromkeys(level_structs, walks.nearest))
    exprs = []
    for id_column, text_column in DIMENSION_COLUMNS:
        exprs += [
            f"{id_column}.objectid AS {id_column}",
            f"{id_column}.title AS {text_column}",
        ]
    return folded.filter(~F.col("is_endless")).selectExpr("objectid", "levelid", *exprs)


def diff_addresses(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the objects that gained, lost or changed their address between two address tables."""
    old, new = (df.select("objectid", "address").dropna() for df in (old, new))
    change = F.when(F.col("old").isNull(), "gained").when(F.col("new").isNull(), "lost")
    return diff_rows(old, new, "objectid").select(
        "objectid",
        F.col("old.address").alias("old_address"),
        F.col("new.address").alias("new_address"),
        change.otherwise("changed").alias("change"),
    )
