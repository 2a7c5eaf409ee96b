"""Skew-resistant joins, rankings and comparisons."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetledger.plans.scratch import materialize

MAX_BROADCAST_KEYS = 500_000
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 20


def is_broadcastable(n_keys: int | None) -> bool:
    """Return whether the key count is known and within the broadcast limit."""
    return n_keys is not None and n_keys <= MAX_BROADCAST_KEYS


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames where `left` may be heavily skewed on the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no later step depends on the join's partitioning. An aggregation on the join key
    before or after the join prevents that. Joining on the key and its hash gives the join a
    distinct partitioning, so the split always applies. A small `right` is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.expr(f"hash(try_cast(`{keys[0]}` AS {dict(left.dtypes)[keys[0]]}))")
    left = left.withColumn("_route", key_hash)
    right = right.withColumn("_route", key_hash)
    return left.join(right, [*keys, "_route"], how).drop("_route")


def bloom_filter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter `df` to rows whose `keys` may be in `keys_df`, without shuffling `df`.

    This uses a broadcast Bloom filter, so follow it with the actual join to drop false positives.
    Each key sets four bits of one word; ten million keys give a false positive rate of about 5%.
    """
    return split_by_bloom_filter(df, keys_df, *keys)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `keys_df` and rows whose keys are definitely not."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"pmod({hash_sql}, {SIEVE_WORDS})").alias("_word")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in range(40, 64, 6)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    keys_df = keys_df.select(
        [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    bloom_df = keys_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bloom_df), "_word", "left")
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(may_match).select(df.columns), joined_df.filter(
        ~may_match
    ).select(df.columns)


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join `df` to a much larger `lookup_df` that has one row per `key`.

    A semi-join first limits `lookup_df` to the keys in `df`. Spark pushes it below the joins and
    expressions that produce `lookup_df`, so other rows are never computed. `df` is read twice.
    """
    return skew_join(
        df, lookup_df.join(df.select(key).distinct(), key, "left_semi"), key, "left"
    )


def get_latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Column | str = "id",
) -> DataFrame:
    """Return the `columns` of each key's latest row by `order`, using map-side aggregation."""
    latest = F.max_by(F.struct(*columns), order).alias("_winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "_winner.*")


def get_top_k_by_key(
    df: DataFrame, key: str, order: Sequence[Column], k: int
) -> DataFrame:
    """Return each key's top `k` rows with their `rank`. Spark also limits to `k` pre-shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_row_number(
    df: DataFrame, key: str, order: Sequence[str], carry: str
) -> DataFrame:
    """Add `position`, the 1-based row number per key, and `previous`, the lag of `carry`.

    A plain window would sort all rows of a key in one task. Instead, the data is range-partitioned
    and rows are numbered within each partition. A key that spans several partitions gets its row
    offset and last `carry` value from the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(key, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    key_window = Window.partitionBy(key).orderBy("_range")
    offsets_df = (
        partitioned_df.groupBy(key, "_range")
        .agg(
            F.count("*").alias("_rows"),
            F.max_by(carry, F.struct(*order)).alias("_last"),
        )
        .select(
            key,
            "_range",
            (F.sum("_rows").over(key_window) - F.col("_rows")).alias("_offset"),
            F.lag("_last").over(key_window).alias("_handed"),
        )
        .filter(F.col("_offset") > 0)
    )
    range_window = Window.partitionBy(key, "_range").orderBy(*order)
    row_number = F.row_number().over(range_window)
    previous = F.when(row_number == 1, F.col("_handed")).otherwise(
        F.lag(carry).over(range_window)
    )
    return partitioned_df.join(offsets_df, [key, "_range"], "left").select(
        *df.columns,
        (row_number + F.coalesce("_offset", F.lit(0))).alias("position"),
        previous.alias("previous"),
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two versions of a table with one row per key.

    Non-key columns are returned in the structs `old` and `new`, null where the key is missing.
    """
    values = F.struct(*[column for column in old_df.columns if column != key])
    old_df, new_df = old_df.select(key, values.alias("old")), new_df.select(
        key, values.alias("new")
    )
    return old_df.join(new_df, key, "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def prevent_pushdown(value: Column) -> Column:
    """Block predicate pushdown on an expensive column so that later filters don't recompute it.

    Spark pushes a filter below a projection by inlining the projection's expressions, even into
    lambda bodies. It doesn't do this for the output of a generator.
    """
    return F.explode(F.array(value))


def collect_true_conditions(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, treating null as false."""
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names), "")
