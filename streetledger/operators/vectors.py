"""Build weighted search tokens per object and per full address, and their inverted index."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.functions import levels
from streetledger.functions.labels import unknown_level_label
from streetledger.functions.text import tokenize
from streetledger.model import Registry
from streetledger.operators import walks
from streetledger.operators.objects import get_detailed_nodes, materialize_nodes
from streetledger.plans.relational import diff_rows, prevent_pushdown, skew_join
from streetledger.plans.scratch import materialize, materialize_with_metrics

Normalizer = Callable[[Column], Column]


def unchanged(tokens: Column) -> Column:
    """Return the tokens as they are. This is the identity normalizer used for exact search."""
    return tokens


def _tokenize_nodes(registry: Registry) -> DataFrame:
    """Add each node's own `tokens`, or null if its detail record or required title is missing."""
    level, title = F.col("levelid"), F.col("title")
    requires_title = level.isin(*levels.PLACE_LEVELS, levels.PLOT)
    is_unnamed = F.col("detail_id").isNull() | (requires_title & title.isNull())
    text = F.when(
        ~levels.is_known_level(level), unknown_level_label(level, F.col("objectid"))
    ).when(~is_unnamed, F.concat_ws(" ", title, "addnum1", "addnum2"))
    nodes_df = get_detailed_nodes(registry).withColumn("text", text)
    tokens = F.when(F.col("text").isNotNull(), tokenize(F.col("text")))
    return nodes_df.withColumn("tokens", prevent_pushdown(tokens))


def explode_object_tokens(registry: Registry) -> DataFrame:
    """Return one row per token of a node's own name or numbers. Type names are not indexed."""
    weight = levels.level_weight(F.col("levelid")).alias("weight")
    tokens_df = _tokenize_nodes(registry).select(
        "objectid", F.posexplode("tokens").alias("pos", "token"), weight
    )
    return tokens_df.withColumn("pos", F.col("pos") + 1)


def search_vectors(
    registry: Registry, normalize: Normalizer = unchanged, places_only: bool = False
) -> DataFrame:
    """Build each node's search vector: its own tokens, then its ancestors', nearest first.

    A vector is three parallel arrays: `tokens`, `weights` and the ids of their `owners`. The first
    `n_own` entries are the node's own. An unnamed node has a null vector, and its descendants do
    not inherit tokens from its ancestors. A cyclic chain also gives a null vector. `normalize`
    transforms each node's own token array before its descendants inherit it. `places_only`
    excludes leaf nodes that aren't places.
    """
    # Real tokens are never empty, so an empty token is a safe sentinel for an unnamed node.
    tokens_or_sentinel = F.coalesce("tokens", F.array(F.lit("")))
    own_tokens = normalize(F.col("tokens")).alias("tokens")
    is_included = levels.is_place(F.col("levelid")) if places_only else F.lit(True)
    tokenized_df = _tokenize_nodes(registry).filter(is_included | F.col("is_parent"))
    nodes_df = materialize_nodes(tokenized_df, "region", own_tokens).withColumns(
        {
            "n_own": F.array_size("tokens"),
            "tokens": tokens_or_sentinel,
            "weights": F.array_repeat(
                levels.level_weight(F.col("levelid")), F.size(tokens_or_sentinel)
            ),
            "owners": F.array_repeat("objectid", F.size(tokens_or_sentinel)),
        }
    )
    chains_df = walks.fold_chains(
        nodes_df, dict.fromkeys(("tokens", "weights", "owners"), walks.listed)
    )
    sentinel_pos = F.array_position("tokens", "").cast("int")
    length = F.when(
        F.col("n_own").isNotNull(),
        F.when(sentinel_pos > 0, sentinel_pos - 1).otherwise(F.array_size("tokens")),
    )
    with_length_df = chains_df.withColumn("_length", prevent_pushdown(length))
    return with_length_df.select(
        "objectid",
        "levelid",
        "region",
        "n_own",
        F.slice("tokens", 1, F.col("_length")).alias("tokens"),
        F.slice("weights", 1, F.col("_length")).alias("weights"),
        F.slice("owners", 1, F.col("_length")).alias("owners"),
    )


def format_vector() -> Column:
    """Format a row's vector as text, such as `12:1A садовая:2A приморск:3C`."""

    def format_entry(entry: Column, index: Column) -> Column:
        return F.concat(entry["tokens"], F.lit(":"), index + 1, entry["weights"])

    return F.array_join(
        F.transform(F.arrays_zip("tokens", "weights"), format_entry), " "
    )


def sort_vectors_by_weight(vectors_df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and the vectors, sorted so that a token's first entry has its best weight."""
    sorted_df = vectors_df.withColumn(
        "_entries", F.sort_array(F.arrays_zip("weights", "tokens"))
    )
    return sorted_df.select(*columns, "_entries.tokens", "_entries.weights")


def get_best_weight(token: Column, tokens: Column, weights: Column) -> Column:
    """Return a token's weight in a vector sorted best weight first, or null if it is absent."""
    return F.get(weights, F.array_position(tokens, token).cast("int") - 1)


def build_postings(vectors_df: DataFrame) -> DataFrame:
    """Explode each vector into one row per distinct `token`."""
    return vectors_df.withColumn("token", F.explode(F.array_distinct("tokens")))


def build_vocabulary(vectors_df: DataFrame) -> DataFrame:
    """Return each token with its document frequency `n_objects`, the number of vectors with it."""
    return (
        build_postings(vectors_df).groupBy("token").agg(F.count("*").alias("n_objects"))
    )


def _summarize_tokens(vectors_df: DataFrame) -> DataFrame:
    """Return one row per vector and `token`, with its best `weight`, `first_pos` and `n_times`.

    Sorting each vector groups equal tokens into runs, which avoids shuffling all entries. Positions
    and weights are sorted separately, so each run starts with the minimum of both.
    """
    positions = F.sequence(F.lit(1), F.size("tokens")).alias("pos")
    by_position = F.sort_array(F.arrays_zip("tokens", positions))
    by_weight = F.sort_array(F.arrays_zip("tokens", "weights"))
    runs = F.arrays_zip(by_position.alias("first"), by_weight.alias("best"))

    def get_index_if_run_start(entry: Column, index: Column) -> Column:
        previous_token = F.get("_runs", index - 1)["first"]["tokens"]
        return F.when(~entry["first"]["tokens"].eqNullSafe(previous_token), index)

    def summarize_run(start: Column, run_index: Column) -> Column:
        entry = F.get("_runs", start)
        end = F.coalesce(F.get("_starts", run_index + 1), F.size("_runs"))
        return F.struct(
            entry["first"]["tokens"].alias("token"),
            entry["best"]["weights"].alias("weight"),
            entry["first"]["pos"].alias("first_pos"),
            (end - start).alias("n_times"),
        )

    return (
        vectors_df.withColumn("_runs", runs)
        .withColumn(
            "_starts", F.array_compact(F.transform("_runs", get_index_if_run_start))
        )
        .select(*vectors_df.columns, F.inline(F.transform("_starts", summarize_run)))
    )


def build_search_index(vectors_df: DataFrame) -> DataFrame:
    """Build the inverted index: best weight, first position and counts per token and object."""
    vectors_df = materialize(vectors_df.select("objectid", "tokens", "weights"))
    entries_df = _summarize_tokens(vectors_df).drop("tokens", "weights")
    return skew_join(
        entries_df, materialize(build_vocabulary(vectors_df)), "token", "left"
    )


def build_index_entries(vectors_df: DataFrame) -> DataFrame:
    """Build a compact index that supports incremental updates: token, object, weight and region."""
    return _summarize_tokens(vectors_df).select("token", "objectid", "weight", "region")


def diff_index_entries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the index entries that differ between two sets of vectors, with both weights.

    Whole vectors are compared first, so only those that changed are exploded into entries.
    """
    old_df, new_df = (
        sort_vectors_by_weight(df, "objectid", "region") for df in (old_df, new_df)
    )
    all_tokens = F.flatten(F.array_compact(F.array("old.tokens", "new.tokens")))

    def get_weight(side: str) -> Column:
        best_weight = get_best_weight(
            F.col("token"), F.col(f"{side}.tokens"), F.col(f"{side}.weights")
        )
        return best_weight.alias(f"{side}_weight")

    return (
        build_postings(
            diff_rows(old_df, new_df, "objectid").withColumn("tokens", all_tokens)
        )
        .withColumn("region", F.coalesce("new.region", "old.region"))
        .select("token", "objectid", get_weight("old"), get_weight("new"), "region")
        .filter(~F.col("old_weight").eqNullSafe(F.col("new_weight")))
    )


def find_frequent_tokens(vectors_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the tokens in at least `min_share` of all vectors. They have low search selectivity.

    The counts are exact: partial aggregation is most effective on the frequent tokens.
    """
    # Append a null sentinel token to every vector to count the vectors in the same pass.
    with_sentinel_df = vectors_df.withColumn(
        "tokens", F.array_append("tokens", F.lit(None).cast("string"))
    )
    counts_df, metrics = materialize_with_metrics(
        build_vocabulary(with_sentinel_df), n_vectors=F.max("n_objects")
    )
    n_vectors = metrics["n_vectors"] or 0
    is_frequent = F.try_divide("n_objects", F.lit(n_vectors)) >= min_share
    frequent_df = counts_df.filter(F.col("token").isNotNull() & is_frequent)
    return frequent_df.withColumn("n_vectors", F.lit(n_vectors).cast("bigint"))
