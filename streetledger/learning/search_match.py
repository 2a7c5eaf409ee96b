"""Match address queries to registry objects with a ranking model trained on user selections.

Each query is first parsed against the registry's vocabulary. Type words are dropped, an
out-of-vocabulary term is expanded to the tokens one typo away, and an out-of-vocabulary last term
is also treated as a prefix. An object is a candidate if it contains the rarest term and the query
matches its own name or number. A logistic regression model then scores each candidate on its
matched and unmatched tokens.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.functions import levels
from streetledger.functions.text import tokenize
from streetledger.learning.scorer import INTERCEPT, Scorer
from streetledger.model import Registry
from streetledger.operators.labels import TYPE_CODES
from streetledger.operators.search import (
    WILDCARD,
    completions,
    corrections,
    distinct_queries,
    matching_pairs,
    open_terms,
    pair_keys,
    search_addresses,
)
from streetledger.operators.vectors import search_vectors, build_vocabulary
from streetledger.plans.concurrency import run_concurrently
from streetledger.plans.relational import bloom_filter, skew_join, union_all
from streetledger.plans.scratch import materialize
from streetledger.sources.parquet import write_table

log = logging.getLogger(__name__)

# Cold-start model, used until there is training data: prefer the closest token match to the query.
DEFAULT_SCORER = Scorer(
    {INTERCEPT: 1.0, "n_missing": -4.0, "n_surplus": -0.5, "is_last_own": 1.0}
)


def _get_type_tokens(type_words: DataFrame) -> DataFrame:
    dictionaries = ["addr_obj_types", *[name for _, name in TYPE_CODES.values()]]
    entries = type_words.filter(F.col("source_table").isin(dictionaries))
    tokens = tokenize(F.concat_ws(" ", "shortname", "name"))
    return entries.select(F.explode(tokens).alias("term")).distinct()


def parse_queries(
    searches: DataFrame, vocabulary: DataFrame, type_words: DataFrame
) -> DataFrame:
    """Return each lookup's term expansions (`readings`) in query order, and the `rarest` of them.

    An expansion holds the matching vocabulary tokens (`fits`) and an optional `prefix`.
    """
    tokenized = searches.select(
        "lookup_id", tokenize(F.col("query_text")).alias("typed")
    )
    terms = tokenized.select(
        "lookup_id",
        F.size("typed").alias("n"),
        F.posexplode("typed").alias("index", "term"),
    )
    terms = skew_join(terms, _get_type_tokens(type_words), "term", "left_anti")
    terms = materialize(
        skew_join(terms, vocabulary.withColumnRenamed("token", "term"), "term", "left")
    )

    exact_matches = terms.filter(F.col("n_objects").isNotNull()).withColumn(
        "fit", F.col("term")
    )
    unknown_terms = terms.filter(F.col("n_objects").isNull()).drop("n_objects")
    fuzzy_matches = skew_join(
        unknown_terms,
        corrections(unknown_terms, vocabulary).withColumnRenamed("token", "fit"),
        "term",
    )
    prefix_terms = unknown_terms.filter(F.col("index") == F.col("n") - 1).withColumn(
        "prefix", F.col("term")
    )
    prefix_terms = prefix_terms.filter(~F.col("prefix").rlike(r"\p{N}"))
    prefix_counts = (
        completions(prefix_terms, vocabulary)
        .groupBy("prefix")
        .agg(F.sum("n_objects").alias("n_objects"))
    )
    expansion = F.struct(
        F.sort_array(F.collect_set("fit")).alias("fits"),
        F.max("prefix").alias("prefix"),
    )
    return (
        exact_matches.unionByName(fuzzy_matches)
        .unionByName(
            skew_join(prefix_terms, prefix_counts, "prefix"), allowMissingColumns=True
        )
        .groupBy("lookup_id", "index")
        .agg(expansion.alias("reading"), F.sum("n_objects").alias("n_objects"))
        .groupBy("lookup_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "reading")))["reading"].alias(
                "readings"
            ),
            F.min(F.struct("n_objects", "reading"))["reading"].alias("rarest"),
        )
    )


def _matches_token(expansion: Column, token: Column) -> Column:
    matches_prefix = token.startswith(expansion["prefix"]).eqNullSafe(True)
    return F.array_contains(expansion["fits"], token) | matches_prefix


def _build_feature_columns() -> dict[str, Column]:
    """Build the query-candidate match features from the columns added by `generate_candidates`."""
    own_tokens = F.slice("tokens", 1, F.col("n_own"))

    def matches_own_token(expansion: Column) -> Column:
        return F.exists(own_tokens, lambda token: _matches_token(expansion, token))

    def count_equal(values: Column, target: object) -> Column:
        return F.size(values) - F.size(F.array_remove(values, target))

    omitted_weights = F.col("omitted_weights")
    n_matched_terms = F.size("readings") - F.col("n_missing")
    n_matched_tokens = count_equal(omitted_weights, "")
    return {
        "n_missing": F.col("n_missing"),
        "n_surplus": F.size("tokens") - n_matched_terms,
        "n_mentioned_twice": F.greatest(n_matched_terms - n_matched_tokens, F.lit(0)),
        "n_held_twice": F.greatest(n_matched_tokens - n_matched_terms, F.lit(0)),
        "n_own_omitted": F.col("n_own")
        - count_equal(F.slice(omitted_weights, 1, F.col("n_own")), ""),
        **{
            f"n_omitted_{weight.lower()}": count_equal(omitted_weights, weight)
            for weight in levels.LEVELS_BY_SEARCH_WEIGHT
        },
        "is_head_mentioned": F.get(omitted_weights, 0) == "",
        "is_first_own": matches_own_token(F.get("readings", 0)),
        "is_last_own": matches_own_token(F.try_element_at("readings", F.lit(-1))),
        **{
            f"is_{table_name}": F.col("levelid").isin(*level_ids).eqNullSafe(True)
            for table_name, level_ids in levels.DETAIL_TABLES.items()
        },
    }


def _wildcard_term() -> Column:
    return F.concat("any_reading.prefix", F.lit(WILDCARD))


def _build_probe_keys(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode queries to one row per token of the rarest expansion and add their join `keys`.

    `any_reading` merges all of a query's expansions. The keys pair the row's token with itself and
    with the tokens of the other expansions. The prefix completions of those expansions grow with
    the vocabulary and rarely yield a candidate, so a single wildcard term replaces them.
    """
    merged_expansion = F.struct(
        F.flatten("readings.fits").alias("fits"),
        F.array_max("readings.prefix").alias("prefix"),
    )
    queries = queries.withColumns(
        {"any_reading": merged_expansion, "prefix": F.col("rarest.prefix")}
    )
    prefix_probes = skew_join(
        queries, completions(queries, vocabulary).hint("merge"), "prefix"
    )
    token_probes = queries.withColumn("token", F.explode("rarest.fits"))
    token_probes = token_probes.filter(
        ~F.col("token").startswith(F.col("prefix")).eqNullSafe(True)
    )
    probes = token_probes.union(prefix_probes.select(token_probes.columns))
    probe_token = F.array("token")
    other_tokens = F.filter(
        "any_reading.fits", lambda token: ~_matches_token(F.col("rarest"), token)
    )
    wildcard_terms = F.array_compact(
        F.array(F.when(F.col("prefix").isNull(), _wildcard_term()))
    )
    keys = pair_keys(F.concat(probe_token, other_tokens, wildcard_terms), probe_token)
    return probes.withColumn("keys", keys).drop("token", "prefix")


def generate_candidates(
    queries: DataFrame, vectors: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return one row per `query_id` and candidate `objectid`, followed by the pair's features."""

    def matches_query(token: Column) -> Column:
        return _matches_token(F.col("any_reading"), token)

    def is_missing(expansion: Column) -> Column:
        return ~F.exists("tokens", lambda token: _matches_token(expansion, token))

    def weight_if_omitted(token: Column, weight: Column) -> Column:
        return F.when(matches_query(token), "").otherwise(weight)

    def first_match(tokens_column: str, expansion_column: str) -> Column:
        return F.get(
            F.filter(
                tokens_column,
                lambda token: _matches_token(F.col(expansion_column), token),
            ),
            0,
        )

    def to_probe_term(token: Column) -> Column:
        return F.when(F.array_contains("any_reading.fits", token), token).otherwise(
            _wildcard_term()
        )

    # An object can match on several join keys, so deduplicate by keeping only the canonical key.
    matched_own_terms = F.transform(F.filter("own", matches_query), to_probe_term)
    canonical_term = F.coalesce(
        first_match("own", "rarest"), F.get(matched_own_terms, 0)
    )
    is_canonical_key = F.col("key") == F.xxhash64(
        canonical_term, first_match("tokens", "rarest")
    )
    # Numbers are never prefix-matched.
    wildcard_terms = open_terms(F.filter("own", lambda token: ~token.rlike(r"\A\p{N}")))
    vectors = vectors.withColumn("own", F.slice("tokens", 1, F.col("n_own")))
    vectors = vectors.withColumn(
        "keys", pair_keys(F.concat("own", wildcard_terms), "tokens")
    )
    return (
        matching_pairs(
            vectors, _build_probe_keys(queries, vocabulary), is_canonical_key
        )
        .withColumn(
            "omitted_weights", F.zip_with("tokens", "weights", weight_if_omitted)
        )
        .withColumn("n_missing", F.size(F.filter("readings", is_missing)))
        .select(
            "query_id",
            "objectid",
            *[value.alias(name) for name, value in _build_feature_columns().items()],
        )
    )


def train(candidates: DataFrame, selections: DataFrame) -> Scorer:
    """Train a scorer on `candidates` and the `picked_objectid` of past lookups per `query_id`.

    A candidate's negative count is its impressions minus its selections. A query's candidates with
    identical features can therefore be aggregated, and only selected ones are joined individually.
    """
    selections = selections.selectExpr("query_id", "picked_objectid AS objectid")
    join_keys = candidates.columns[:2]
    feature_columns = candidates.columns[2:]
    selection_counts = materialize(
        selections.groupBy(join_keys).agg(F.count("*").alias("yes"))
    )
    query_counts = selection_counts.groupBy("query_id").agg(F.sum("yes").alias("asked"))
    impressions = skew_join(
        candidates.groupBy("query_id", *feature_columns).count(),
        query_counts,
        "query_id",
    )
    positives = bloom_filter(candidates, selection_counts, *join_keys).join(
        selection_counts.hint("merge"), join_keys
    )
    label_counts = [
        impressions.selectExpr(
            *feature_columns, "false AS label", "count * asked AS times"
        ),
        positives.selectExpr(
            *feature_columns, "stack(2, true, yes, false, -yes) AS (label, times)"
        ),
    ]
    examples = (
        union_all(label_counts)
        .groupBy(*feature_columns, "label")
        .agg(F.sum("times").alias("times"))
    )
    return Scorer.fit(
        examples.filter("times > 0"),
        feature_columns,
        DEFAULT_SCORER,
        weight=F.col("times"),
    )


def predict(candidates: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the top-scoring `objectid` per `query_id`, with its probability as `confidence`."""
    # Ranking by two columns requires a sort, so first reduce tied candidates to a single row.
    ties = candidates.groupBy("query_id", scorer.probability().alias("confidence"))
    scored = ties.agg(F.min("objectid").alias("objectid"))
    return scored.groupBy("query_id").agg(
        F.min_by("objectid", F.struct(-F.col("confidence"), "objectid")).alias(
            "objectid"
        ),
        F.max("confidence").alias("confidence"),
    )


def compute_hit_rates(searches: DataFrame, **predictions: DataFrame) -> DataFrame:
    """Compute the hit rate on user selections for each named (`lookup_id`, `objectid`) table."""
    selections = searches.filter(F.col("picked_objectid").isNotNull())
    hit_rates = []
    for name, predicted in predictions.items():
        selections = selections.join(
            predicted.selectExpr("lookup_id", f"objectid {name}"), "lookup_id", "left"
        )
        is_hit = F.col(name).eqNullSafe(F.col("picked_objectid"))
        hit_rates.append(F.avg(is_hit.cast("int")).alias(f"{name}_hit_rate"))
    return selections.agg(F.count("*").alias("n_picks"), *hit_rates)


def train_and_predict_matches(
    registry: Registry, searches: DataFrame, cutoff: date, output_dir: str
) -> DataFrame:
    """Train on the searches before `cutoff` and predict an object for each remaining search.

    Saves the `model` in a new `output_dir`, with a `quality` table comparing it to baseline search.
    """
    spark = searches.sparkSession
    is_before_cutoff = F.to_date("asked_at") < cutoff
    train_selections = (
        searches.filter(is_before_cutoff)
        .select("lookup_id", "picked_objectid")
        .dropna()
    )
    test_searches = searches.filter(~is_before_cutoff).select(
        "lookup_id", "query_text", "picked_objectid"
    )
    vectors = materialize(search_vectors(registry))

    def train_and_match() -> DataFrame:
        vocabulary = materialize(build_vocabulary(vectors))
        lookups = materialize(parse_queries(searches, vocabulary, registry.type_words))
        queries = materialize(distinct_queries(lookups))
        # Avoid a broadcast join: `readings` is far larger in memory than on disk.
        lookups = skew_join(lookups, queries.hint("merge"), "readings")
        lookups = materialize(lookups.select("lookup_id", "query_id"))
        candidates = materialize(generate_candidates(queries, vectors, vocabulary))
        train(candidates, train_selections.join(lookups, "lookup_id")).save(
            spark, f"{output_dir}/model"
        )
        predictions = predict(candidates, Scorer.load(spark, f"{output_dir}/model"))
        matches = skew_join(
            test_searches.join(lookups, "lookup_id", "left"),
            predictions,
            "query_id",
            "left",
        )
        return materialize(matches.select("lookup_id", "objectid", "confidence"))

    matches, baseline_matches = run_concurrently(
        spark,
        [
            train_and_match,
            lambda: materialize(search_addresses(vectors, test_searches, k=1)),
        ],
    )
    quality = write_table(
        compute_hit_rates(test_searches, learned=matches, plain=baseline_matches),
        f"{output_dir}/quality",
    )
    log.info("search match: %s", quality.first())
    return matches
