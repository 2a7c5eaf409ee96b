"""Near-duplicate detection using SimHash and exact radius search in vantage-point trees.

The top levels of each tree are built from a bounded sample, and their leaves define the shards. A
fingerprint is indexed in its home shard (as a *resident*) and replicated as a query (a *visitor*)
to every higher-numbered shard that its search radius overlaps. Each shard builds a subtree over its
residents, searches it, and emits only a spanning forest of the matching pairs. The sample affects
shard balance, never which pairs are found.

Over all 64 bits, a radius of 4 crosses most split boundaries, so a search prunes little. However,
fingerprints within Hamming distance 4 differ by at most 1 bit in one of three disjoint bit subsets.
One tree is therefore built per subset and searched with that smaller radius, and the full distance
is verified in the leaves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetledger.llm.components import connected_components, union_components
from streetledger.llm.documents import doc_key, to_keyed_rows, sanitize_text
from streetledger.llm.staging import staged
from streetledger.llm.vantage_tree import VantageTree
from streetledger.llm.words import Batches
from streetledger.plans.relational import skew_join
from streetledger.plans.scratch import materialize, materialize_with_metrics

HASH_SEED = 42
VOTE_BATCH_SIZE = 60_000
SAMPLE_PER_SHARD, MIN_SAMPLE_PER_SHARD = 64, 16
LEAF_SIZE = 128


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    `shingle_words` is the shingle length, and fingerprints within Hamming distance `max_distance`
    match. The remaining settings don't affect the result: the number of trees, the target number
    of fingerprints indexed per shard, and the maximum sample size used to define the shards.
    """

    shingle_words: int = 4
    max_distance: int = 4
    n_trees: int = 3
    shard_size: int = 16_384
    max_sample: int = 500_000

    @property
    def reach(self) -> int:
        """The per-tree search radius that finds every matching pair in at least one tree."""
        return self.max_distance // self.n_trees

    def mask(self, tree_index: int) -> int:
        """Return the bitmask over which the given tree computes Hamming distance."""
        return sum(1 << bit for bit in range(tree_index, 64, self.n_trees))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    ngrams = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    shingles = map(b" ".join, ngrams)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    votes = np.zeros(64, int)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True
    )


def simhash(column: str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Only
    ASCII letters are lowercased. A text shorter than `shingle_words` forms a single shingle, and a
    text with no words hashes to 0.
    """

    def simhashes(texts: pa.Array) -> pa.Array:
        encoded_texts = (text.as_buffer().to_pybytes() for text in texts)
        return pa.array(
            [_simhash(text, shingle_words) for text in encoded_texts], pa.int64()
        )

    return F.arrow_udf(simhashes, "long")(sanitize_text(column))


def _get_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _route_to_shards(
    forest: Broadcast, settings: SimHashSettings, batches: Batches
) -> Batches:
    """Route each row to its home shard in every tree.

    Rows are also replicated as visitors to higher-numbered shards within the search radius.
    """
    trees = cloudpickle.loads(forest.value)
    for batch in filter(len, batches):
        for tree_index, tree in enumerate(trees):
            leaf_ids, rows_per_leaf = zip(
                *tree.visits(_get_fingerprints(batch), settings.reach)
            )
            leaf_ids = np.repeat(leaf_ids, list(map(len, rows_per_leaf)))
            row_indices = np.concatenate(rows_per_leaf)
            home_leaf_ids = tree.homes(_get_fingerprints(batch))[row_indices]
            yield (
                batch.take(row_indices)
                .append_column(
                    "shard", pa.array(leaf_ids * settings.n_trees + tree_index)
                )
                .append_column("is_visitor", pa.array(leaf_ids > home_leaf_ids))
                .filter(leaf_ids >= home_leaf_ids)
            )


def _split_by_shard_and_role(
    batches: Batches,
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Yield `((shard, is_visitor), slice)` for each run of consecutive rows with the same key."""
    for batch in filter(len, batches):
        shard_ids = batch["shard"].to_numpy()
        is_visitor = np.asarray(batch["is_visitor"])
        boundaries = np.flatnonzero(np.diff(shard_ids) | np.diff(is_visitor)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield (int(shard_ids[start]), bool(is_visitor[start])), batch.slice(
                start, stop - start
            )


class _ShardIndex:
    """A vantage-point subtree that indexes one shard's resident fingerprints."""

    def __init__(self, number: int, residents: pa.Table, settings: SimHashSettings):
        self.number, self.settings = number, settings
        self.points = _get_fingerprints(residents)
        self.nodes = residents["node"].to_numpy()
        self.tree = VantageTree(
            self.points, LEAF_SIZE, settings.mask(number % settings.n_trees)
        )
        self.leaves = dict(self.tree.visits(self.points, None))

    def links(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return a spanning forest of all matches between queries and indexed fingerprints."""
        query_points = _get_fingerprints(queries)
        nodes = np.append(self.nodes, queries["node"].to_numpy())
        roots = np.arange(len(nodes))
        for leaf, query_indices in self.tree.visits(query_points, self.settings.reach):
            candidates = self.leaves[leaf]
            distances = np.bitwise_count(
                query_points[query_indices, None] ^ self.points[candidates]
            )
            matches = np.flatnonzero(
                (distances <= self.settings.max_distance) & (distances > 0)
            )
            query_pos, candidate_pos = np.divmod(matches, len(candidates))
            union_components(
                roots,
                len(self.nodes) + query_indices[query_pos],
                candidates[candidate_pos],
            )
        is_non_root = nodes != nodes[roots]
        return pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[roots][is_non_root]}
        )


def _search_shards(settings: SimHashSettings, batches: Batches) -> Batches:
    """Index and search each shard, streaming visitor rows rather than buffering them.

    The input must be sorted by shard, with residents before visitors.
    """
    index = None
    for (shard_id, is_visitor), slices in groupby(
        _split_by_shard_and_role(batches), itemgetter(0)
    ):
        queries = map(itemgetter(1), slices)
        if not is_visitor:
            queries = list(queries)
            index = _ShardIndex(shard_id, pa.Table.from_batches(queries), settings)
        if index and index.number == shard_id:
            yield from map(index.links, queries)


def _build_edges(
    distinct_df: DataFrame, n_distinct: int, settings: SimHashSettings
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as the full match graph."""
    sample_interval = max(
        settings.shard_size // SAMPLE_PER_SHARD, n_distinct // settings.max_sample + 1
    )
    sample_df = distinct_df.filter(
        F.pmod(F.xxhash64("fingerprint"), sample_interval) == 0
    )
    sample = _get_fingerprints(sample_df.select("fingerprint").toArrow())
    samples_per_shard = max(
        settings.shard_size // sample_interval, MIN_SAMPLE_PER_SHARD
    )
    trees = [
        VantageTree(sample, samples_per_shard, settings.mask(i))
        for i in range(settings.n_trees)
    ]
    forest = distinct_df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(trees))
    routed_df = distinct_df.mapInArrow(
        partial(_route_to_shards, forest, settings),
        "fingerprint long, node long, shard long, is_visitor boolean",
    )
    n_tasks = settings.n_trees * (len(sample) // samples_per_shard + 1)
    # Sort deterministically so that a retried task produces the same spanning forest.
    sort_cols = "shard", "is_visitor", "fingerprint"
    sharded_df = routed_df.repartition(n_tasks, "shard").sortWithinPartitions(
        *sort_cols
    )
    return sharded_df.mapInArrow(
        partial(_search_shards, settings), "node long, other long"
    )


@staged
def group_fingerprints(
    prints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add `component_id`, the minimum `doc_key` in each `fingerprint`'s connected component.

    Identical fingerprints are deduplicated before the search and represented by their minimum key.
    """
    prints = materialize(prints)
    distinct_df, metrics = materialize_with_metrics(
        prints.groupBy("fingerprint").agg(F.min("doc_key").alias("node")),
        n=F.count("*"),
    )
    roots_df = connected_components(_build_edges(distinct_df, metrics["n"], settings))
    groups_df = distinct_df.join(roots_df, "node", "left")
    groups_df = groups_df.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return skew_join(prints, groups_df, "fingerprint").select(
        *prints.columns, "component_id"
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `fingerprint` and `component_id` per row (`doc_id`, `text`).

    A component is identified by its smallest ID, or by a surrogate key if all its IDs are null.
    Null texts and texts with no words have fingerprint 0 and are matched like any other. Each ID
    maps to one component, so different texts that share an ID belong to the same component.
    """
    fingerprint = simhash("text", settings.shingle_words).alias("fingerprint")
    fingerprints_df = docs_df.select("doc_id", doc_key().alias("doc_key"), fingerprint)
    return group_fingerprints(fingerprints_df, settings)


def drop_near_duplicates(
    docs_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest ID in each group from `find_near_duplicate_groups`.

    Ties between rows with the same ID and text are broken by a hash of the other columns. Different
    texts that share an ID are grouped by fingerprint only, and all but one of them rank like rows
    with a null ID.
    """
    keyed_df = to_keyed_rows(docs_df)
    groups_df = find_near_duplicate_groups(
        keyed_df.selectExpr("doc_key AS doc_id", "row.text"), settings
    )
    canonical_keys_df = groups_df.filter("doc_key = component_id").select("doc_key")
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    row_number = F.row_number().over(Window.partitionBy("doc_key").orderBy(tiebreaker))
    keyed_df = keyed_df.join(canonical_keys_df, "doc_key", "left_semi").withColumn(
        "copy", row_number
    )
    return keyed_df.filter("copy = 1").select("row.*")
