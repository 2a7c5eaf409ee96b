"""URL classification by rules and a learned path-template tree, using only DataFrame operations.

Each host has a tree with one level per path segment. Numbers and IDs are normalized to
placeholders. A branch keeps its literal segment only if it has enough pages and its labels differ
significantly from its siblings'. The other branches merge into a single `*` branch, pooling their
counts at deeper levels. A template's purity, the fraction of its labelled pages that are unwanted,
is smoothed towards its parent's.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetledger.llm.staging import staged
from streetledger.plans.relational import skew_join, union_all
from streetledger.plans.scratch import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
# Regexes for the variable parts of a path segment, mapped to their placeholders.
PLACEHOLDERS_BY_PATTERN = {
    r"(?<![0-9a-fA-F-])(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{16,}+": "{id}",
    r"[0-9]++": "{n}",
}
COUNT_COLUMNS = ("n_pages", "n_labelled", "n_unwanted")


class Rule(NamedTuple):
    """An `allow` or `block` rule for a host and its subdomains, matching `path` as a prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and applying the template tree.

    A branch keeps its literal segment if it has at least `min_pages` pages and an absolute z-score
    of at least `min_deviation`. Segments beyond `depth` are treated as one. `smoothing` is the
    weight of the parent's purity as a prior, in labelled pages. Templates with a purity of at
    least `max_purity` are blocked.
    """

    min_pages: int = 5
    min_deviation: float = 2.58
    depth: int = 6
    smoothing: float = 5.0
    max_purity: float = 0.7


def url_host(url: Column | str = "url") -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters.

    Returns an empty string if the URL is null or has no `://`.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str = "url") -> Column:
    """Extract the path, up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 2)


def _normalize_path(path: Column) -> Column:
    for pattern, placeholder in PLACEHOLDERS_BY_PATTERN.items():
        path = F.regexp_replace(path, pattern, placeholder)
    return F.regexp_replace(path, r"^/|/\z", "")


def _smoothed_unwanted_rate(prior: Column, settings: TreeSettings) -> Column:
    weight = settings.smoothing
    return (F.col("n_unwanted") + weight * prior) / (F.col("n_labelled") + weight)


def _sum_counts(df: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(prefix + name) for name in COUNT_COLUMNS]
    )


def _is_significant_branch(settings: TreeSettings) -> Column:
    """Check a branch's page count and run a two-proportion z-test against its siblings' labels."""
    n_branch = F.col("n_labelled").cast("double")
    n_parent = F.col("parent_n_labelled")
    pooled_rate = F.try_divide("parent_n_unwanted", n_parent)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(n_branch * (n_parent - n_branch), n_parent)
    )
    z_score = F.try_divide(
        F.abs(F.col("n_unwanted") - n_branch * pooled_rate), F.sqrt(variance)
    )
    return (F.col("n_pages") >= settings.min_pages) & (
        z_score >= settings.min_deviation
    )


def _extend_templates(
    paths_df: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append each path's segment at `level` to its `template`, or `*` if it isn't significant."""
    node_keys = ["host", "template"]
    paths_df = paths_df.withColumn("segment", F.get("segments", level))
    significant_df = (
        skew_join(
            _sum_counts(paths_df, *node_keys, "segment"),
            _sum_counts(paths_df, *node_keys, prefix="parent_"),
            node_keys,
        )
        .filter(_is_significant_branch(settings))
        .select(*node_keys, "segment", F.col("segment").alias("name"))
    )
    child_template = F.concat_ws("/", "template", F.coalesce("name", F.lit("*")))
    joined_df = skew_join(
        paths_df.filter(F.col("segment").isNotNull()),
        significant_df,
        [*node_keys, "segment"],
        "left",
    )
    return materialize(
        joined_df.withColumn("template", child_template).drop("segment", "name")
    )


def _update_purity(paths_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Recompute `purity` for each path's current template, using the inherited value as a prior."""
    node_keys = ["host", "template"]
    purity_df = _sum_counts(paths_df, *node_keys, "purity").select(
        *node_keys, _smoothed_unwanted_rate(F.col("purity"), settings).alias("purity")
    )
    return materialize(skew_join(paths_df.drop("purity"), purity_df, node_keys))


@staged
def learn_templates(
    pages: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return `host`, `shape` (the normalized path), `template` and `purity` per host and shape.

    `pages` must have `url` and `is_unwanted`, which is null for unlabelled pages. If no pages are
    labelled, every purity is 0.
    """
    paths_df = materialize(
        pages.groupBy(
            url_host().alias("host"), _normalize_path(url_path()).alias("shape")
        ).agg(
            F.count("*").alias("n_pages"),
            F.count("is_unwanted").alias("n_labelled"),
            F.count_if("is_unwanted").alias("n_unwanted"),
        )
    ).withColumn("segments", F.array_remove(F.split("shape", "/", settings.depth), ""))
    base_rate, max_depth = paths_df.agg(
        F.try_divide(F.sum("n_unwanted"), F.sum("n_labelled")),
        F.max(F.size("segments")),
    ).first()
    roots_df = paths_df.withColumns(
        {"template": F.lit(""), "purity": F.lit(base_rate or 0.0)}
    )
    level_dfs = [_update_purity(roots_df, settings)]
    for level in range(max_depth or 0):
        level_dfs.append(
            _update_purity(_extend_templates(level_dfs[-1], level, settings), settings)
        )
    terminal_dfs = [
        df.filter(F.size("segments") == level) for level, df in enumerate(level_dfs)
    ]
    template = F.when(F.col("template") == "", "/").otherwise(F.col("template"))
    return union_all(terminal_dfs).select(
        "host", "shape", template.alias("template"), "purity"
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule that matches `host` and `path`, preferring `block` on ties."""
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    rules_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in sorted_rules])
    matching_rules = F.filter(
        rules_array.cast("array<struct<verdict:string,host:string,path:string>>"),
        lambda rule: host.endswith(F.concat(F.lit("."), rule.host))
        & path.startswith(rule.path),
    )
    return F.get(matching_rules, 0)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block each page (`page_id`, `url`, `is_unwanted`) by rule, or else by its template.

    Returns one row per input row with `page_id`, `host`, `path`, `rule` (the matched rule's host
    and path, or null), `verdict`, `template` and `purity`. IDs may be null or duplicated, and each
    duplicate row's label is counted. URLs that are null or have no `://` get an empty host and
    path, so they share a template.
    """
    parsed_df = pages.select(
        "page_id", url_host().alias("host"), url_path().alias("path")
    )
    parsed_df = parsed_df.withColumns(
        {"shape": _normalize_path(F.col("path")), "best": _longest_matching_rule(rules)}
    )
    template_verdict = F.when(
        F.col("purity") >= settings.max_purity, "block"
    ).otherwise("allow")
    return skew_join(
        parsed_df, learn_templates(pages, settings), ["host", "shape"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )
