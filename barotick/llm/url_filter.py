"""Classify URLs in Spark SQL using explicit rules and a tree of path templates learned from labelled URLs."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from barotick.operators.joins import size_aware_join
from barotick.sources.scratch import materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
# Patterns for variable path parts, applied in order: UUIDs and long hexadecimal keys, then numbers.
PATH_PLACEHOLDERS = {
    "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{16,}": "{id}",
    "[0-9]+": "{n}",
}
_COUNT_COLUMNS = ("urls", "labelled", "unwanted")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """Settings for generalising a host's paths into templates, level by level, and for blocking templates.

    A segment with fewer than ``min_urls`` URLs becomes a wildcard. A node's other branches are merged if their
    unwanted rate is within ``z_score`` standard errors of the node's. The rest are bucketed by rate into ``bands``
    equal-width bins, and branches with fewer than ``min_labels`` labels form a separate group. Everything deeper
    than ``max_depth`` is treated as one segment.

    A template's purity is its unwanted rate, smoothed with ``prior_labels`` pseudo-counts at the rate
    ``prior_share``. Templates with a purity of at least ``min_purity`` are blocked.
    """

    min_urls: int = 5
    min_labels: int = 3
    z_score: float = 2.58
    bands: int = 5
    max_depth: int = 8
    prior_labels: float = 2.0
    prior_share: float = 0.1
    min_purity: float = 0.8

    def fit(self, examples: DataFrame) -> DataFrame:
        """Learn a ``template`` and ``purity`` per ``host`` and ``shape`` (normalised path).

        ``examples`` has columns ``host``, ``shape`` and a nullable ``unwanted``. URL counts are aggregated map-side
        per shape, and no step needs all of a host's rows in one partition.
        """
        shapes = examples.groupBy("host", "shape").agg(
            count("*").alias("urls"),
            count("unwanted").alias("labelled"),
            count_if("unwanted").alias("unwanted"),
        )
        segments = split("shape", "/", self.max_depth + 1)
        shapes, num_levels = materialize_with_metric(
            shapes.withColumn("template", lit("")), F.max(size(segments))
        )
        for level in range(1, num_levels or 0):
            shapes = materialize(
                self._grow(shapes.withColumn("segment", get(segments, level)))
            )
        purity = (F.sum("unwanted") + self.prior_labels * self.prior_share) / (
            F.sum("labelled") + self.prior_labels
        )
        templates = shapes.groupBy("host", "template").agg(purity.alias("purity"))
        return size_aware_join(
            shapes.drop(*_COUNT_COLUMNS), templates, ["host", "template"]
        )

    def _grow(self, shapes: DataFrame) -> DataFrame:
        """Append the merged branch name to the template of each shape with a non-null ``segment``."""
        node_keys = ["host", "template"]
        active_shapes = shapes.dropna(subset="segment")
        branches = active_shapes.groupBy(*node_keys, "segment").agg(
            *[F.sum(column).alias(column) for column in _COUNT_COLUMNS]
        )
        nodes = active_shapes.groupBy(*node_keys).agg(
            *[F.sum(column).alias(f"node_{column}") for column in _COUNT_COLUMNS]
        )
        branches = size_aware_join(
            branches.where(col("urls") >= self.min_urls),
            nodes.where(col("node_urls") >= self.min_urls),
            node_keys,
        )
        branches = materialize(
            branches.select(*node_keys, "segment", self._kind().alias("kind"))
        )

        first, last = F.min("segment"), F.max("segment")
        merged_name = concat(
            lit("{"),
            first,
            when(count("*") == 2, "|").otherwise("|...|"),
            last,
            lit("}"),
        )
        names = branches.groupBy(*node_keys, "kind").agg(
            when(first == last, first).otherwise(merged_name).alias("name")
        )
        named_branches = size_aware_join(branches, names, [*node_keys, "kind"])
        next_segment = when(col("segment").isNotNull(), coalesce("name", lit(WILDCARD)))
        joined = size_aware_join(
            shapes, named_branches, [*node_keys, "segment"], "left"
        )
        return joined.select(
            "host",
            "shape",
            *_COUNT_COLUMNS,
            concat_ws("/", "template", next_segment).alias("template"),
        )

    def _kind(self) -> Column:
        """Return the grouping key for merging a branch, based on a chi-squared test against its siblings."""
        labelled = col("labelled")
        unwanted = col("unwanted")
        node_labelled = col("node_labelled")
        node_rate = try_divide("node_unwanted", node_labelled)
        variance = (
            labelled
            * node_rate
            * (1 - node_rate)
            * (1 - try_divide(labelled, node_labelled))
        )
        matches_node_rate = (labelled == node_labelled) | (
            F.pow(unwanted - labelled * node_rate, 2) <= self.z_score**2 * variance
        )
        bucket = least(
            floor(try_divide(unwanted * self.bands, labelled)), lit(self.bands - 1)
        )
        return (
            when(labelled < self.min_labels, "unknown")
            .when(matches_node_rate, "usual")
            .otherwise(bucket.cast("string"))
        )


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Only ASCII letters are lower-cased. A URL without ``://`` gives an empty string.
    """
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    is_unwanted: Column,
    rules: Sequence[Rule] = (),
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each row's ``url``.

    The verdict comes from the longest matching rule, falling back to the template. The tree is trained on rule
    verdicts where a rule matches, and otherwise on ``is_unwanted``, a boolean that is null for unlabelled rows.

    A null or empty URL, or one without ``://``, has an empty host and path. Long URLs are not truncated. Ties between
    rules of equal length go to the longer host, then to the blocking rule. Duplicate rows are all counted and
    retained, and empty input gives empty output. Existing columns with an output column's name are replaced; all
    other columns are preserved.
    """
    url = col("url").cast("string")
    parsed = pages.select(
        struct("*").alias("page"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        is_unwanted.alias("label"),
    )
    parsed = parsed.withColumns(
        {"rule": _match_longest_rule(rules), "shape": _normalise_path(col("path"))}
    )
    examples = parsed.select(
        "host",
        "shape",
        coalesce(col("rule.verdict") == BLOCK, "label").alias("unwanted"),
    )
    template_verdict = when(col("purity") >= tree.min_purity, BLOCK).otherwise(ALLOW)
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", template_verdict),
        "template": col("template"),
        "purity": col("purity"),
    }
    passthrough_columns = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in output_columns
    }
    classified = size_aware_join(parsed, tree.fit(examples), ["host", "shape"], "left")
    return classified.select(
        *[
            column.alias(name)
            for name, column in (passthrough_columns | output_columns).items()
        ]
    )


def _normalise_path(path: Column) -> Column:
    for pattern, placeholder in PATH_PLACEHOLDERS.items():
        path = regexp_replace(path, pattern, placeholder)
    return path


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching a row's host and path, or null."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is either {ALLOW} or {BLOCK}")
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    match_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
