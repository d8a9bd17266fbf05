"""URL classification with static rules and learned per-host path templates, in pure Spark SQL.

Each host's paths form a tree. Working top-down, variable segments are replaced with wildcards and
sibling branches with similar label distributions are merged, along with their subtrees. A page is
blocked if almost all labelled pages matching its template are unwanted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.documents import ascii_lower
from tillsight.operators.reports import union_by_name
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.sources.storage import materialize, release_materialized

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches long hexadecimal IDs (such as hashes and UUIDs) and numbers.
_VARIABLE_PATTERN = r"(?<![^/._-])[0-9a-fA-F][0-9a-fA-F-]{15,}+|[0-9]+"
_NODE_KEYS = ["host", "template"]
_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_unwanted")
# With this many levels left or fewer, checking for skippable levels costs more than it saves.
_SHALLOW_PATH_DEPTH = 3


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for generalizing the path tree and blocking templates.

    A segment is common, and stays literal, if it has at least ``min_pages`` pages and ``min_share``
    of its parent's pages. With at least ``min_labelled`` labels, it is merged with its common
    siblings unless its unwanted rate is more than ``max_deviations`` standard errors from their
    median. A segment with enough pages and labels but any share below ``min_share`` stays literal
    if it deviates that much from the pooled rare and variable segments, or if it deviates that much
    from its parent and is pure enough to be blocked on its own. This applies at every depth. Purity
    is smoothed with ``prior_pages`` pseudo-labels per template, of which a fraction
    ``prior_purity`` is unwanted.
    """

    min_pages: int = 3
    min_share: float = 0.005
    min_labelled: int = 5
    max_deviations: float = 2.0
    prior_pages: float = 4.0
    prior_purity: float = 0.2
    block_purity: float = 0.8


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def classify_urls(
    pages: DataFrame,
    is_unwanted: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``is_unwanted`` is the page's label; if null, the matching rule's verdict is used as the label.
    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    the template determines the verdict. A URL that is null or lacks ``://`` has an empty host and
    path. Duplicate rows are each counted and returned, and empty input returns no rows. Only
    ``page_id``, ``url`` and the label are read.
    """
    url, path = F.col("url"), F.col("path")
    normalized_path = F.regexp_replace(
        F.btrim(path, F.lit("/")), _VARIABLE_PATTERN, WILDCARD
    )
    segments = F.array_remove(F.split(normalized_path, "/+"), "")
    url_parts = (url_host(url).alias("host"), url_path(url).alias("path"))
    parsed = materialize(
        pages.select("page_id", *url_parts, is_unwanted.alias("bad")).select(
            "page_id",
            "host",
            "path",
            F.col("bad").cast("boolean"),
            _longest_matching_rule(rules).alias("rule"),
            segments.alias("segments"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    label = F.coalesce("bad", F.col("rule.verdict") == BLOCK)
    path_counts = parsed.groupBy("host", "segments").agg(
        F.count("*").alias("n_pages"),
        F.count(label).alias("n_labelled"),
        F.count_if(label).alias("n_unwanted"),
    )
    scored_paths = _with_purity(_with_templates(path_counts, settings), settings)
    hot_keys = find_hot_keys(scored_paths, ["host", "segments"], "n_pages")
    template_verdict = F.when(
        F.col("purity") >= settings.block_purity, BLOCK
    ).otherwise(ALLOW)
    return salted_join(
        parsed, scored_paths, ["host", "segments"], hot_keys, by=["serial"]
    ).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", template_verdict).alias("verdict"),
        F.when(F.col("template") == "", "/")
        .otherwise(F.col("template"))
        .alias("template"),
        "purity",
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``."""
    host, matches = F.col("host"), []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {rule.verdict}")
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("name"), verdict.alias("verdict"))
        matches.append(
            F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))


def _with_templates(path_counts: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Build each path's ``template`` one tree level at a time, until no segments remain."""
    levels = [
        materialize(
            path_counts.withColumns({"template": F.lit(""), "rest": F.col("segments")})
        )
    ]
    while remaining_depth := levels[-1].agg(F.max(F.size("rest"))).first()[0]:
        paths = levels[-1].filter(F.size("rest") > 0)
        if remaining_depth > _SHALLOW_PATH_DEPTH:
            paths = materialize(_skip_non_branching_levels(paths, settings))
        current_level = paths.withColumn("segment", F.get("rest", 0))
        children = materialize(
            _aggregate_counts(current_level, [*_NODE_KEYS, "segment"])
        )
        child_stats = materialize(
            _with_parent_stats(children.dropna(subset="segment"), settings)
        )
        common = _common_branches(child_stats.filter("common"), settings)
        branches = materialize(
            common.union(_rare_branches(child_stats.filter("NOT common"), settings))
        )
        hot_keys = find_hot_keys(children, [*_NODE_KEYS, "segment"])
        next_template = F.concat(
            "template", F.lit("/"), F.coalesce("branch", F.lit(WILDCARD))
        )
        updates = {
            "template": F.nvl2("segment", next_template, "template"),
            "rest": _remaining_segments(F.lit(1)),
        }
        joined = salted_join(
            current_level,
            branches,
            [*_NODE_KEYS, "segment"],
            hot_keys,
            ["segments"],
            "left",
        )
        levels.append(materialize(joined.withColumns(updates).select(*paths.columns)))
        release_materialized(paths, children, child_stats, branches)
    return union_by_name(*levels).filter(F.size("rest") == 0).drop("rest")


def _skip_non_branching_levels(
    paths: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Advance in a single step past the levels at which a node cannot branch.

    Consumes the longest common prefix of the node's paths, or all remaining segments if the node
    has too few pages for any segment to stay literal.
    """
    nodes = paths.groupBy(*_NODE_KEYS).agg(
        F.count("*").alias("count"),
        (F.sum("n_pages") >= settings.min_pages).alias("has_names"),
        F.zip_with(F.min("rest"), F.max("rest"), lambda a, b: a.eqNullSafe(b)).alias(
            "agree"
        ),
    )
    prefix_length = (
        F.array_position(F.array_append("agree", False), False).cast("int") - 1
    )
    nodes = materialize(nodes.withColumn("n_shared", prefix_length).drop("agree"))
    n_consumed = F.when(F.col("has_names"), F.col("n_shared")).otherwise(F.size("rest"))
    wildcards = F.array_repeat(F.lit(WILDCARD), n_consumed)
    consumed = F.when(F.col("has_names"), F.slice("rest", 1, n_consumed)).otherwise(
        wildcards
    )
    return (
        salted_join(
            paths, nodes, _NODE_KEYS, find_hot_keys(nodes, _NODE_KEYS), by=["segments"]
        )
        .withColumns(
            {
                "template": F.concat_ws("/", "template", consumed),
                "rest": _remaining_segments(n_consumed),
            }
        )
        .select(*paths.columns)
    )


def _remaining_segments(n_segments: Column) -> Column:
    return F.slice("rest", n_segments + 1, F.size("rest"))


def _with_parent_stats(children: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add the parent's unwanted rate and a ``common`` flag to each segment."""
    page_threshold = F.greatest(
        F.lit(settings.min_pages), settings.min_share * F.col("group_pages")
    )
    is_common = (F.col("n_pages") >= page_threshold) & (F.col("segment") != WILDCARD)
    return _with_group_totals(children).select(
        *children.columns,
        F.col("group_share").alias("parent_share"),
        is_common.alias("common"),
    )


def _with_group_totals(children: DataFrame) -> DataFrame:
    """Add the total page count and unwanted rate of the given children, grouped by parent node."""
    groups = _aggregate_counts(children, _NODE_KEYS)
    unwanted_rate = F.try_divide("n_unwanted", "n_labelled").alias("group_share")
    totals = groups.select(
        *_NODE_KEYS, F.col("n_pages").alias("group_pages"), unwanted_rate
    )
    return salted_join(
        children, totals, _NODE_KEYS, find_hot_keys(groups, _NODE_KEYS), by=["segment"]
    )


def _common_branches(
    common_segments: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Map each common segment to its ``branch``: the segment itself, or ``{a|b}`` if merged."""
    segment = F.col("segment")
    sibling_window = Window.partitionBy(*_NODE_KEYS)
    median = F.percentile_approx(_unwanted_share(settings), 0.5).over(sibling_window)
    merged = F.sort_array(
        F.collect_list(F.when(F.col("alike"), segment)).over(sibling_window)
    )
    merged_name = F.concat(F.lit("{"), F.array_join("merged", "|"), F.lit("}"))
    branch = F.when(F.col("alike") & (F.size("merged") > 1), merged_name).otherwise(
        segment
    )
    return (
        common_segments.withColumn("alike", ~_deviates_from_share(median, settings))
        .withColumn("merged", merged)
        .select(*_NODE_KEYS, "segment", branch.alias("branch"))
    )


def _rare_branches(rare_segments: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the rare segments whose unwanted rate is an outlier, each as its own ``branch``."""
    deviates_from_pool = _deviates_from_share(F.col("group_share"), settings)
    deviates_from_parent = _deviates_from_share(F.col("parent_share"), settings)
    # Small unwanted sections of a clean parent may only have enough labels to block when pooled.
    meets_block_threshold = _purity(settings) >= settings.block_purity
    return (
        _with_group_totals(rare_segments)
        .filter(
            (F.col("n_pages") >= settings.min_pages) & (F.col("segment") != WILDCARD)
        )
        .filter(deviates_from_pool | (deviates_from_parent & meets_block_threshold))
        .select(*_NODE_KEYS, "segment", F.col("segment").alias("branch"))
    )


def _unwanted_share(settings: TemplateSettings) -> Column:
    n = F.col("n_labelled")
    return F.when(n >= settings.min_labelled, F.try_divide("n_unwanted", n))


def _deviates_from_share(baseline: Column, settings: TemplateSettings) -> Column:
    """Check if a branch's unwanted rate deviates from ``baseline``; null with too few labels."""
    n = F.col("n_labelled")
    smoothed_rate = (F.col("n_unwanted") + 1) / (n + 2)
    std_error = F.sqrt(smoothed_rate * (1 - smoothed_rate) / (n + 2))
    return (
        F.abs(_unwanted_share(settings) - baseline)
        > settings.max_deviations * std_error
    )


def _purity(settings: TemplateSettings) -> Column:
    n_unwanted = F.col("n_unwanted") + settings.prior_pages * settings.prior_purity
    return F.try_divide(n_unwanted, F.col("n_labelled") + settings.prior_pages)


def _with_purity(path_counts: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add ``purity``, the smoothed unwanted rate among each template's labelled pages."""
    purity = _purity(settings)
    templates = materialize(
        _aggregate_counts(path_counts, _NODE_KEYS).select(
            *_NODE_KEYS, "count", purity.alias("purity")
        )
    )
    scored_paths = salted_join(
        path_counts,
        templates,
        _NODE_KEYS,
        find_hot_keys(templates, _NODE_KEYS),
        by=["segments"],
    )
    return materialize(
        scored_paths.select("host", "segments", "n_pages", "template", "purity")
    )


def _aggregate_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return df.groupBy(*keys).agg(F.count("*").alias("count"), *sums)
