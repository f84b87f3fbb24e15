"""URL filtering by rules, with a path template tree to classify URLs that match no rule.

Each host's paths form a tree, built level by level from counts. Numbers, ids and rare segments
become wildcards, and sibling branches with statistically indistinguishable block rates are merged
along with their subtrees. A template is blocked when enough of its labelled URLs are. Everything
runs as DataFrame operations on aggregated counts, so the cost of a hot host is bounded by its
number of distinct paths.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
    zip_with,
)

from docketry.functions.evaluation import let
from docketry.llm.frames import pack_rows
from docketry.operators.lookups import Lookup
from docketry.operators.workspace import Workspace

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches a hexadecimal id, a UUID or any sequence of digits.
_VARIABLE_PATTERN = r"\b[0-9A-Fa-f]{8}[0-9A-Fa-f-]*+|[0-9]++"
# Matches an HTML comment, script, style sheet or tag. If unclosed, matches to the end of input.
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|[a-z/!][^>]*+>?)"
)
_COUNT_COLUMNS = ("urls", "labelled", "blocked")
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")


class Rule(NamedTuple):
    """An allow or block rule for the prefix `path` on `host` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for building and classifying path templates.

    The first `depth` levels are always expanded. Deeper levels extend to the full path length, and
    a path suffix collapses to a single `**` wildcard only if expanding it cannot change a verdict.

    A segment with fewer than `min_urls` URLs becomes a wildcard. Siblings merge when their block
    rates fall into the same one of `rate_bands` bins and are within `max_z` standard errors of
    their pooled rate. A template's purity is the block rate of its labelled URLs, smoothed with
    `smoothing` pseudo-counts at the block rate of all the host's URLs. A template is blocked when
    its purity is at least `block_from`.
    """

    depth: int = 6
    min_urls: int = 3
    rate_bands: int = 3
    max_z: float = 2.0
    smoothing: float = 2.0
    block_from: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    tree: TemplateTree = TemplateTree(),
    is_bad: Column | None = None,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` for each row's `url`.

    The longest matching rule sets the verdict, with ties going to the earlier rule. Unmatched URLs
    fall back to their template's verdict. The tree is fitted on rule verdicts and, for other rows,
    on `is_bad`, such as a moderator's or classifier's label, which is null for unlabelled rows.

    The host follows the first `://` and has A-Z lower-cased; query and fragment are ignored. A
    null URL, or one without `://`, has an empty host and path. Duplicate rows are each counted and
    classified. Output columns replace existing columns of the same name.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    urls = pack_rows(
        pages,
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        lit(is_bad).cast("boolean").alias("is_bad"),
    )
    urls = urls.withColumns(
        {"ruling": _match_longest_rule(rules), "shape": _path_shape()}
    )
    is_blocked = coalesce(col("ruling.verdict") == "block", "is_bad")
    shapes = urls.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count(is_blocked).alias("labelled"),
        count_if(is_blocked).alias("blocked"),
    )
    with Workspace() as workspace:
        shapes = _with_prior(workspace.table(shapes), workspace)
        scored = _with_purity(_with_templates(shapes, tree, workspace), tree, workspace)
        templates = Lookup(
            scored.select("host", "shape", "template", "purity"), "host", "shape"
        )

    template_verdict = when(col("purity") >= tree.block_from, "block").otherwise(
        "allow"
    )
    verdict = coalesce("ruling.verdict", template_verdict).alias("verdict")
    input_columns = [
        col("row")[name].alias(name) for name in pages.drop(*_OUTPUT_COLUMNS).columns
    ]
    return templates.extend(urls).select(
        *input_columns, "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def contains_keywords(html: Column, keywords: Sequence[str]) -> Column:
    """Return whether a page's visible text contains any of `keywords`, or null if it has no text.

    Matching is whole-word and case-insensitive. This is a weak label for `classify_urls`, where an
    incidental match is outweighed by other pages with the same template and host.
    """
    pattern = "|".join(re.escape(keyword) for keyword in keywords) or "(?!)"
    return let(
        regexp_replace(html, _MARKUP_PATTERN, " "),
        lambda text: when(text.rlike(r"\S"), text.rlike(rf"(?iU)\b(?:{pattern})\b")),
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a (`rule`, `verdict`) struct for the longest matching rule, or null if none match."""
    candidates = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        matches_host = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("rule"), verdict.alias("verdict"))
        candidates.append(
            when(matches_host & col("path").startswith(rule.path), rule_struct)
        )
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _path_shape() -> Column:
    """Split the path into segments, replacing numbers and hexadecimal ids with wildcards."""
    return array_remove(split(regexp_replace("path", _VARIABLE_PATTERN, "*"), "/"), "")


def _sum_columns(*names: str, prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in names]


def _with_prior(shapes: DataFrame, workspace: Workspace) -> DataFrame:
    host_priors = shapes.groupBy("host").agg(
        (F.sum("blocked") / F.sum("urls")).alias("prior")
    )
    return workspace.lookup(host_priors, "host").extend(shapes)


def _with_templates(
    shapes: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    """Add each path shape's `template`, traversing all hosts' trees breadth-first."""
    max_depth = shapes.agg(F.max(size("shape"))).first()[0] or 0
    shapes = shapes.withColumns({"template": lit(""), "tail": col("shape")})
    finished = []
    for level in range(max_depth):
        if level >= tree.depth:
            shapes = workspace.table(_collapse_tails(shapes, tree, workspace))
            if shapes.where("size(tail) > 0").isEmpty():
                break
            finished.append(shapes.where("size(tail) = 0"))
            shapes = shapes.where("size(tail) > 0")
        output_columns = shapes.columns
        shapes = shapes.withColumn("segment", get("tail", 0))
        branches = shapes.dropna(subset="segment").groupBy(
            "host", "template", "segment"
        )
        branch_names = _name_branches(
            branches.agg(*_sum_columns(*_COUNT_COLUMNS)), tree, workspace
        )
        shapes = workspace.lookup(branch_names, "host", "template", "segment").extend(
            shapes
        )
        shapes = workspace.table(
            _extend_templates(shapes, col("name"), lit(1)).select(output_columns)
        )
    return (
        reduce(DataFrame.unionByName, finished, shapes)
        .drop("tail")
        .replace("", "/", "template")
    )


def _extend_templates(
    shapes: DataFrame, names: Column, n_segments: Column
) -> DataFrame:
    """Append `names` to each template and drop the first `n_segments` segments of its tail."""
    tail = F.slice("tail", n_segments + 1, size("tail"))
    return shapes.withColumns(
        {"template": concat_ws("/", "template", names), "tail": tail}
    )


def _collapse_tails(
    shapes: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    """Consume all tail segments that need no sibling comparison in a single pass.

    A branch collapses to `**` if it has only one distinct tail, or if its labels agree and every
    subset of them gives the same verdict. All segments below a rare branch become wildcards. Other
    branches advance past the longest common prefix of their tails.
    """
    has_tail = size("tail") > 0
    branches = shapes.where(has_tail).groupBy("host", "template")
    branches = branches.agg(
        *_sum_columns(*_COUNT_COLUMNS),
        F.max("prior").alias("prior"),
        F.min("tail").alias("first"),
        F.max("tail").alias("last"),
    )

    def should_block(blocked: Column, labelled: Column) -> Column:
        return coalesce(_purity(blocked, labelled, tree) >= tree.block_from, lit(False))

    blocked = col("blocked")
    allowed = col("labelled") - col("blocked")
    is_pure = (blocked == 0) | (allowed == 0)
    has_stable_verdict = is_pure & (
        should_block(blocked, blocked) == should_block(lit(0), allowed)
    )
    # The common prefix of the first and last tails in sort order is common to all tails.
    segment_matches = zip_with(
        "first", "last", lambda left, right: left.eqNullSafe(right)
    )
    branches = branches.select(
        "host",
        "template",
        (has_stable_verdict | (col("first") == col("last"))).alias("is_settled"),
        (col("urls") < tree.min_urls).alias("is_rare"),
        (array_position(segment_matches, False) - 1).cast("int").alias("shared"),
    )
    names = (
        when(~has_tail, array())
        .when(col("is_settled"), array(lit("**")))
        .when(col("is_rare"), array_repeat(lit("*"), size("tail")))
        .otherwise(F.slice("tail", 1, col("shared")))
    )
    is_terminal = ~has_tail | col("is_settled") | col("is_rare")
    n_segments = when(is_terminal, size("tail")).otherwise(col("shared"))
    joined = workspace.lookup(branches, "host", "template").extend(shapes)
    return _extend_templates(joined, names, n_segments).select(shapes.columns)


def _name_branches(
    branches: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    """Assign each branch a `name`: `*` if rare, the sibling range if merged, else its segment."""
    is_rare = col("urls") < tree.min_urls
    block_rate = (col("blocked") + 0.5) / (col("labelled") + 1)
    band = when(~is_rare & (col("labelled") > 0), floor(block_rate * tree.rate_bands))
    branches = branches.withColumn("band", band)
    band_stats = branches.dropna(subset="band").groupBy("host", "template", "band")
    band_stats = band_stats.agg(
        (F.sum("blocked") / F.sum("labelled")).alias("pooled"),
        F.min("segment").alias("first"),
        F.max("segment").alias("last"),
    )
    band_stats = workspace.lookup(
        band_stats.where("first != last"), "host", "template", "band"
    )

    expected = col("labelled") * col("pooled")
    stddev = sqrt(expected * (1 - col("pooled")))
    is_mergeable = F.abs(col("blocked") - expected) <= tree.max_z * stddev
    merged_name = format_string("{%s..%s}", "first", "last")
    name = when(is_rare, "*").when(is_mergeable, merged_name).otherwise(col("segment"))
    return band_stats.extend(branches).select(
        "host", "template", "segment", name.alias("name")
    )


def _purity(blocked: Column, labelled: Column, tree: TemplateTree) -> Column:
    return try_divide(
        blocked + tree.smoothing * col("prior"), labelled + tree.smoothing
    )


def _with_purity(
    shapes: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    templates = shapes.groupBy("host", "template").agg(
        *_sum_columns(*_COUNT_COLUMNS, prefix="all_")
    )
    shapes = workspace.lookup(templates, "host", "template").extend(shapes)
    return shapes.withColumn(
        "purity", _purity(col("all_blocked"), col("all_labelled"), tree)
    )
