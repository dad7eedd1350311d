"""Judging URLs: by allow and block rules, and otherwise by what is known of other URLs with the same template.

Each host's paths form a tree of any depth. Numbers and ids are wildcards from the start. A branch keeps its name if it
is common and its share of junk differs significantly from its siblings'; all other siblings merge into ``*`` and pool
their evidence further down. All trees grow together, each node in one step to where it next forks, so a long path
costs no more jobs than a short one. They work on counts per branch, so a huge host costs only its distinct paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    try_divide,
    unhex,
    when,
)

from hazardloom.errors import require_columns
from hazardloom.functions.sql import aliased_exprs
from hazardloom.llm.columns import ascii_lower, bind_once, text_or_empty
from hazardloom.llm.quality import QualityRules, measure_text
from hazardloom.llm.staging import store
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import MaterializedTable

_HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
# Tried in this order: long hexadecimal ids, with or without hyphens, and then any number.
_PATH_PLACEHOLDERS = {r"\b[0-9a-fA-F][0-9a-fA-F-]{15,}+": "{id}", "[0-9]+": "{n}"}
_MARKUP_REGEX = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<[^<>]*>"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_junk")


class UrlRule(NamedTuple):
    """Fits ``host``, given in lower case, and its subdomains, if the path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """How templates are found and judged.

    A branch needs ``min_support`` URLs and a difference of ``min_z`` standard errors to keep its name, unless it has no
    siblings. A template's purity is its share of junk after adding ``prior_labels`` pages at the share of the whole
    corpus, and from ``block_purity`` on it is blocked.
    """

    min_support: int = 10
    min_z: float = 3.0
    prior_labels: float = 5.0
    block_purity: float = 0.7


def label_by_content(
    pages: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Set ``is_junk`` from the ``html`` of fetched pages: mostly repeats, or a tenth symbols. Null if too short."""

    def is_junk(found: Column) -> Column:
        is_repetitive = (
            100 * found["n_repeat_words"] > rules.max_repeat_percent * found["n_words"]
        )
        return when(
            found["n_words"] >= rules.min_words,
            is_repetitive | (10 * found["n_symbols"] > found["word_chars"]),
        )

    visible = replace(
        regexp_replace(text_or_empty("html"), _MARKUP_REGEX, " "),
        lit("&amp;"),
        lit("&"),
    )
    return pages.withColumn(
        "is_junk", bind_once(bind_once(visible, measure_text), is_junk)
    )


def _normalize_path(path: Column) -> Column:
    for pattern, wildcard in _PATH_PLACEHOLDERS.items():
        path = regexp_replace(path, pattern, wildcard)
    return path


def _sum_counts(frame: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    return frame.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _find_significant_branches(
    shapes: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """The branches that would keep their names at each ``level`` below a ``node``, were its shapes still together."""
    below = shapes.selectExpr(
        "node",
        "depth",
        *_COUNT_COLUMNS,
        "posexplode(split(shape, '/')) AS (level, segment)",
    )
    branches = store(
        _sum_counts(below.where("level > depth"), ["node", "level", "segment"])
    ).frame
    parents = store(
        _sum_counts(branches, ["node", "level"], "all_").where(
            f"all_n_urls >= {settings.min_support}"
        )
    )
    # The chi-square statistic of the branch against its siblings, which is the square of the two-sample z.
    rate = try_divide("all_n_junk", "all_n_labelled")
    variance = (
        col("n_labelled")
        * rate
        * (1 - rate)
        * (1 - try_divide("n_labelled", "all_n_labelled"))
    )
    differs = (
        try_divide((col("n_junk") - col("n_labelled") * rate) ** 2, variance)
        >= settings.min_z**2
    )
    common = join_lookup(
        branches.where(f"n_urls >= {settings.min_support}"), parents, ["node", "level"]
    )
    is_alone = expr("n_urls = all_n_urls")
    return common.where(differs | is_alone).select(
        "node", "level", "segment", is_alone.alias("is_alone")
    )


def _extend_templates(
    shapes: DataFrame, settings: TemplateSettings
) -> MaterializedTable:
    """Extend every ``template`` from its ``depth`` through the level at which its node forks, or else to its end."""
    nodes = shapes.withColumn("node", unhex(md5(concat("host", "template"))))
    kept = store(_find_significant_branches(nodes, settings))
    # A flag for each level up to the last named one, so that a shape can look its levels up in constant time.
    lone = "sort_array(collect_list(if(is_alone, level, NULL)))"
    runs = kept.frame.groupBy("node").agg(
        *aliased_exprs(fork="min(if(is_alone, NULL, level))", lone=lone)
    )
    skipped = "array_repeat(false, at - coalesce(get(lone, i - 1), -1) - 1)"
    flags = f"flatten(transform(lone, (at, i) -> array_append({skipped}, true)))"
    ahead = join_lookup(
        nodes,
        store(runs.selectExpr("node", "fork", f"{flags} AS is_lone")),
        ["node"],
        "left",
    )
    forks = kept.narrowed(
        kept.frame.selectExpr("node", "level AS fork", "segment", "true AS is_named")
    )
    at_fork = ahead.withColumn("segment", expr("get(split(shape, '/'), fork)"))
    placed = join_lookup(at_fork, forks, ["node", "fork", "segment"], "left")
    keeps_name = "if(at = fork, is_named, get(is_lone, at))"
    labels = (
        f"transform(split(shape, '/'), (own, at) -> if({keeps_name}, '/' || own, '/*'))"
    )
    reached = "least(fork, n_levels)"
    added = f"array_join(slice({labels}, depth + 2, {reached} - depth), '')"
    longer = {"template": f"template || {added}", "depth": reached}
    grown = placed.withColumns(
        {name: expr(formula) for name, formula in longer.items()}
    )
    return store(grown.select(shapes.columns), n_open="count_if(depth < n_levels)")


def _learn_templates(urls: DataFrame, settings: TemplateSettings) -> MaterializedTable:
    """``host, shape, template, purity``. The purity is null where no page of the template has a label."""
    counts = count("*"), count("is_junk"), count_if("is_junk")
    counted = (
        urls.groupBy("host", "shape")
        .agg(*counts)
        .toDF("host", "shape", *_COUNT_COLUMNS)
    )
    start = aliased_exprs(
        template="''", depth="0", n_levels="size(split(shape, '/')) - 1"
    )
    grown = store(
        counted.select("*", *start),
        n_open="count(1)",
        rate="try_divide(sum(n_junk), sum(n_labelled))",
    )
    prior_junk = settings.prior_labels * (grown.measures["rate"] or 0.0)
    finished = [grown.frame]
    while grown.measures["n_open"]:
        grown = _extend_templates(grown.frame.where("depth < n_levels"), settings)
        finished.append(grown.frame)
    leaves = reduce(DataFrame.union, finished).where("depth = n_levels")

    purity = (col("n_junk") + prior_junk) / (col("n_labelled") + settings.prior_labels)
    labelled = _sum_counts(leaves, ["host", "template"]).where("n_labelled > 0")
    purities = store(labelled.select("host", "template", purity.alias("purity")))
    return store(
        join_lookup(
            leaves.select("host", "shape", "template"),
            purities,
            ["host", "template"],
            "left",
        )
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def fitting(rule: UrlRule) -> Column:
        fits_host = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
        outcome = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(fits_host & col("path").startswith(rule.path), outcome)

    ordered = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block"),
        reverse=True,
    )
    return coalesce(
        *map(fitting, ordered), lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """One row for each row of ``pages``: ``page_id, host, path, rule, verdict, template, purity``.

    ``pages`` needs ``page_id``, ``url`` and ``is_junk``, which is null for a page that hasn't been judged; other
    columns are ignored and repeated rows each count. A URL that is null or lacks ``://`` has an empty host and path.
    The longest fitting rule decides, and a block wins a tie. Without a rule, a URL is blocked if the purity of its
    template reaches the threshold. So where nothing is labelled, only rules block. URLs may have any length and
    depth, and an empty table gives an empty one.
    """
    require_columns(pages, "page_id", "url", "is_junk")
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_REGEX, group)
        for group in (1, 2)
    )
    parts = (
        ascii_lower(host).alias("host"),
        path.alias("path"),
        _normalize_path(path).alias("shape"),
    )
    urls = store(pages.select("page_id", *parts, col("is_junk").cast("boolean"))).frame
    judged = join_lookup(
        urls, _learn_templates(urls, settings), ["host", "shape"], "left"
    )
    rule = _match_longest_rule(rules)
    learned = when(col("purity") >= settings.block_purity, "block").otherwise("allow")
    verdict = coalesce(rule["verdict"], learned).alias("verdict")
    return judged.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "template",
        "purity",
    )
