"""Main-text extraction (boilerplate removal) for web pages.

A boosted-tree classifier predicts the log-odds that each DOM node contains main text. Decoding then selects the
highest-scoring set of nodes in which every selected node's parent is also selected. As a result, a high-scoring
paragraph inside a comment section is dropped with that section, while a low-scoring wrapper is kept if it contains
the article. Each task processes its pages independently, so no shuffle is needed.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from hazardloom.errors import DataValidationError, require_columns
from hazardloom.llm.batches import map_text_batches, to_python_strings
from hazardloom.llm.boosting import BoostedTrees, fit_boosted_trees
from hazardloom.llm.dom import parse_pages
from hazardloom.llm.dom_features import compute_node_features
from hazardloom.llm.page_examples import generate_training_pages

BLOCK_SEPARATOR = "\n\n"


def _fit_node_classifier(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    """Fit the classifier. A node is positive if a text run in its subtree is a main-text block or a fragment of one."""
    forest = parse_pages([html for html, _ in examples])
    target_blocks = [
        {" ".join(block.split()) for block in text.split(BLOCK_SEPARATOR)} - {""}
        for _, text in examples
    ]
    page_indices = np.cumsum(np.array(forest.parents) < 0) - 1
    is_main = [
        text in target_blocks[page_index]
        for text, page_index in zip(forest.texts, page_indices, strict=True)
    ]
    for node in {
        fragment
        for continuation in forest.glue
        for fragment in (continuation - 1, continuation)
    }:
        is_main[node] = any(
            forest.texts[node] in block for block in target_blocks[page_indices[node]]
        )
    main_cumsum = np.cumsum([0, *is_main])
    return fit_boosted_trees(
        compute_node_features(forest), main_cumsum[forest.ends] > main_cumsum[:-1]
    )


def fit_extractor(training_df: DataFrame, max_pages: int = 2_000) -> BoostedTrees:
    """Fit an extractor on each page's ``html`` and main ``text``, whose blocks are separated by blank lines.

    Rows with a null in either column are dropped. Up to ``max_pages`` rows are sampled by hash and collected to the driver.
    """
    require_columns(training_df, "html", "text")
    examples = (
        training_df.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html", "text"))
        .limit(max_pages)
        .collect()
    )
    if not examples:
        raise DataValidationError("There is no labelled page to learn from.")
    return _fit_node_classifier(examples)


@functools.cache
def starter_extractor() -> BoostedTrees:
    """Return the default model, trained on synthetic pages with common article layouts."""
    return _fit_node_classifier(generate_training_pages())


def decode(parents: Sequence[int], log_odds: np.ndarray) -> list[bool]:
    """Return the node mask that maximises total log-odds, subject to every selected node's parent being selected.

    Parents must precede their children, and roots have parent -1. Subtrees without a positive score are pruned.
    """
    # The extra last entry is a sentinel that acts as the parent of all roots.
    subtree_scores = [*log_odds.tolist(), 0.0]
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask = [True] * len(subtree_scores)
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[parent] and subtree_scores[node] > 0
    return keep_mask[:-1]


def predict_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    forest = parse_pages(pages)
    keep_mask = decode(forest.parents, model.log_odds(compute_node_features(forest)))
    parts_by_page: list[list[str]] = []
    # Separator between the previous kept text run and the next one, or None if they are in different blocks.
    separator = None
    for node, (parent, text, is_kept) in enumerate(
        zip(forest.parents, forest.texts, keep_mask, strict=True)
    ):
        separator = (
            separator or forest.glue[node]
            if separator is not None and node in forest.glue
            else None
        )
        if parent < 0:
            parts_by_page.append([])
        elif is_kept and text:
            parts_by_page[-1] += [
                BLOCK_SEPARATOR if separator is None else separator,
                text,
            ]
            separator = ""
    return ["".join(parts[1:]) for parts in parts_by_page]


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted article ``text`` for each row of ``pages``, including duplicates.

    Text blocks appear in document order, separated by blank lines, with entities decoded and whitespace collapsed.
    Menus, banners, footers, sidebars, notices, ads, forms and user comments are removed. A null or empty ``html``, or a
    page with no article, produces an empty string. Very large, deeply nested and malformed pages are all supported.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    extractor = model or starter_extractor()
    return map_text_batches(
        pages,
        ["page_id", "url"],
        "html",
        lambda batch: (predict_main_texts(to_python_strings(batch), extractor),),
        "text string",
    )
