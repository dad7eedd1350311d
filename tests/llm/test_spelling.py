"""Test spelling variant grouping against brute-force pairwise comparison. All words and misspellings are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazardloom.llm.bit_slices import PositionBitsets
from hazardloom.llm.spelling import (
    BLOCK_WORDS,
    count_words,
    group_variants,
    extract_words,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    session_without_broadcast_joins,
)

VOCABULARY_SCHEMA = "word string, n long"


def is_one_edit_apart(left, right):
    prefix_len = len(os.path.commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left != right and (left[1:] in (right, right[1:]) or right[1:] == left)


def brute_force_variants(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 10 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, preferred_forms.get(word), root, n, len(
            neighbours[word]
        ), counts.get(preferred_forms.get(word))


@settings(deadline=None)
@given(
    st.lists(
        st.text("abé🙂", min_size=4, max_size=5), min_size=1, max_size=200, unique=True
    )
)
def test_bitsets_find_each_neighbour_pair_once_per_direction(words):
    bounds = (np.full(len(words), value) for value in (0, len(words), 0, 4))
    actual = zip(*PositionBitsets(pa.array(words), 4).neighbours(*bounds), strict=True)
    pairs = product(enumerate(words), repeat=2)
    assert sorted(actual) == [
        (i, j)
        for (i, left), (j, right) in pairs
        if len(left + right) < 10 and is_one_edit_apart(left, right)
    ]


@pytest.mark.parametrize(
    "block_words", [BLOCK_WORDS, 5], ids=["whole blocks", "halved blocks"]
)
def test_forms_and_roots_match_brute_force(spark, block_words):
    rng = random.Random(1)
    words = ["".join(rng.choices("abÿ東", k=rng.randint(1, 6))) for _ in range(500)]
    # A third of the words share a prefix that covers their first half.
    words += [
        "sharedstem" + "".join(rng.choices("ab", k=rng.randint(7, 9)))
        for _ in range(250)
    ]
    rows = [(word, rng.choice((1, 2, 10, 20, 200, 2000))) for word in words]
    rows += [("chain" + "s" * step, 10**step) for step in range(12)]
    rows += [("x" * 3000, 20), ("x" * 3001, 2), ("x" * 1500 + "y" + "x" * 1499, 3)]
    rows += [("tie", 1), ("tiz", 10), ("tié", 10)]
    counts = Counter()
    for word, n in rows:
        counts[word] += n
    session = (
        spark if block_words == BLOCK_WORDS else session_without_broadcast_joins(spark)
    )
    vocabulary_df = documents(
        session,
        [*rows, (None, 5), ("", 5), ("uncounted", None), ("unseen", 0)],
        VOCABULARY_SCHEMA,
    )
    assert collect_row_counts(
        group_variants(vocabulary_df, block_words=block_words), "*"
    ) == Counter(brute_force_variants(dict(counts)))


def test_word_counts_cover_full_texts_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "Élément élément×Élément ELEMENT-element 3elements",
        "short " * 50_000 + "elements",
    ]
    word_counts_df = count_words(
        extract_words(documents(spark, [(None, text) for text in texts]))
    )
    assert dict(word_counts_df.collect()) == {
        "x" * 5000: 2,
        "element": 2,
        "elements": 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert group_variants(count_words(extract_words(documents(spark, [])))).count() == 0
