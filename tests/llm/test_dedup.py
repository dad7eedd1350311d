"""Test exact, near-duplicate and substring deduplication against brute-force references."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazardloom.llm.anchors import find_pieces
from hazardloom.llm.components import connected_components
from hazardloom.llm.deep_shallow import build_suffix_array
from hazardloom.llm.exact_dedup import (
    BUCKET_BYTES,
    drop_copies,
    find_duplicate_indices,
    mark_copies,
)
from hazardloom.llm.near_dedup import (
    SimilaritySettings,
    _SimilarityJoin,
    find_id_collisions,
    drop_near_duplicates,
    near_duplicate_components,
    near_duplicate_links,
    resolve_id_collisions,
)
from hazardloom.llm.outlines import (
    split_into_parts,
    outline_part,
    pair_summaries,
    find_candidate_part_pairs,
)
from hazardloom.llm.signature_tree import build_tree, make_leaves, find_similar_pairs
from hazardloom.llm.suffix_dedup import PIECES_PER_TASK, remove_repeats
from hazardloom.plans.scratch import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    prose,
    session_without_broadcast_joins,
    split_words,
)


def test_fingerprint_collisions_are_resolved_by_content():
    texts = ["a", "b", "a", "", "c", "b", ""]
    canonical_indices = find_duplicate_indices(pa.array(texts), np.full(len(texts), -7))
    assert [texts[i] for i in canonical_indices] == texts and len(
        set(canonical_indices)
    ) == 4


@pytest.mark.parametrize(
    "bucket_bytes", [BUCKET_BYTES, 1500], ids=["in memory", "spilled"]
)
def test_exact_dedup_keeps_largest_id(spark, bucket_bytes):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[prose(0, 40)] * 300,
        *(prose(i % 70, 20) for i in range(100)),
    ]
    texts += [prose(1, 200) * 1000 + suffix for suffix in "aab"]
    rows = [
        *enumerate(texts),
        (900, "twice"),
        (900, "twice"),
        (900, "same id"),
        (None, "one"),
        (None, "no id"),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    ranked = [
        sorted(ids, key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        for ids in ids_by_text.values()
    ]
    expected = Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked
        for rank, doc_id in enumerate(ids)
    )

    docs_df = documents(session_without_broadcast_joins(spark), rows)
    assert (
        collect_row_counts(mark_copies(docs_df, bucket_bytes=bucket_bytes), "*")
        == expected
    )
    deduped_df = drop_copies(docs_df, bucket_bytes=bucket_bytes)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        (ids[0], text) for ids, text in zip(ranked, ids_by_text, strict=True)
    )


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    )


def make_near_duplicates():
    """Generate clusters near the similarity threshold, a chain with dissimilar ends, and texts sharing only a passage."""
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE two", "É", "é"]

    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
        return " ".join(words[: len(words) - rng.randrange(3)])

    for seed, (n_words, n_copies, max_edits) in enumerate(
        [(90, 150, 3), (30, 30, 1), (400, 10, 9), (9, 10, 0)]
    ):
        texts += [
            apply_random_edits(prose(seed, n_words), rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    chain = prose(7, 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{prose(8, 80)} {prose(100 + i, 4 + i)}" for i in range(20)]
    texts += [prose(9, 20_000), apply_random_edits(prose(9, 20_000), 50)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def brute_force_links(rows, similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    jaccard_by_pair = {
        (left, right): Fraction(
            n_shared, len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        )
        for left, right in combinations(shingle_sets, 2)
        if (n_shared := len(shingle_sets[left] & shingle_sets[right]))
    }
    return shingle_sets, {
        pair: jaccard
        for pair, jaccard in jaccard_by_pair.items()
        if jaccard >= similarity.ratio
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(),
        SimilaritySettings(4, 0.85),
        SimilaritySettings(4, 0.85, 500),
    ],
    ids=str,
)
def test_components_match_brute_force(spark, similarity):
    rows = make_near_duplicates()
    shingle_sets, links = brute_force_links(rows, similarity)
    component_ids = find_connected_components(shingle_sets, links)
    components_df = near_duplicate_components(
        documents(session_without_broadcast_joins(spark), rows), similarity
    )
    assert collect_row_counts(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == Counter(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def test_splitting_blocks_into_parts_preserves_all_links(spark):
    rows = make_near_duplicates()
    similarity = SimilaritySettings(4, 0.85, 500)
    set_id_by_doc = dict(
        near_duplicate_components(documents(spark, rows), SimilaritySettings(4, 1))
        .select("doc_id", "set_id")
        .collect()
    )
    _, links = brute_force_links(rows, similarity)
    expected = {
        (*sorted(map(set_id_by_doc.get, pair)), float(jaccard))
        for pair, jaccard in links.items()
        if jaccard < 1
    }
    assert collect_row_counts(
        near_duplicate_links(documents(spark, rows), similarity), "*"
    ) == Counter(expected)


def test_near_dedup_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        (2, " ".join(words)),
        (3, " ".join(words[:12])),
        (4, None),
        (5, ""),
        (6, "twice"),
        (6, "twice"),
        (None, "no id"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_row_counts(
        deduped_df, "doc_id"
    ) == Counter([(2,), (4,), (5,), (6,), (None,)])


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=1, max_size=25),
    st.integers(1, 10),
)
def test_signature_tree_finds_all_similar_pairs(sets, tenths):
    threshold = Fraction(tenths, 10)
    tree = build_tree(make_leaves(pa.array(map(list, sets))), threshold)
    pairs = combinations(range(len(sets)), 2)
    expected = [
        [i, j]
        for i, j in pairs
        if Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j])) >= threshold
    ]
    assert (
        sorted(sorted(pair) for *pair, _ in find_similar_pairs(tree, tree, threshold))
        == expected
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.lists(st.frozensets(st.integers(0, 8), min_size=1), min_size=1, max_size=3),
        min_size=2,
        max_size=6,
    ),
    st.integers(1, 10),
)
def test_part_pruning_has_no_false_negatives_with_bit_collisions(parts, tenths):
    threshold = Fraction(tenths, 10)
    rows = [
        [
            {
                "block": 0,
                "part": part_id,
                "is_open": True,
                "shingles": [(x << 40) + x % 6 for x in shingle_set],
            }
            for shingle_set in sets
        ]
        for part_id, sets in enumerate(parts)
    ]
    summaries = pa.concat_tables(
        outline_part(pa.Table.from_pylist(part)) for part in rows
    )
    candidate_pairs = pair_summaries(
        threshold, summaries.append_column("shelf", [[0] * len(parts)])
    ).to_pylist()
    assert {(row["low_part"], row["high_part"]) for row in candidate_pairs} >= {
        (i, j)
        for i, j in combinations(range(len(parts)), 2)
        if any(
            Fraction(len(left & right), len(left | right)) >= threshold
            for left in parts[i]
            for right in parts[j]
        )
    }


def test_prunes_most_part_pairs_of_templated_block_regardless_of_batch_size(spark):
    rng = random.Random(5)
    templates = [[rng.getrandbits(63) for _ in range(30)] for _ in range(18)]
    rows = [
        (set_id, sorted(sum(chosen, [])))
        for set_id, chosen in enumerate(combinations(templates, 3))
    ]
    sets_df = create_small_table(spark, rows, "set_id long, shingles array<long>")
    members_df = sets_df.selectExpr(
        "0L AS block", "set_id", "1 AS weight", "set_id % 5 > 0 AS is_open"
    )
    parts_df = split_into_parts(members_df, sets_df, 16).frame
    part_sizes = collect_row_counts(parts_df, "part")
    assert part_sizes.total() == len(rows) and max(part_sizes.values()) == 16

    unbatched, batched = (
        collect_row_counts(
            find_candidate_part_pairs(
                parts_df.join(sets_df, "set_id"), Fraction(4, 5), size
            ),
            "*",
        )
        for size in (1000, 7)
    )
    assert unbatched == batched and len(unbatched) < math.comb(len(part_sizes), 2) / 2


def test_components_match_brute_force_on_templated_texts(spark):
    rng = random.Random(8)
    similarity = SimilaritySettings(4, 0.85, 500)
    templates = [prose(300 + i, rng.choice([8, 40])) for i in range(14)]
    rows = [(i, " ".join(rng.sample(templates, 5))) for i in range(500)]
    shingle_sets, links = brute_force_links(rows, similarity)
    components_df = near_duplicate_components(documents(spark, rows), similarity)
    assert links and dict(
        components_df.select("doc_id", "component_id").collect()
    ) == find_connected_components(shingle_sets, links)


def test_components_match_brute_force_with_high_frequency_shingles(spark):
    rows = [(i, f"a b c d e f g h w{i % 90} v{i}") for i in range(200)]
    similarity = SimilaritySettings(2, 0.8)
    shingle_sets, links = brute_force_links(rows, similarity)
    components_df = near_duplicate_components(
        documents(session_without_broadcast_joins(spark), rows), similarity
    )
    assert links and dict(
        components_df.select("doc_id", "component_id").collect()
    ) == find_connected_components(shingle_sets, links)


def test_set_id_collisions_fall_back_to_spare_id(spark):
    rows = [(1, 7, 70), (2, 7, 70), (3, 7, 71), (4, 8, 80), (5, 8, 80)]
    sets_df = create_small_table(spark, rows, "doc_id long, set_id long, spare_id long")
    assert dict(
        resolve_id_collisions(sets_df, find_id_collisions(sets_df)).collect()
    ) == {1: 70, 2: 70, 3: 71, 4: 8, 5: 8}


def test_path_and_star_graphs_form_two_components(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((200, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    roots_df = connected_components(
        create_small_table(spark, edges, "one long, other long")
    ).frame
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 200], 100
    )


@settings(deadline=None)
@given(st.text("ab\x00", max_size=120), st.sampled_from([0, 8, 32]))
def test_deep_shallow_sort_builds_suffix_and_lcp_arrays(text, shallow_depth):
    suffixes = [
        (text * 2).encode()[start : start + 70] for start in range(2 * len(text) + 1)
    ]
    suffix_array, lcp = build_suffix_array(suffixes, shallow_depth)
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[index] for index in suffix_array] == sorted_suffixes and sorted(
        suffix_array
    ) == list(range(len(suffixes)))
    assert lcp == [
        0,
        *(
            len(os.path.commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:], strict=False)
        ),
    ]


def brute_force_span_dedup(rows, window):
    """Yield each row's id, size in bytes, removed span boundaries and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        is_removed = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                is_removed[pos : pos + window] = True
        boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        yield doc_id, len(text), tuple(boundaries), np.frombuffer(text, np.uint8)[
            ~is_removed
        ].tobytes()


def passages(window):
    """Generate rows with repeats of lengths near ``window``, periodic text, and one passage in many contexts."""
    rng = random.Random(window)
    texts = list(EDGE_CASE_TEXTS)
    for delta in range(-2, 6):
        shared = (
            prose(delta + 9, window)
            .encode("ascii", "ignore")
            .decode()[: window + delta]
        )
        texts += [
            f"{prose(100 + delta, 9)}<{shared}>",
            f"[{shared}]{prose(200 + delta, 9)}",
        ]
    for pattern in ("b", "ab ", "the cat é ", prose(5, window // 12)):
        texts += [
            f"{rng.random()}{pattern * (length // len(pattern))}{rng.random()}"
            for length in (window - 9, window + 9, 4 * window)
        ]
    common = prose(6, window // 4)
    texts += [
        "".join(rng.choices("xy", k=6))
        + common[rng.randrange(window // 2) :]
        + "".join(rng.choices("xy", k=6))
        for _ in range(30)
    ]
    core = prose(7, window)[: window * 3 // 4]
    texts += [
        ("x" * rng.randrange(window // 4)).join(
            [str(i), core, "y" * rng.randrange(window // 8)]
        )
        for i in range(20)
    ]
    texts += [f"{prose(8, window)} {prose(30, 12_000)} {prose(8, window)}"]
    return [
        *enumerate(texts),
        (900, prose(40, window)),
        (900, prose(40, window)),
        (900, prose(41, window)),
        (None, common),
    ]


@pytest.mark.parametrize(
    ("window", "task_pieces"),
    [(400, PIECES_PER_TASK), (400, 16), (40, PIECES_PER_TASK), (64, 24)],
)
def test_removed_spans_match_brute_force(spark, window, task_pieces):
    rows = passages(window)
    result = remove_repeats(
        documents(session_without_broadcast_joins(spark), rows),
        window,
        task_pieces=task_pieces,
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, sum(row.removed, ()), bytes(row.kept))
        for row in result
    )
    assert actual == Counter(brute_force_span_dedup(rows, window))


@pytest.mark.parametrize("is_large", [False, True])
def test_shorter_repeats_are_reported_but_not_removed(spark, is_large):
    rows = [*passages(200), *((-doc_id, text) for doc_id, text in passages(400)[8:30])]
    docs_df = documents(
        session_without_broadcast_joins(spark) if is_large else spark, rows
    )
    result = remove_repeats(docs_df, 400, notice_window=200).collect()
    removed = Counter(
        (row.doc_id, row.n_bytes, sum(row.removed, ()), bytes(row.kept))
        for row in result
    )
    assert removed == Counter(brute_force_span_dedup(rows, 400))

    expected = Counter()
    for (doc_id, text), (_, _, boundaries, _) in zip(
        rows, brute_force_span_dedup(rows, 200), strict=True
    ):
        spans = zip(boundaries[::2], boundaries[1::2], strict=True)
        expected[
            doc_id,
            *(
                (start, stop, len(text.encode()[start:stop].split()))
                for start, stop in spans
            ),
        ] += 1
    assert Counter((row.doc_id, *map(tuple, row.noticed)) for row in result) == expected


def test_periodic_text_yields_fewer_pieces_than_prose():
    n_periodic, n_prose = (
        find_pieces(pa.array(["be " * 30_000, prose(1, 12_000)]), 400)
        .value_lengths()
        .to_pylist()
    )
    assert n_periodic < 20 < n_prose < 1000


@pytest.mark.parametrize(
    "operator",
    [
        mark_copies,
        drop_copies,
        drop_near_duplicates,
        near_duplicate_links,
        remove_repeats,
    ],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_parts_are_full_regardless_of_shuffle_partition_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "23")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sets_df = session.range(120).selectExpr(
        "id AS set_id", "array(xxhash64(id)) AS shingles"
    )
    members_df = sets_df.selectExpr(
        "0L AS block", "set_id", "1 AS weight", "set_id < 40 AS is_open"
    )
    assert (
        list(
            collect_row_counts(
                split_into_parts(members_df, sets_df, 40).frame, "part", "is_open"
            ).values()
        )
        == [40] * 3
    )


def test_prunes_large_below_threshold_group_before_shuffling_shingles(spark):
    def make_edited_text(doc_id, positions):
        return " ".join(
            f"edit{doc_id}" if pos in positions else f"w{pos}" for pos in range(100)
        )

    rows = [(i, make_edited_text(i, range(5 + i % 25, 95, 30))) for i in range(150)]
    rows += [
        (200, make_edited_text(200, ())),
        (201, make_edited_text(201, (50,))),
        (202, make_edited_text(202, (7,))),
    ]
    docs_df = documents(spark, rows)
    similarity = SimilaritySettings(4, 0.85, 500)
    assert (
        len(
            collect_row_counts(
                _SimilarityJoin(docs_df, similarity).members.frame, "set_id"
            )
        )
        == 3
    )
    actual = dict(
        near_duplicate_components(docs_df, similarity)
        .select("doc_id", "component_id")
        .collect()
    )
    assert actual == find_connected_components(*brute_force_links(rows, similarity))
