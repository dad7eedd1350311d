"""Tests for Python worker memory usage while packing, reading and processing rows."""

from __future__ import annotations

import re
import subprocess
import sys
import tracemalloc
import weakref
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import hazardloom as hl
from hazardloom.kernels.block import Block, to_matrix
from hazardloom.operators.concordance import (
    concordance,
    assign_counting_tasks,
    select_scored_points,
)
from hazardloom.plans.blocks import Blocks, _Layout, select_block_columns
from hazardloom.plans.payloads import binary_views
from hazardloom.plans.slices import with_group_hash
from hazardloom.plans.workers import with_memory_release
from tests import brute_force
from tests.test_large_fits import joined, session_with_limits


def measure_in_subprocess(measure: Callable[[], float]) -> float:
    """Run ``measure`` in a subprocess so that allocations by concurrent tests don't affect the result."""
    script = f"from {__name__} import {measure.__name__} as measure; print(measure())"
    return float(
        subprocess.check_output(
            [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
        )
    )


def tied_batch(seed: int) -> pa.RecordBatch:
    """Build a batch of 1,000 rows with the same duration and 100 features each."""
    rng = np.random.default_rng(seed)
    features, labels = (
        pa.FixedSizeListArray.from_arrays(rng.random(1000 * width), width)
        for width in (100, 1)
    )
    scalar_cols = {
        "duration": np.ones(1000),
        "event": rng.integers(0, 2, 1000),
        "draw": rng.integers(0, 2**60, 1000),
    }
    return pa.record_batch(
        {
            **scalar_cols,
            "features": features,
            "labels": labels,
            "part": np.zeros(1000, int),
        }
    )


def copies_held_in_packing() -> float:
    tracemalloc.start()
    assert len(list(_Layout(1, {0: (0, 1)}).pack(map(tied_batch, range(40))))) == 2
    return tracemalloc.get_traced_memory()[1] / (40 * 1000 * 100 * 8)


def test_packing_holds_one_copy_of_features():
    assert measure_in_subprocess(copies_held_in_packing) < 1.5


def get_rss_bytes(field: str = "VmRSS") -> int:
    """Return the resident set size. Unlike ``tracemalloc``, this includes freed memory not yet returned to the OS."""
    return 1024 * int(
        re.search(rf"{field}:\s+(\d+)", Path("/proc/self/status").read_text())[1]
    )


def copies_resident_over_several_packings() -> float:
    Block.from_batches([tied_batch(0)])
    baseline_rss = get_rss_bytes()
    for n_batches in (35, 38, 50, 36, 50):
        assert Block.from_batches(map(tied_batch, range(n_batches))).features.shape == (
            1000 * n_batches,
            100,
        )
    return (get_rss_bytes("VmHWM") - baseline_rss) / (50 * 1000 * 100 * 8)


def test_reused_worker_peak_memory_stays_near_one_block():
    assert measure_in_subprocess(copies_resident_over_several_packings) < 1.3


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()], ids=str)
def test_binary_views_are_zero_copy(kind):
    column = pa.array([b"ab", b"cde", b"", b"f"], kind)[1:]
    views = list(binary_views(column))
    assert [view.to_pybytes() for view in views] == [b"cde", b"", b"f"]
    assert views[0].address == column.buffers()[2].address + 2


def test_ungrouped_concordance_is_split_into_block_sized_tasks(spark):
    data = brute_force.simulate_survival_data(1500, [0.5], tie_share=0.0)
    df = session_with_limits(spark, max_block_bytes=200 * 16 * 8).createDataFrame(data)
    points = with_group_hash(
        select_scored_points(df, (), "x0", "duration", "event").selectExpr(
            "*", "1L AS _weight"
        ),
        (),
    )
    assert (
        max(
            size
            for _, size in assign_counting_tasks(points, (), 1500)
            .groupBy("_task")
            .count()
            .collect()
        )
        < 400
    )
    assert concordance(df, "x0").first().c_index == pytest.approx(
        brute_force.c_index(data, data.x0), abs=1e-12
    )


def megabytes_kept_after_tasks() -> float:
    def sum_squares(batches):
        return (
            pa.record_batch({"total": [np.square(batch["x"].to_numpy()).sum()]})
            for batch in batches
        )

    def run_task(n_values: int) -> list:
        batches = (pa.record_batch({"x": np.ones(n)}) for n in [n_values])
        return [
            batch["total"][0].as_py()
            for batch in with_memory_release(sum_squares)(batches)
        ]

    run_task(1)
    baseline_rss = get_rss_bytes()
    for n_values in (4_000_000, 1_500_000, 1_500_000):
        assert run_task(n_values) == [n_values]
    return (get_rss_bytes() - baseline_rss) / 1e6


def test_worker_releases_memory_after_large_task():
    assert measure_in_subprocess(megabytes_kept_after_tasks) < 5


def make_wide_batch() -> pa.RecordBatch:
    """Build a batch of 10,000 rows and 200 features, with a null in every fifth row."""
    values = np.arange(2_000_000.0)
    row_ids = np.arange(10_000)
    features = pa.FixedSizeListArray.from_arrays(
        pa.array(values, mask=values % 1000 == 0), 200
    )
    labels = pa.FixedSizeListArray.from_arrays(np.zeros(10_000), 1)
    scalar_cols = {"duration": -1.0 * row_ids, "event": row_ids % 2, "draw": row_ids}
    return pa.record_batch({**scalar_cols, "features": features, "labels": labels})


def share_of_a_wide_batch_copied_at_once() -> float:
    batch, pool = make_wide_batch(), pa.proxy_memory_pool(
        original_pool := pa.default_memory_pool()
    )
    pa.set_memory_pool(pool)
    tracemalloc.start()
    features = Block.from_batches([batch]).features
    peak_ratio = (
        pool.max_memory() + tracemalloc.get_traced_memory()[1]
    ) / features.nbytes
    pa.set_memory_pool(original_pool)
    np.testing.assert_array_equal(features, to_matrix(batch["features"]))
    return peak_ratio


def test_wide_rows_with_nulls_are_packed_in_chunks():
    assert measure_in_subprocess(share_of_a_wide_batch_copied_at_once) < 0.5


def test_largest_block_stays_near_size_limit(spark):
    subjects = session_with_limits(spark, max_block_bytes=4000 * 16 * 8).range(
        0, 160_000, 1, 4
    )
    df = subjects.selectExpr(
        "id",
        "double(abs(hash(id))) AS duration",
        "id % 2 AS event",
        "array(1d) AS features",
    )
    with Blocks.by_time(select_block_columns(df, "id"), 1) as blocks:
        sizes = blocks.reduce(lambda block: [len(block.event)], joined)
    assert sum(sizes) == 160_000 and max(sizes) < 1.12 * 4000


def test_packing_releases_each_batch_before_reading_the_next():
    live_batches = weakref.WeakValueDictionary()
    live_counts = []

    def make_tracked_batch(seed: int) -> pa.RecordBatch:
        live_counts.append(len(live_batches))
        return live_batches.setdefault(seed, tied_batch(seed))

    for packed in _Layout(1).pack(map(make_tracked_batch, range(4))):
        live_counts.append(len(live_batches))
        assert len(packed["features"][0].as_py()) == 4 * 1000 * 100 * 8
    assert live_counts == [0] * 5
