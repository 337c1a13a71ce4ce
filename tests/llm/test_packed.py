"""Packed arrays: they come back unchanged, and take few bytes."""

from __future__ import annotations

import numpy as np
import pytest

from epiframe.llm.packed import packed, packed_sorted, range_cuts, sorted_distinct, unpacked, unpacked_sorted


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_round_trip(size):
    rng = np.random.default_rng(3)
    hashes = sorted_distinct(rng.integers(0, 1 << 64, size, np.uint64, endpoint=False))
    counts = rng.geometric(0.5, size).astype(np.int64)
    assert unpacked_sorted(packed_sorted(hashes)).tolist() == hashes.tolist()
    assert unpacked(packed(counts), np.int64).tolist() == counts.tolist()
    parts, cuts = range_cuts(hashes, 7)
    assert [int(h) * 7 >> 64 for h in hashes] == np.repeat(parts, np.diff(cuts)).tolist()
    if size > 1:
        assert len(packed_sorted(hashes)) < 6.8 * size and len(packed(counts)) < size
