"""Tests for partitioning a block's keys across the shards that count them."""

from __future__ import annotations

import numpy as np
import pytest

from ebbwatch.llm import blocks
from ebbwatch.llm.arrays import unpack_binary


@pytest.mark.parametrize("n_shards", [1, 3, 8, 2**30])
def test_each_key_is_routed_to_exactly_one_shard(n_shards):
    keys = np.array([0, 1, 2**63, 2**64 - 2, 2**64 - 1], np.uint64)
    counts = np.array([0, 254, 255, 10**12, 1])
    requests = blocks._build_count_requests(7, keys, counts, n_shards)
    assert requests["shard"].to_pylist() == sorted({0, n_shards // 2, n_shards - 1})
    assert unpack_binary(requests["keys"], np.uint64)[0].tolist() == keys.tolist()
    assert blocks._unpack_counts(requests).tolist() == counts.tolist()


def test_empty_block_produces_no_requests():
    assert not len(
        blocks._build_count_requests(
            7, np.empty(0, np.uint64), np.empty(0, np.int64), 8
        )
    )
