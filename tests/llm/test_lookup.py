"""Tests for the broadcast key index, using a dict as the reference."""

import numpy as np
import pytest

from rankshelf.llm.lookup import KeyIndex


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_lookup_returns_key_position_or_minus_one_if_missing(size):
    rng = np.random.default_rng(0)
    keys = rng.permutation(
        np.concatenate(
            [rng.integers(-(2**63), 2**63 - 1, 60_000), np.arange(-500, 500) << 50]
        )
    )
    positions = {key: position for position, key in enumerate(keys[:size].tolist())}
    assert KeyIndex(keys[:size]).places(keys).tolist() == [
        positions.get(key, -1) for key in keys.tolist()
    ]
