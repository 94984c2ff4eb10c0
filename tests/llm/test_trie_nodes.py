"""How often the near-duplicate join copies a fingerprint."""

from __future__ import annotations

import pytest

from tillstar.llm.simhash import _near_nodes, largest_node


@pytest.mark.parametrize("prints", [10**5, 10**7, 10**9])
def test_fingerprints_are_copied_at_most_forty_times(prints):
    depth = 0
    while prints / 2**depth > largest_node(prints):
        depth += 4
    _, near = _near_nodes([(depth, prefix) for prefix in range(2**depth)], distance=2)
    # A pair of different nodes receives the fingerprints of both.
    copies = sum(1 if other == node else 2 for node, others in enumerate(near) for other in others.tolist()) / 2**depth
    assert copies <= 40
    assert prints / 2**depth <= 1 << 24
