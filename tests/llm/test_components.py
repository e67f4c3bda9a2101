"""Connected components against repeated merging in plain Python."""

from __future__ import annotations

import random

import pytest

from chartlake.llm.components import connected_components

_pick = random.Random(3)
_path = _pick.sample(range(60), 60)


@pytest.mark.parametrize("links", [
    [*zip(_path, _path[1:], strict=False), (7, 7), (None, 3)],
    [*((_pick.randrange(300), _pick.randrange(300)) for _ in range(170)), (5, 900), (900, 5)],
    [],
], ids=["long path", "many components", "empty"])
def test_smallest_reachable_node(spark, links):
    links = [(a, b) for a, b in links]
    smallest = {x: x for a, b in links if a is not None and b is not None and a != b for x in (a, b)}
    for _ in smallest:
        for a, b in links:
            if a in smallest and b in smallest:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = [tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()]
    assert sorted(found) == sorted(smallest.items())
