"""Test connected components on graph shapes that are worst cases for naive algorithms."""

from __future__ import annotations

import random
from itertools import pairwise
from unittest import mock

import pytest

from orderlift.operators import components
from tests.compare import assert_same_rows
from tests.support import table


@pytest.mark.usefixtures("as_if_large")
def test_converges_in_few_iterations_on_long_chains_hubs_and_cycles(spark, monkeypatch):
    shuffled_nodes = random.Random(7).sample(range(1000, 1500), 500)
    groups = [range(500), shuffled_nodes, range(2000, 3000), range(4000, 4003)]
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *((2999, leaf) for leaf in groups[2]),
        *[(4000, 4001), (4001, 4002), (4002, 4000), (4001, 4000)],
        *[(5000, 5000), (5001, None)],
    ]
    star_steps_spy = mock.Mock(wraps=components._star_steps)
    monkeypatch.setattr(components, "_star_steps", star_steps_spy)

    components_df = components.connected_components(
        table(spark, edges, "a int, b int"), "a", "b"
    )
    assert_same_rows(
        components_df, [(node, min(group)) for group in groups for node in group]
    )
    assert star_steps_spy.call_count <= 12
