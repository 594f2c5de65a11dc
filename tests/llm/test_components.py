"""Test connected components with and without graph contraction."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislewise.llm.components import components, merge_sets
from aislewise.sources.memory import create_local_df
from tests.compare import rows
from tests.llm.graphs import reachable_nodes


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_merge_sets_labels_each_set_with_its_smallest_member(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    expected = reachable_nodes(range(20), edges)
    assert merge_sets(np.arange(20), left, right).tolist() == [
        min(expected[n]) for n in range(20)
    ]


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_finds_chain_star_and_pair_components_regardless_of_task_size(
    spark, no_broadcast, links_per_task
):
    chain = [(node, node + 1) for node in range(300)]
    star = [(-1, node) for node in range(1000, 3000)]
    pairs = [(node, node + 1) for node in range(5000, 5100, 2)]
    edges = chain + star + pairs + pairs
    edges_df = create_local_df(
        spark, [*edges, (9000, 9000)], "left bigint, right bigint"
    )

    actual = rows(components(edges_df, links_per_task))
    expected = reachable_nodes({node for edge in edges for node in edge}, edges)
    assert sorted(node for node, _ in actual) == sorted(expected)
    assert all(component in expected[node] for node, component in actual)
    assert len({component for _, component in actual}) == 2 + len(pairs)
