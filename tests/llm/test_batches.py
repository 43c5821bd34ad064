"""Test that slicing Arrow batches preserves all rows and never splits a group."""

import itertools

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm.batches import slice_on_group_boundaries


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3)).map(sorted), st.integers(1, 5))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    slices = [
        batch["key"].to_pylist() for batch in slice_on_group_boundaries(batches, "key")
    ]
    assert list(itertools.chain.from_iterable(slices)) == keys
    assert all(prev[-1] < curr[0] for prev, curr in itertools.pairwise(slices))
