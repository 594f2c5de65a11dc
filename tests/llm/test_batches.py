"""Test that tasks with large outputs consume all input before emitting results."""

from unittest.mock import Mock

import pyarrow as pa
import pytest

from aislewise.llm import batches


@pytest.mark.parametrize("held_bytes", [1, 1 << 20])
@pytest.mark.parametrize("size", [0, 3])
def test_map_spooled_consumes_all_input_before_yielding(
    spark, monkeypatch, held_bytes, size
):
    monkeypatch.setattr(batches, "_HELD_BYTES", held_bytes)
    input_batches = [
        pa.record_batch({"word": ["a" * length, None]}) for length in range(size)
    ]
    mock_df, input_iter = Mock(), iter(input_batches)
    batches.map_spooled(
        mock_df, lambda inputs: (batch.columns for batch in inputs), "word string"
    )
    output_batches = []
    for batch in mock_df.mapInArrow.call_args.args[0](input_iter):
        assert next(input_iter, None) is None
        output_batches.append(batch)
    assert output_batches == input_batches
