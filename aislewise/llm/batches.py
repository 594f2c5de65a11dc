"""Helpers for running NumPy and Arrow code inside Spark tasks on batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate amount of text a task processes at once. A longer text gets its own slice.
_SLICE_BYTES = 2 << 20

# Per-row overhead added to the text size, which caps the row count in a slice of short texts.
_ROW_BYTES = 256

# A task's buffered output spills to a temporary file once it exceeds this size.
_HELD_BYTES = 32 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    transform: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in transform(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_spooled(
    df: DataFrame, transform: Callable[[Batches], Iterable[Sequence]], ddl: str
) -> DataFrame:
    """Apply ``map_batches``, buffering each task's output until it has read all its input.

    Use this for large outputs. Input and output share one socket, which can deadlock when the
    buffers in both directions are full.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def spool_output(batches: Batches) -> Iterator[list]:
        with SpooledTemporaryFile(_HELD_BYTES) as spool:
            with pa.ipc.new_stream(pa.PythonFile(spool, "w"), schema) as writer:
                for columns in transform(batches):
                    writer.write_batch(pa.record_batch(list(columns), schema=schema))
            spool.seek(0)
            for batch in pa.ipc.open_stream(pa.PythonFile(spool, "r")):
                yield batch.columns

    return map_batches(df, spool_output, ddl)


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    ddl: str,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Replace ``input_cols`` with the columns that ``func`` computes from them, row for row."""
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    passthrough_cols = [field.name for field in passthrough_fields]

    def transform(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            yield [
                *batch.select(passthrough_cols).columns,
                *func(*batch.select(list(input_cols)).columns),
            ]

    return map_batches(
        df, transform, StructType([*passthrough_fields, *StructType.fromDDL(ddl)])
    )


def slice_text_batches(batches: Batches, column: str = "text") -> Batches:
    """Split batches into slices of bounded text size. Individual texts are never split."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for row_slice in slice_by_budget(row_sizes, _SLICE_BYTES):
            yield batch[row_slice]


def align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch input sorted by numeric ``keys`` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        key_arrays = [combined[key].to_numpy() for key in keys]
        last_group_start = int(
            np.any([array != array[-1:] for array in key_arrays], axis=0).sum()
        )
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``. An oversized item gets its own slice."""
    cum_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_costs, cum_costs[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, stop)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and per-row ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from a byte buffer and row offsets, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a text column's concatenated UTF-8 bytes and row offsets, treating nulls as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
