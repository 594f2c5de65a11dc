"""Word tokenisation for a batch of texts. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from aislewise.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    get_utf8_buffers,
)

# Byte lookup table: true for tab, line feed, vertical tab, form feed, carriage return and space.
WHITESPACE_MASK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Words:
    """Byte offsets of the words in a batch of texts. Word indices run across the whole batch.

    ``data`` holds the bytes of each text followed by a line feed. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITESPACE_MASK):
        data, offsets = get_utf8_buffers(texts)
        self.data = np.insert(data, offsets[1:], ord("\n"))
        self.text_offsets = offsets + np.arange(len(offsets))
        self._inside = ~separators.take(self.data)
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def coded(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words, returning the indices and the dictionary."""
        words = to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets."""
        keep_mask = self._inside.copy()
        keep_mask[self.ends] = True
        word_bytes = np.where(self._inside, self.data, np.uint8(ord(" ")))[keep_mask]
        return word_bytes, lengths_to_offsets(self.ends - self.starts + 1)

    def runs(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the space-joined words in each half-open range of word indices."""
        word_bytes, offsets = self.spaced()
        spans = map(
            slice,
            memoryview(offsets[start_indices]),
            memoryview(offsets[stop_indices] - 1),
        )
        return map(word_bytes.tobytes().__getitem__, spans)
