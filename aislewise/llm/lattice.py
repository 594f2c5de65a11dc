"""Lattices of all possible segmentations of words into a vocabulary's subword pieces."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from aislewise.llm.batches import (
    interval_mask,
    lengths_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)


class PieceTrie:
    """A byte-level trie of vocabulary pieces, stored as a state transition table."""

    DEAD, ROOT = 0, 1

    def __init__(self, pieces: Sequence[bytes]):
        states = {b"": self.ROOT}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states) + 1)

        self.moves = np.zeros((len(states) + 1, 256), np.min_scalar_type(len(states)))
        for prefix, state in states.items():
            if prefix:
                self.moves[states[prefix[:-1]], prefix[-1]] = state
        self.piece_at = np.full(len(states) + 1, -1, np.int32)
        self.piece_at[[states[piece] for piece in pieces]] = range(len(pieces))

    def matches(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece id of every match in ``data``.

        The last byte of ``data`` must be a sentinel that does not occur in any piece.
        """
        starts = np.arange(len(data))
        states = np.full(len(data), self.ROOT)
        by_length = []
        while len(starts):
            states = self.moves[states, data[starts + len(by_length)]]
            active = np.flatnonzero(states != self.DEAD)
            starts, states = starts[active], states[active]
            piece_ids = self.piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            by_length.append(
                (
                    starts[matched],
                    starts[matched] + len(by_length) + 1,
                    piece_ids[matched],
                )
            )
        return [np.concatenate(column) for column in zip(*by_length)]


class Lattice:
    """Segmentation lattice and forward scores for one or more words, each with a leading space.

    A node is a position between bytes and an edge is a piece. A *cut node* is a node that no piece
    spans, so all paths pass through it; word boundaries are cut nodes. ``forward`` holds the log of
    the total probability of all paths to each node from the preceding cut node. The spans between
    cut nodes are processed in lockstep, one byte per step, which keeps the step count low even for
    scripts that are written without spaces.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie, log_probs: np.ndarray):
        word_bytes, offsets = get_utf8_buffers(words)
        lengths = np.diff(offsets)
        bounds = lengths_to_offsets(lengths + 2)
        data = np.full(bounds[-1], ord("\n"), np.uint8)
        data[bounds[:-1]] = ord(" ")
        data[concat_ranges(bounds[:-1] + 1, lengths)] = word_bytes
        self._bounds, self._log_probs = bounds, log_probs

        source, target, piece_ids = trie.matches(data)
        self._is_joint = ~interval_mask(source + 1, target, len(data))
        step = (
            target
            - np.maximum.accumulate(np.arange(len(data)) * self._is_joint)[source]
        )
        # Remap edges that start at a cut node to node 0, whose forward score is log(1).
        source[self._is_joint[source]] = 0
        order = np.argsort(step * len(data) + target)
        self._source = source[order]
        self._target = target[order]
        self._piece = piece_ids[order]
        self._steps = np.cumsum(np.bincount(step))

        # Edges are sorted by step, then by target node, so each group is contiguous.
        group_starts = np.flatnonzero(np.diff(self._target, prepend=-1))
        group_targets = self._target[group_starts]
        weights = log_probs[self._piece]
        self.forward = np.zeros(len(data))
        for edges, nodes in zip(
            _iter_slices(self._steps),
            _iter_slices(np.searchsorted(group_starts, self._steps)),
        ):
            path_scores = self.forward[self._source[edges]] + weights[edges]
            node_scores = np.logaddexp.reduceat(
                path_scores, group_starts[nodes] - edges.start
            )
            self.forward[group_targets[nodes]] = node_scores

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over its segmentations."""
        return np.add.reduceat(self.forward * self._is_joint, self._bounds[:-1])

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        path_scores = self.forward[self._source] + self._log_probs[self._piece]
        edge_counts = np.exp(path_scores - self.forward[self._target])
        node_counts = (
            np.repeat(word_counts.astype(float), np.diff(self._bounds)) * self._is_joint
        )
        for edges in map(slice, self._steps[-2::-1], self._steps[::-1]):
            edge_counts[edges] *= node_counts[self._target[edges]]
            node_counts[self._source[edges]] += edge_counts[edges]
        return np.bincount(self._piece, edge_counts, len(self._log_probs))


def _iter_slices(offsets: np.ndarray) -> Iterator[slice]:
    return map(slice, memoryview(offsets), memoryview(offsets[1:]))
