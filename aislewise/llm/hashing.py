"""Vectorized XXH64 for short byte strings, where per-call overhead would outweigh the hashing."""

import numpy as np
from xxhash import xxh64_intdigest

# The five primes of the published XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)

# XXH64 processes inputs of at least this length in stripes; those are delegated to ``xxhash``.
_STRIPE_BYTES = 32


def xxh64_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 of each ``data[start:stop]``. Slices may overlap and be any length."""
    hashes = np.empty(len(starts), np.uint64)
    is_short = stops - starts < _STRIPE_BYTES
    padded = data.tobytes() + bytes(8)
    hashes[is_short] = _hash_short(
        padded, starts[is_short], (stops - starts)[is_short], seed
    )
    long_slices = zip(starts[~is_short].tolist(), stops[~is_short].tolist())
    digests = (xxh64_intdigest(padded[start:stop], seed) for start, stop in long_slices)
    hashes[~is_short] = np.fromiter(digests, np.uint64)
    return hashes


def _hash_short(
    padded: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Hash slices shorter than a stripe, consuming eight bytes at a time, then four, then one."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    state = lengths.astype(np.uint64) + _P5 + np.uint64(seed)

    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(uint64_view[starts[rows] + offset] * _P2, 31) * _P1
        state[rows] = _rotate_left(state[rows] ^ lane, 27) * _P1 + _P4

    rows = np.flatnonzero(lengths & 4)
    lane = (uint64_view[(starts + (lengths & ~7))[rows]] & 0xFFFFFFFF) * _P1
    state[rows] = _rotate_left(state[rows] ^ lane, 23) * _P2 + _P3

    tail_starts = starts + (lengths & ~3)
    tail_lengths = lengths & 3
    for offset in range(3):
        rows = np.flatnonzero(tail_lengths > offset)
        lane = (uint64_view[tail_starts[rows] + offset] & 0xFF) * _P5
        state[rows] = _rotate_left(state[rows] ^ lane, 11) * _P1

    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
