"""Arrays of whole numbers in few bytes, for what a shuffle or a stored table carries."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(values: np.ndarray) -> bytes:
    """The numbers compressed, with the lowest bytes of all of them first, then the next ones: high bytes are mostly zeros."""
    places = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(places.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def packed_sorted(values: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers in order, by the steps between them."""
    return packed(np.diff(values, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def sorted_distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes in order, by one sort, which is faster here than ``np.unique``."""
    found = np.sort(hashes)
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def range_cuts(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of so many equal ranges the sorted hashes fall into, and where each of these starts, with the end of the last."""
    of = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    parts, starts = np.unique(of, return_index=True)
    return parts.astype(np.int64), np.append(starts, len(hashes))
