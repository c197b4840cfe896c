"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = b"\t\n\x0b\x0c\r "
STEP = 1 << 16                # bytes hashed at a time, so that the arrays stay in a processor's cache
FACTOR = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_codes() -> np.ndarray:
    """A random number for each byte, the same for A-Z as for a-z."""
    byte = np.arange(256, dtype=np.uint64)
    byte[65:91] += np.uint64(32)
    return mixed(byte + np.uint64(1))


@functools.lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``FACTOR`` and of its inverse, modulo 2**64."""
    both = []
    for base in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers))
    return both[0], both[1]


class Words(NamedTuple):
    """Words of several texts in order: hash, number of the text and of the piece, first byte and end in ``data``."""

    hash: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    end: np.ndarray
    data: np.ndarray


def slices(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text array into runs of whole texts of about ``max_bytes``, each with the place of its first text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + max_bytes, side="right")), start + 1)
        yield start, texts.slice(start, stop - start)
        start = stop


def words(texts: pa.Array, blanks: bytes = SPACE, breaks: bytes = b"") -> Words:
    """All words of ``texts``: longest runs without the bytes of ``blanks`` and ``breaks``, with A-Z in lower case.

    A piece ends with its text or at a byte of ``breaks``.  A null text has no words.
    """
    empty, newline = (pa.scalar(x, pa.large_binary()) for x in (b"", b"\n"))
    lines = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), empty), newline, empty)
    starts = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2], np.uint8)[starts[0]:starts[-1]]
    ends = starts[1:] - starts[0] - 1
    letter = np.ones(256, bool)
    letter[np.frombuffer(blanks + breaks, np.uint8)] = False
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = letter[data]
    inside[ends + 1] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1])               # where words start and end, in turn
    first, end = edges[::2], edges[1::2]
    hashes, done = np.empty(len(first), np.uint64), 0
    while done < len(first):                                        # words that start within STEP bytes at a time
        low = first[done]
        upto = int(np.searchsorted(first, low + STEP))
        sums = _byte_codes()[data[low:end[upto - 1]]]
        power, inverse = _powers(max(2 * STEP, 1 << int(len(sums)).bit_length()))
        sums *= power[:len(sums)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sums, dtype=np.uint64)])
        a, b = first[done:upto] - low, end[done:upto] - low
        hashes[done:upto] = mixed((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        done = upto
    text = np.searchsorted(ends, first)
    if not breaks:
        return Words(hashes, text, text, first, end, data)
    stop = np.zeros(256, bool)
    stop[np.frombuffer(breaks, np.uint8)] = True
    stop = stop[data]
    stop[ends] = True
    return Words(hashes, text, np.cumsum(stop)[first], first, end, data)


def followed(hashes: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Hash of each word sequence in ``hashes`` when the word in ``by`` follows it."""
    return mixed(hashes * np.uint64(3) + by)
