"""Small helpers for Arrow functions over text columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[list[str]]:
    """Cut a text array into runs of whole texts of about ``max_bytes`` each.

    A null text reads as an empty one; a text longer than the limit gets a run
    of its own.  Working run by run bounds memory whatever the batch holds.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + max_bytes, side="right")), start + 1)
        yield [x or "" for x in texts.slice(start, stop - start).to_pylist()]
        start = stop


def offsets(lengths) -> np.ndarray:
    """Running start offsets of consecutive pieces, with the total at the end."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out
