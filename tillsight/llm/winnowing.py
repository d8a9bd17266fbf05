"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken 2003).

Two texts that share a substring of ``gram + window - 1`` code points share a fingerprint within
it, and the positions locate the match. Substrings shorter than ``gram`` are never matched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.text import (
    RollingHash,
    iter_text_chunks,
    to_list_array,
    record,
    text_udf,
)

KGRAM_SIZE = 12
WINDOW_SIZE = 20

# The low bits of a hash are reserved for its position in the window, counting down from the mask.
_POSITION_BITS = 8
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def winnow(text: Column, gram: int = KGRAM_SIZE, window: int = WINDOW_SIZE) -> Column:
    """Return a struct of the full text's fingerprint ``hashes`` and their 0-based ``positions``.

    Every k-gram of ``gram`` code points is hashed, and the minimum of every ``window`` consecutive
    hashes is selected, taking the rightmost on ties. A text shorter than a k-gram or window counts
    as a single k-gram or window, so only null or empty text has no fingerprint.
    """
    if gram < 1 or not 1 <= window <= _POSITION_MASK + 1:
        raise ValueError(
            f"gram must be positive, and window from 1 to {_POSITION_MASK + 1}"
        )
    return_schema = "hashes array<long>, positions array<int>"
    return text_udf(lambda texts: _winnow_batch(texts, gram, window), return_schema)(
        text
    )


def fingerprint_documents(
    docs: DataFrame, gram: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`winnow` for every row, including duplicates.

    Long texts are processed in chunks. Extra columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", winnow(F.col("text"), gram, window).alias("picked")
    )
    return fingerprints.select("doc_id", "picked.*")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two winnowed texts' hashes, or 1 if neither has any."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _winnow_batch(texts: pa.Array, gram: int, window: int) -> pa.Array:
    hashes = []
    positions = []
    counts = np.zeros(len(texts), np.intp)
    for rows, offsets, block, owned_mask in iter_text_chunks(texts, gram + window):
        rolling_hash = RollingHash(block.codes)
        for row, offset, start, length in zip(
            rows, offsets, block.starts + 1, block.lengths
        ):
            width = max(min(gram, length), 1)
            end = start + length + 1
            kgram_hashes = rolling_hash.between(
                slice(start, end - width), slice(start + width, end)
            )
            selected = _window_minima(kgram_hashes, window)
            selected = selected[owned_mask[start + selected]]
            hashes.append(kgram_hashes[selected])
            positions.append(offset + selected)
            counts[row] += len(selected)
    return record(
        hashes=to_list_array(
            (np.concatenate(hashes) >> _POSITION_BITS).astype(np.int64), counts
        ),
        positions=to_list_array(np.concatenate(positions).astype(np.int32), counts),
    )


def _window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return distinct indices of each window's rightmost minimum, found by doubling the width."""
    keys = hashes | _POSITION_MASK
    width = 1
    window = min(window, len(hashes))
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[:-step], keys[step:] - step)
        width += step
    is_minimum = np.zeros(len(hashes), bool)
    is_minimum[
        np.arange(_POSITION_MASK, _POSITION_MASK + len(keys)) - keys.astype(np.uint8)
    ] = True
    return np.flatnonzero(is_minimum)
