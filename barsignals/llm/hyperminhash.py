"""HyperMinHash sketches of shingle sets, computed with numpy.

A sketch splits hashes over buckets and keeps, of each bucket's smallest hash,
the number of leading zeros and the mantissa bits after them: 16 bits a bucket
whatever the size of the set.
"""

from __future__ import annotations

import numpy as np

MANTISSA_BITS = 10

#: Bits of a hash that are left after its top 16 bits have chosen the bucket.
VALUE_BITS = 48


def distinct_per_text(values: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values, ordered by text and value."""
    order = np.lexsort((values, text_of))
    values, text_of = values[order], text_of[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (text_of[1:] != text_of[:-1])
    return values[fresh], text_of[fresh]


def registers(values: np.ndarray, text_of: np.ndarray, texts: int, buckets: int) -> np.ndarray:
    """One row of ``buckets`` registers per text; 0 marks an empty bucket."""
    bucket = ((values >> np.uint64(VALUE_BITS)) * np.uint64(buckets)) >> np.uint64(16)
    rest = values & np.uint64((1 << VALUE_BITS) - 1)
    smallest = np.full(texts * buckets, 1 << VALUE_BITS, np.uint64)
    np.minimum.at(smallest, text_of * buckets + bucket.astype(np.int64), rest)
    filled = smallest < np.uint64(1 << VALUE_BITS)
    floor = np.maximum(smallest, np.uint64(1 << MANTISSA_BITS)).astype(np.float64)
    fraction, exponent = np.frexp(floor)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    zeros = (VALUE_BITS - exponent + 1).astype(np.uint16)
    packed = (zeros << np.uint16(MANTISSA_BITS)) | mantissa
    return np.where(filled, packed, 0).astype(np.uint16).reshape(texts, buckets)
