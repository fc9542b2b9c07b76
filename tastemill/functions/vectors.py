"""Vector arithmetic on array columns."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    expr,
    shiftrightunsigned,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

# The five XXH64 primes and the seed used by Spark's ``xxhash64``.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_HASH_SEED = 42


def dot(left_col: str, right_col: str, dim: int) -> Column:
    """Return the dot product of two named array columns as a double.

    The sum is unrolled because higher-order functions do not support code generation.
    """
    return expr(
        " + ".join(f"double({left_col}[{i}]) * {right_col}[{i}]" for i in range(dim))
    )


def unit_vector(col_name: str, dim: int) -> Column:
    """L2-normalize the named array column, returning doubles. A zero vector stays zero."""
    norms = array_repeat(sqrt(dot(col_name, col_name, dim)), dim)
    return zip_with(col_name, norms, lambda x, norm: zeroifnull(try_divide(x, norm)))


def seeded_uniform(*keys: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing ``keys``."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def seeded_uniform_array(ids: np.ndarray, *constants: int) -> np.ndarray:
    """Compute :func:`seeded_uniform` of 64-bit ids and integer literals in NumPy, inside a task."""
    hashes = _xxh64(ids.astype(np.int64), np.full(len(ids), _HASH_SEED, np.uint64))
    for constant in constants:
        dtype = np.int32 if -(2**31) <= constant < 2**31 else np.int64
        hashes = _xxh64(np.array([constant], dtype), hashes)
    return (hashes >> 11) / float(2**53)


def _xxh64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each 32-bit or 64-bit integer."""

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return (bits << shift) | (bits >> (64 - shift))

    words = values.view(f"u{values.itemsize}").astype(np.uint64)
    hashes = seeds + (_P5 + values.itemsize)
    if values.itemsize == 8:
        hashes = (
            rotate_left(hashes ^ (rotate_left(words * _P2, 31) * _P1), 27) * _P1 + _P4
        )
    else:
        hashes = rotate_left(hashes ^ (words * _P1), 23) * _P2 + _P3
    hashes = (hashes ^ (hashes >> 33)) * _P2
    hashes = (hashes ^ (hashes >> 29)) * _P3
    return hashes ^ (hashes >> 32)
