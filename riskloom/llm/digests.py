"""Locality-sensitive digests from the quartiles of bucket counts (after Oliver et al., 2013).

Six triplets from each five-byte sliding window are hashed into buckets. The digest encodes the
quartile of each bucket's count in two bits, so an edit causes only small changes in a few buckets.

    byte 0      checksum of the text
    byte 1      length in bytes, on a logarithmic scale
    bytes 2, 3  first and second quartile, in sixteenths of the third
    the rest    four buckets per byte
"""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, unhex

from riskloom.llm.texts import map_text

_BUCKET_BITS = 9
BUCKETS = 2**_BUCKET_BITS
_HEADER_BYTES = 4
DIGEST_BYTES = _HEADER_BYTES + BUCKETS // 4

# Distance penalty for a bucket whose codes are 0, 1, 2 or 3 quartiles apart.
_BUCKET_PENALTIES = np.array([0, 1, 2, 6], np.uint8)
# For each header byte, the penalty per unit of difference and the maximum total penalty.
_HEADER_STEP_PENALTIES = np.array([1, 4, 4, 4])
_HEADER_LIMITS = np.array([1, BUCKETS // 2, 32, 32])
# Cap the distance at the expected value for independent digests, which is 13/8 per bucket.
MAX_DIFFERENCE = BUCKETS * 13 // 8

_WINDOW = 5
_CHUNK_BYTES = 16_384
_CODE_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
_CODES_OF_BYTE = (np.arange(256)[:, None] >> _CODE_SHIFTS) & 3
_BYTE_PENALTIES = _BUCKET_PENALTIES[abs(_CODES_OF_BYTE[:, None] - _CODES_OF_BYTE)].sum(
    2, np.uint8
)


def quartile_digest(text: Column | str) -> Column:
    """Compute the digest of the full text's UTF-8 bytes as `2 * DIGEST_BYTES` lowercase hex digits.

    Equal texts have equal digests. There is no minimum length, and null is treated as empty.
    """
    return map_text(_compute_digest, text, "string")


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the distance between digests: 0 only if they are equal, at most `MAX_DIFFERENCE`.

    The distance is symmetric, and null if either digest is null or malformed.
    """
    return arrow_udf(_compute_distances, "int")(unhex(left), unhex(right))


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert `digest_distance` to a similarity from 0 (unrelated) to 1 (equal)."""
    return 1 - digest_distance(left, right) / MAX_DIFFERENCE


def _bucket_counts(data: bytes) -> np.ndarray:
    """Count triplets per bucket, combining each byte with every pair of the four preceding bytes.

    The input is left-padded with zeros.
    """
    padded = np.frombuffer(bytes(_WINDOW - 1) + data, np.uint8)
    pairs = list(combinations(range(_WINDOW - 1), 2))
    salts = np.arange(1, len(pairs) + 1, dtype=np.uint32)[:, None] << 24
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _CHUNK_BYTES):
        low = padded[start : start + _CHUNK_BYTES + _WINDOW - 1].astype(np.uint32)
        middle = low << 8
        high = low << 16
        size = len(low) - _WINDOW + 1
        hashes = salts | low[_WINDOW - 1 :]
        for triplets, (first, second) in zip(hashes, pairs):
            triplets |= high[first : first + size] | middle[second : second + size]
        # The multipliers come from the MurmurHash3 finalizer.
        hashes *= 0x85EBCA6B
        hashes ^= hashes >> 13
        hashes *= 0xC2B2AE35
        counts += np.bincount(hashes.ravel() >> (32 - _BUCKET_BITS), minlength=BUCKETS)
    return counts


def _compute_digest(text: str) -> str:
    data = text.encode()
    counts = _bucket_counts(data)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = quartiles.searchsorted(counts).astype(np.uint8)
    body = (codes.reshape(-1, 4) << _CODE_SHIFTS).sum(axis=1, dtype=np.uint8)
    q1, q2, q3 = quartiles.tolist()
    header = [
        zlib.crc32(data) % 256,
        round(4 * math.log2(len(data) + 1)),
        16 * q1 // max(q3, 1),
        16 * q2 // max(q3, 1),
    ]
    return (bytes(header) + body.tobytes()).hex()


def _digests_to_matrix(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per digest and a mask of malformed (zero-filled) rows."""
    values = digests.to_pylist()
    malformed = [value is None or len(value) != DIGEST_BYTES for value in values]
    buffer = b"".join(
        bytes(DIGEST_BYTES) if invalid else v for v, invalid in zip(values, malformed)
    )
    return np.frombuffer(buffer, np.uint8).reshape(-1, DIGEST_BYTES), np.array(
        malformed, bool
    )


def _compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    (left_bytes, left_malformed), (right_bytes, right_malformed) = _digests_to_matrix(
        left
    ), _digests_to_matrix(right)
    header_diffs = abs(
        left_bytes[:, :_HEADER_BYTES].astype(int) - right_bytes[:, :_HEADER_BYTES]
    )
    header_penalty = np.minimum(
        header_diffs * _HEADER_STEP_PENALTIES, _HEADER_LIMITS
    ).sum(axis=1)
    body_penalty = _BYTE_PENALTIES[
        left_bytes[:, _HEADER_BYTES:], right_bytes[:, _HEADER_BYTES:]
    ].sum(1, int)
    distances = np.minimum(header_penalty + body_penalty, MAX_DIFFERENCE)
    return pa.array(distances, pa.int32(), mask=left_malformed | right_malformed)
