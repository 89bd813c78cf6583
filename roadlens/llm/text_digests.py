"""Fingerprints that show how alike two texts are, without the texts.

Triplets of bytes are counted in hashed buckets. The fingerprint says for every bucket in
which quarter its count lies among all buckets, and for the whole text how long it is. An
edit moves few buckets to another quarter, so the differences of two fingerprints, added
up, grow with what was changed; the sum has a fixed limit and gives a likeness of 0 to 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Buckets, and how far apart the bytes of a triplet stand. Far bytes tell texts of one language apart.
BUCKETS, PLACES = 1024, (0, 5, 11)
#: Steps of the length for each doubling, and the most steps that two lengths count as apart.
LENGTH_STEPS, MOST_APART = 4, 48
_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)  # odd numbers that spread the bytes over 32 bits
_BLOCK = 1 << 20


def bucket_counts(raw: bytes) -> np.ndarray:
    """Hashed triplets of a text by bucket; a short text is filled up with zero bytes."""
    values = np.frombuffer(raw.ljust(PLACES[-1] + 1, b"\0"), np.uint8)
    counts, triplets = np.zeros(BUCKETS, np.int64), len(values) - PLACES[-1]
    for start in range(0, triplets, _BLOCK):
        n = min(_BLOCK, triplets - start)
        mixed = np.zeros(n, np.uint32)
        for place, factor in zip(PLACES, _FACTORS):
            mixed += values[start + place : start + place + n] * np.uint32(factor)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(_FACTORS[0])
        counts += np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    return counts


def digest(text: str | None) -> str:
    """The length in one byte and two bits per bucket, in hexadecimal; NULL counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = bucket_counts(raw)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    quarter = (counts[:, None] > limits).sum(1).astype(np.uint8)
    packed = np.bitwise_or.reduce(quarter.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1)
    length = min(255, round(LENGTH_STEPS * np.log2(len(raw) + 1)))
    return bytes([length]).hex() + packed.tobytes().hex()


def likeness_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness of digests given as rows of bytes, 1 for equal ones."""
    quarters = [(x[:, 1:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).astype(np.int8) for x in (a, b)]
    apart = np.abs(quarters[0] - quarters[1]).sum((1, 2), dtype=np.int64)
    lengths = np.abs(a[:, 0].astype(np.int64) - b[:, 0])
    return 1 - (apart + np.minimum(lengths, MOST_APART)) / (3 * BUCKETS + MOST_APART)


@F.arrow_udf(StringType())
def text_digest(text: pa.Array) -> pa.Array:
    """The fingerprint of a text column. Equal texts have equal fingerprints; a NULL text has that of an empty one."""
    return pa.array([digest(t.as_py()) for t in text], pa.string())


@F.arrow_udf(DoubleType())
def digest_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """How alike two columns of fingerprints are, from 0 to 1; NULL where one is missing."""
    out = np.full(len(a), np.nan)
    both = np.flatnonzero(np.array(a.is_valid()) & np.array(b.is_valid()))
    for i in range(0, len(both), 1000):
        at = both[i : i + 1000]
        rows = [np.frombuffer(bytes.fromhex("".join(x.take(pa.array(at)).to_pylist())), np.uint8).reshape(len(at), -1) for x in (a, b)]
        out[at] = likeness_of(*rows)
    return pa.array(out, from_pandas=True)
