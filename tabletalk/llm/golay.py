"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code [23, 12, 7].

Every 23-bit word lies within three bits of exactly one of the 4,096 codewords.  A word
and its neighbour at one differing bit therefore share a codeword: the nearest of the one
lies within four bits of the other.  Neighbours differ in parity, so it is enough that
words of even weight give their nearest codeword and words of odd weight give all within
four bits (one or six of them).

A fingerprint is cut into three segments.  Up to three differing bits fall on the segments
in one of two ways, and keys cover both:

* some segment is equal and another differs in at most one bit: the key is the bits of the
  first with a codeword of the second (six ordered choices);
* each segment differs in exactly one bit: the key is a codeword of each segment.

Either key has at least 33 bits, so unrelated fingerprints rarely meet.
"""

from __future__ import annotations

from functools import cache

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (first bit, width)
MAX_DISTANCE = 3


def _syndromes(vectors: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit vectors, read as polynomials, by the generator."""
    rest = vectors.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return rest


@cache
def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome: the errors of weight up to 4 that cause it, the lightest first, and their number."""
    every = np.arange(1 << LENGTH, dtype=np.int32)
    weight = np.bitwise_count(every)
    light = every[weight <= 4]
    light = light[np.argsort(weight[light], kind="stable")]
    patterns = np.zeros((1 << CHECK_BITS, 6), np.int64)
    counts = np.zeros(1 << CHECK_BITS, np.int64)
    for error, syndrome in zip(light.tolist(), _syndromes(light.astype(np.int64)).tolist()):
        patterns[syndrome, counts[syndrome]] = error
        counts[syndrome] += 1
    return patterns, counts


def codewords(segment: np.ndarray, every: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices (n x 6) near each segment value and how many of the six count.

    Where ``every`` is false only the nearest codeword counts.
    """
    patterns, counts = _error_patterns()
    syndrome = _syndromes(segment)
    near = (segment[:, None] ^ patterns[syndrome]) >> CHECK_BITS
    return near, np.where(every, counts[syndrome], 1)


def _spread(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All combinations of one codeword per part: (row, combined 12-bit indices)."""
    rows = np.arange(len(parts[0][0]))
    code = np.zeros(len(rows), np.int64)
    for near, count in parts:
        times = count[rows]
        offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        rows, code = np.repeat(rows, times), np.repeat(code, times)
        code = code << 12 | near[rows, offset]
    return rows, code


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs such that fingerprints up to three bits apart share a key."""
    bits = fingerprints.astype(np.uint64)
    segments = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64)
                for at, width in SEGMENTS]
    odd = [(np.bitwise_count(s) & 1).astype(bool) for s in segments]
    found = []
    for tag, (equal, near) in enumerate([(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]):
        rows, code = _spread([codewords(segments[near], odd[near])])
        found.append((rows, np.int64(tag) << 40 | segments[equal][rows] << 12 | code))
    # One bit in every segment flips all parities.  Either fingerprint gives all codewords of
    # the segments where the other gives one; equal parities would make that 216 against 1,
    # so the third segment then swaps roles.
    alike = (odd[0] == odd[1]) & (odd[1] == odd[2])
    roles = [odd[0], odd[1], odd[2] ^ alike]
    rows, code = _spread([codewords(s, role) for s, role in zip(segments, roles)])
    found.append((rows, np.int64(6) << 40 | code))
    return np.concatenate([r for r, _ in found]), np.concatenate([k for _, k in found])
