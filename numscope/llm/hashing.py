"""Hashes of words and word sequences, computed on whole texts with NumPy."""

from __future__ import annotations

import re

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True  # ASCII white space, as in bytes.split()
BASE = np.uint64(0x5851F42D4C957F2D)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
PIECE = 1 << 18  # bytes, about, that are hashed at a time
BREAK = re.compile(rb"[\x09-\x0D ]")


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse to the powers 0 to n - 1."""
    if n > 2 * PIECE:  # a single endless word: not worth keeping
        return _count_up(BASE, n), _count_up(INVERSE, n)
    return UP[:n], DOWN[:n]


def _count_up(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base)
    steps[0] = 1
    return np.multiply.accumulate(steps)


UP, DOWN = _count_up(BASE, 2 * PIECE), _count_up(INVERSE, 2 * PIECE)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (in bytes) of every word of a text.  Long texts are
    taken piece by piece, each up to a white space, to save memory."""
    data, found, start = np.frombuffer(text, np.uint8), [], 0
    while start < len(data) or not found:
        space = BREAK.search(text, start + PIECE)
        end = space.start() if space else len(data)
        hashes, starts, ends = _piece_hashes(data[start:end])
        found.append((hashes, starts + start, ends + start))
        start = end
    return tuple(np.concatenate(column) for column in zip(*found)) if len(found) > 1 else found[0]


def _piece_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate(([True], SPACE[data], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    up, down = powers(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[data] * up[:-1], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, _ = powers(length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += words[i:i + n] * up[i + 1]
    return mix(total)
