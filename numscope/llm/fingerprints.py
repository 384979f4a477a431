"""Document fingerprints by locally consistent parsing.

A text is cut into phrases again and again.  At each level, deterministic coin
tossing looks at a symbol and a few neighbours only and decides where phrases
begin; a phrase's name (a hash of its symbols) is a symbol of the next level.
Equal passages therefore get the same names inside, wherever they stand.  The
fingerprint is a min-hash sketch of the names of the upper levels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numscope.llm.hashing import mix

SLOTS = 128  # one byte each, written as two hex digits; 00: no phrase fell into the slot
LEVELS = 4
SKETCHED = (3, 4)  # phrases of about 30 and 100 bytes
CHUNK_BYTES = 1 << 18  # texts are parsed together in chunks of about this size
ODD = np.uint64(0x9E3779B97F4A7C15)


BYTE_NAMES = mix(np.arange(256, dtype=np.uint64) + ODD)


def toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of coin tossing: the lowest bit in which a label differs from
    its left neighbour, and that bit's value.  Neighbours stay different."""
    left = np.empty_like(labels)
    left[1:] = labels[:-1]
    left[first] = ~labels[first]
    differs = labels ^ left
    at = np.bitwise_count((differs & (~differs + differs.dtype.type(1))) - differs.dtype.type(1))
    bit = (labels >> at.astype(labels.dtype)) & labels.dtype.type(1)
    return (2 * at + bit.astype(np.uint8)).astype(np.uint8)


def parse_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name the phrases of every text.  ``first`` holds the position of each
    text's first symbol; returns the names and each text's first name."""
    n = len(symbols)
    starts = np.ones(n, bool)  # runs of one symbol become one symbol
    starts[1:] = symbols[1:] != symbols[:-1]
    starts[first] = True
    at = np.flatnonzero(starts)
    runs = np.diff(at, append=n)
    first = np.searchsorted(at, first)
    labels = symbols[at]
    names = BYTE_NAMES[labels] if labels.dtype == np.uint8 else mix(labels + ODD)
    long = runs > 1
    names[long] = mix(names[long] + runs[long].astype(np.uint64))
    labels = toss(labels if labels.dtype == np.uint8 else toss(names, first), first)  # below 16

    n = len(labels)
    begins = np.zeros(n, bool)  # phrases begin at local maxima
    begins[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    begins[first[1:] - 1] = False  # a text's last symbol has no right neighbour
    begins[first] = True
    at = np.flatnonzero(begins)
    place = np.arange(n) - np.repeat(at, np.diff(at, append=n))
    weights = mix((np.arange(int(place.max()) + 1, dtype=np.uint64) + np.uint64(1)) * ODD) | np.uint64(1)
    return mix(np.add.reduceat(names * weights[place], at)), np.searchsorted(at, first)


def sketch(texts: list[bytes]) -> np.ndarray:
    """One row of ``SLOTS`` bytes for each non-empty text."""
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes) - sizes
    least = np.full(len(texts) * SLOTS, np.iinfo(np.uint64).max)
    for level in range(1, LEVELS + 1):
        symbols, first = parse_level(symbols, first)
        if level in SKETCHED:
            doc = np.repeat(np.arange(len(texts)), np.diff(first, append=len(symbols)))
            slot = (symbols & np.uint64(SLOTS - 1)).astype(np.int64) + doc * SLOTS
            np.minimum.at(least, slot, symbols)
    filled = least != np.iinfo(np.uint64).max
    digest = (mix(least) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    return np.where(filled, digest, 0).astype(np.uint8).reshape(len(texts), SLOTS)


def fingerprints(texts: list[str | None]) -> list[str]:
    """Hex fingerprints; null and empty texts have the one without phrases."""
    out = ["00" * SLOTS] * len(texts)
    chunk: list[tuple[int, bytes]] = []
    held = 0

    def flush() -> None:
        for (i, _), row in zip(chunk, sketch([b for _, b in chunk])):
            out[i] = row.tobytes().hex()
        chunk.clear()

    for i, text in enumerate(texts):
        if text:
            chunk.append((i, text.encode("utf-8", "surrogatepass")))
            held += len(chunk[-1][1])
            if held > CHUNK_BYTES:
                flush()
                held = 0
    if chunk:
        flush()
    return out


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each whole text.  Equal texts have equal fingerprints."""
    return pd.Series(fingerprints(list(texts)), dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of phrases that two fingerprints' texts have in common,
    0 to 1: equal slots among those that either text fills, less the matches
    that chance gives.  1 for two texts without phrases; null if either
    fingerprint is null."""
    return _likeness(a, b)


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    both = a.notna() & b.notna()
    x, y = (np.frombuffer(bytes.fromhex("".join(s[both])), np.uint8).reshape(-1, SLOTS) for s in (a, b))
    filled = ((x != 0) | (y != 0)).sum(axis=1)
    same = ((x == y) & (x != 0)).sum(axis=1)
    share = np.where(filled == 0, 1.0, same / np.maximum(filled, 1))
    out = pd.Series(np.nan, index=a.index, dtype="float64")
    out[both] = np.clip((share - 1 / 255) / (1 - 1 / 255), 0, 1)
    return out.astype(object).where(both, None)
