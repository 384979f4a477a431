"""Removing passages that repeat across documents, exactly.

A window is a run of consecutive words.  Consecutive windows with the same
minimiser (the smallest hash of the short word groups inside a window) form a
super-k-mer.  Equal windows have equal minimisers, so they meet if each
super-k-mer travels to its minimiser's bucket as one packed string.  Sorting a
bucket's windows then shows which of them occur in an earlier document.

Most minimisers occur in one document only.  Counting them first, as plain
numbers, leaves just the text around repeated ones to travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numscope.llm.hashing import sequence_hashes, word_hashes

GROUP = 8  # words in the groups that minimisers are chosen from
LAST = (1 << 63) - 1  # stands for a null document id


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - width + span], values[width - span:]) if span < width else values


def super_kmers(text: str, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each super-k-mer."""
    words, _, _ = word_hashes(text.encode("utf-8", "surrogatepass"))
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    group = min(GROUP, window)
    least = sliding_min(sequence_hashes(words, group), window - group + 1)
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return least[starts].view(np.int64), starts, np.diff(starts, append=len(least))


def find_super_kmers(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, key, text in batch.itertuples(index=False):
                minimiser, start, n = super_kmers(text, window)
                if len(start):
                    yield pd.DataFrame({"doc": doc, "text_key": key, "minimiser": minimiser, "start": start, "n": n})

    return docs.select("doc", "text_key", "text").mapInPandas(
        _gathered(find), "doc long, text_key long, minimiser long, start int, n int")


def _gathered(function):
    """Join the many small frames that ``function`` yields to larger ones."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for frame in function(batches):
            held.append(frame)
            rows += len(frame)
            if rows >= 50_000:
                yield pd.concat(held, ignore_index=True)
                held, rows = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    return gather


def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut a document's repeated super-k-mers out of its text."""
    for batch in batches:
        rows = []
        for doc, key, text, spans, window in batch.itertuples(index=False):
            words = text.encode("utf-8", "surrogatepass").split()
            rows += [(doc, key, s["minimiser"], s["start"], b" ".join(words[s["start"]:s["start"] + s["n"] + window - 1]))
                     for s in spans]
        if rows:
            yield pd.DataFrame(rows, columns=["doc", "text_key", "minimiser", "start", "packed"])


def unpack_windows(window: int):
    """Name every window in the packed strings by a 128-bit digest of its words."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, key, start, packed in batch.itertuples(index=False):
                edges = [-1, *np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist(), len(packed)]
                names = b"".join([xxhash.xxh3_128_digest(packed[a + 1:b]) for a, b in zip(edges, edges[window:])])
                high, low = np.frombuffer(names, np.int64).reshape(-1, 2).T
                yield pd.DataFrame({"doc": doc, "text_key": key, "start": np.arange(start, start + len(high)),
                                    "high": high, "low": low})

    return _gathered(unpack)


def seen_earlier(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From windows sorted by name and document, those that an earlier document
    has too.  One name and document carry over from batch to batch."""
    last = None
    for batch in batches:
        if batch.empty:
            continue
        high, low, doc = (batch[c].to_numpy() for c in ("high", "low", "doc"))
        new = np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
        first = doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
        if last and last[:2] == (high[0], low[0]):
            first[:np.append(np.flatnonzero(new[1:]) + 1, len(doc))[0]] = last[2]
        last = (high[-1], low[-1], first[-1])
        yield batch.loc[doc > first, ["doc", "text_key", "start"]]


def keep_rest(window: int):
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = text.encode("utf-8", "surrogatepass").split()
                if starts is not None and len(starts):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.asarray(starts) + window, -1)
                    kept = [w for w, c in zip(words, np.cumsum(edges)) if not c]
                else:
                    kept = words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return keep


def remove_repeats(docs: DataFrame, doc_id: Column, text: Column, window: int = 50) -> DataFrame:
    """Take out every word inside a window that also stands in a document with
    a smaller id.

    Returns ``doc_id`` (long), ``n_words``, ``n_removed`` and ``kept`` (the
    other words, joined by one space) for each row.  Words are what ASCII white
    space separates.  Windows are judged on the given texts.  A null text has
    no words.  Rows with equal ids do not remove from each other, and a null
    id comes after all others.
    """
    rows = docs.select(doc_id.cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumns({"doc": F.coalesce("doc_id", F.lit(LAST)), "text_key": F.xxhash64("text")})

    found = find_super_kmers(rows, window)
    repeated = (found.groupBy("minimiser").agg(F.min("doc").alias("least"), F.max("doc").alias("most"))
                .where("least < most").select("minimiser"))
    spans = (found.join(repeated, "minimiser").groupBy("doc", "text_key")
             .agg(F.collect_set(F.struct("minimiser", "start", "n")).alias("spans")))
    packed = (rows.join(spans, ["doc", "text_key"])
              .select("doc", "text_key", "text", "spans", F.lit(window).alias("window"))
              .mapInPandas(pack, "doc long, text_key long, minimiser long, start int, packed binary"))
    buckets = packed.repartition("minimiser").select("doc", "text_key", "start", "packed")
    windows = buckets.mapInPandas(unpack_windows(window), "doc long, text_key long, start int, high long, low long")
    starts = (windows.sortWithinPartitions("high", "low", "doc")
              .mapInPandas(seen_earlier, "doc long, text_key long, start int")
              .groupBy("doc", "text_key").agg(F.collect_set("start").alias("starts")))
    return (rows.join(starts, ["doc", "text_key"], "left").select("doc_id", "text", "starts")
            .mapInPandas(keep_rest(window), "doc_id long, n_words long, n_removed long, kept string"))
