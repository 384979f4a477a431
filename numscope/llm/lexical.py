"""Ranked search for words: the best documents for each query text.

A first pass over the corpus stores, for each document, its length and how
often it holds the words of the queries.  The second pass turns these rows,
segment by segment, into one list per word with the documents by falling
score, and runs the Best Position Algorithm on them: it reads all lists from
the top, looks up each new document in the other lists, and remembers which
positions it has met.  No unseen document can score more than the lists hold
right after their unbroken runs of seen positions.  Once that is below the
worst result, the rest of the segment is left unread.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from numscope.llm.vectors import NO_ID
from numscope.session import run_folder

# Letters and digits, and every byte of a character outside ASCII.  The rest
# separates terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
QUERY_BYTES = 16 << 20  # query texts that are searched for together
SEGMENT_POSTINGS = 2_000_000
FIRST_READ = 64


def term_counts(text: str | None) -> Counter[bytes]:
    """The terms of a text, with A to Z in lower case."""
    return Counter((text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split())


class Segment:
    """The postings of some documents as one list per term, both by falling
    score and by document."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        by_term = np.argsort(terms, kind="stable")
        docs = np.repeat(np.arange(len(ids)), lengths)
        self.ids, self.docs = ids, docs[by_term]
        self.scores = ((10 ** 9 * counts) // (1000 * counts + 12 * norms[docs]))[by_term]
        listed = terms[by_term]
        self.order = np.lexsort((-self.scores, listed))
        self.position = np.empty_like(self.order)
        self.position[self.order] = np.arange(len(self.order))
        found, starts = np.unique(listed, return_index=True)
        self.lists = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(listed)])))

    def search(self, weights: dict[int, int], top: Results) -> None:
        """Add the documents that belong to the best ones to ``top``."""
        lists = [(*self.lists[t], w) for t, w in weights.items() if t in self.lists]
        seen = [np.zeros(end - start, bool) for start, end, _ in lists]
        run = [0] * len(lists)  # length of the unbroken run of seen positions
        scored = np.zeros(len(self.ids), bool)
        depth, step = 0, FIRST_READ
        while True:
            ahead = sum(w * int(self.scores[self.order[start + r]])
                        for (start, end, w), r in zip(lists, run) if start + r < end)
            if ahead <= 0 or ahead < top.worst():
                return
            read = np.concatenate([self.docs[self.order[min(start + depth, end):min(start + depth + step, end)]]
                                   for start, end, _ in lists])
            new = np.unique(read[~scored[read]])
            scored[new] = True
            total = np.zeros(len(new), np.int64)
            for i, (start, end, w) in enumerate(lists):
                at = start + np.searchsorted(self.docs[start:end], new)
                hit = np.flatnonzero(self.docs[np.minimum(at, end - 1)] == new)
                total[hit] += w * self.scores[at[hit]]
                seen[i][self.position[at[hit]] - start] = True
                rest = seen[i][run[i]:]
                run[i] += len(rest) if rest.all() else int(rest.argmin())
            top.add(total, self.ids[new])
            depth, step = depth + step, 2 * step


class Results:
    """The best ``size`` documents so far: higher scores, then smaller ids."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def worst(self) -> int:
        """What a document must reach to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.worst()
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        best = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[best], ids[best]


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: id, number of terms, and the numbers and
    counts of its terms that are in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                found = term_counts(text.as_py())
                sizes.append(found.total())
                for term in known.keys() & found.keys():
                    terms.append(known[term])
                    counts.append(found[term])
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int64())) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists],
                                             ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms array<long>, counts array<long>").where("n > 0")


def _search(postings: DataFrame, queries: list[dict[int, int]], size: int) -> DataFrame:
    """The best documents of each task for every query."""
    shared = postings.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [Results(size) for _ in shared.value]
        waiting: list[pa.RecordBatch] = []

        def flush() -> None:
            table = pa.Table.from_batches(waiting)
            flat = [pc.list_flatten(table[c]).to_numpy() for c in ("terms", "counts")]
            segment = Segment(table["id"].to_numpy(), table["norm"].to_numpy(),
                              pc.list_value_length(table["terms"]).to_numpy(), *flat)
            waiting.clear()
            for weights, results in zip(shared.value, top):
                segment.search(weights, results)

        held = 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch.column("terms").flatten())
            if held >= SEGMENT_POSTINGS:
                flush()
                held = 0
        if waiting:
            flush()
        number = np.repeat(np.arange(len(top)), [len(t.ids) for t in top])
        columns = [number, np.concatenate([t.ids for t in top]), np.concatenate([t.scores for t in top])]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["query", "id", "score"])

    return postings.select("id", "norm", "terms", "counts").mapInArrow(search, "query long, id long, score long")


def best_documents(docs: DataFrame, doc_id: Column, text: Column, queries: DataFrame, query_id: Column,
                   query_text: Column, size: int = 20) -> DataFrame:
    """The ``size`` documents that match each query best: ``query_id``, ``rank``
    from 1, ``doc_id`` and ``score``.

    A term's weight falls with the number of documents that hold it, and its
    repeats count less and less, the more so in long documents.  Scores are
    whole numbers; equal ones are ranked by smaller id.  Documents without a
    term, null ones included, are never found and change no weight.  Repeated
    documents are ranked each on its own, and those without an id after all
    others of their score, with a null id.  Queries that share id and text are
    one query.  Queries without a term in the corpus, and empty tables, give no
    rows.

    Queries are searched for in groups of about ``QUERY_BYTES`` of text, each
    with its own passes over the documents."""
    spark = docs.sparkSession
    asked = queries.select(query_id.alias("query_id"), query_text.alias("text")).where("text is not null").distinct()
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil(total / QUERY_BYTES)
    corpus = docs.select(F.coalesce(doc_id.cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text"))
    id_field = T.StructField("query_id", asked.schema["query_id"].dataType)
    schema = T.StructType([id_field, T.StructField("query", T.LongType())])
    results = []
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(groups)) == group).collect()
        texts = [term_counts(r["text"]) for r in rows]
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*texts)))}
        path = run_folder(spark, "lexical")
        _postings(corpus, vocabulary).write.parquet(path)
        postings = spark.read.parquet(path)
        n, length = postings.agg(F.count("*"), F.sum("n")).first()
        if not n:
            continue
        holders = dict(postings.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holders.items()}
        wanted = [{t: c * weights[t] for term, c in found.items() if (t := vocabulary[term]) in weights}
                  for found in texts]
        normed = postings.withColumn("norm", F.expr(f"75 + (25 * n * {n}L) div {length}L"))
        names = spark.createDataFrame([(r["query_id"], i) for i, r in enumerate(rows)], schema)
        results.append(_search(normed, wanted, size).join(F.broadcast(names), "query")
                       .withColumn("group", F.lit(group)))
    if not results:
        return spark.createDataFrame([], T.StructType([id_field])).selectExpr(
            "query_id", "0 as rank", "0L as doc_id", "0L as score")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    best = Window.partitionBy("query_id", "group", "query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).select(
        "query_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "score")
