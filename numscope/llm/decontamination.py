"""Benchmark decontamination with a positional index of the training words.

Test texts are cut into windows of consecutive words.  Of every window, the
rarest word in the corpus is looked up first: its postings (document and
position) are the only places where the window can stand.  At each of them the
other words are intersected at their offsets, read from the document's own
position list.

The index is partitioned by document, so postings are never shuffled.  The
windows go to the index in blocks of bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numscope.llm.text import lower_ascii

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all of ASCII but digits and lower-case letters
WINDOWS_PER_BLOCK = 200_000  # some 200 bytes each: what is broadcast at once


def words(text: Column) -> Column:
    """Lower-cased words of a text in order; null gives none."""
    split = F.array_remove(F.split(lower_ascii(text), SEPARATORS), "")
    return F.coalesce(split, F.array().cast("array<string>"))


def test_windows(items: DataFrame, length: int) -> DataFrame:
    """Distinct windows of the test items (``item_id, text``) with the ids of
    the items that hold them.  An item with fewer words is one window.  Items
    without an id are searched for too, but not listed."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (items.select("item_id", words(F.col("text")).alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
            .groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))


def postings(docs: DataFrame) -> DataFrame:
    """The positional index: one row for each word of ``docs`` (``id_key``,
    ``text_key``, ``text``) with its position from 0 and, for lookups at other
    offsets, the document's position list ``words``."""
    listed = docs.select("id_key", "text_key", words(F.col("text")).alias("words"))
    return listed.select("id_key", "text_key", "words", F.posexplode("words").alias("position", "term"))


def rarest_first(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Windows with their rarest word in the corpus (``term``) and its
    ``offset`` in the window."""
    terms = windows.select(F.explode("window").alias("term")).distinct()
    frequency = index.select("term").join(F.broadcast(terms), "term").groupBy("term").count()
    offsets = windows.select("window", "items", F.posexplode("window").alias("offset", "term"))
    # a word that the corpus lacks makes the window impossible, and sorts first
    ranked = offsets.join(frequency, "term", "left").fillna(0, ["count"])
    return (ranked.groupBy("window").agg(F.min(F.struct("count", "offset", "term")).alias("rarest"),
                                         F.first("items").alias("items"))
            .where("rarest.count > 0").select("window", "items", "rarest.term", "rarest.offset"))


def find_windows(docs: DataFrame, items: DataFrame, length: int = 10, near: int | None = None) -> DataFrame:
    """Occurrences of test windows in documents: ``id_key, text_key, start``
    (word position from 0), ``length`` and ``items``.

    With ``near``, proximity matches count too: all words of the window stand,
    in any order, within ``near`` words of where the phrase would.
    """
    windows = test_windows(items, length)
    n_blocks = -(-windows.count() // WINDOWS_PER_BLOCK)
    index = postings(docs)
    found = []
    for block in range(max(1, n_blocks)):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(max(1, n_blocks))) == block)
        start = F.col("position") - F.col("offset")
        size = F.size("window")
        matches = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, size) == F.col("window"))
        if near is not None:
            around = F.slice("words", F.greatest(start - near, F.lit(0)) + 1, size + 2 * near)
            matches = matches | (F.size(F.array_except("window", around)) == 0)
        found.append(index.join(F.broadcast(rarest_first(part, index)), "term").where(matches)
                     .select("id_key", "text_key", F.greatest(start, F.lit(0)).alias("start"),
                             size.alias("length"), "items"))
    return reduce(DataFrame.unionByName, found)


def overlap(docs: DataFrame, items: DataFrame, length: int = 10, near: int | None = None) -> DataFrame:
    """Each row of ``docs`` (``doc_id, text``) with ``n_words``, ``n_hit`` (its
    words inside any test window) and ``items`` (ids of the matched test items
    as sorted strings).

    Null and word-free texts have no words and no hits.  Repeated rows get the
    same result each.  No test items: no hits.  Other columns are kept, unless
    they bear the name of a result.
    """
    results = ("n_words", "n_hit", "items", "id_key", "text_key", "spans")
    keyed = (docs.select([c for c in docs.columns if c.lower() not in results])
             .withColumns({"id_key": F.xxhash64("doc_id"), "text_key": F.xxhash64("text")}))
    hits = (find_windows(keyed, items, length, near).groupBy("id_key", "text_key")
            .agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))

    def add(total: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(end - F.greatest(span["start"], total["upto"]), F.lit(0))
        return F.struct((total["hit"] + new).alias("hit"), F.greatest(end, total["upto"]).alias("upto"))

    covered = F.aggregate("spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")), add)["hit"]
    hits = hits.select("id_key", "text_key", "items", covered.cast("long").alias("n_hit"))
    return (keyed.withColumn("n_words", F.size(words(F.col("text"))).cast("long"))
            .join(hits, ["id_key", "text_key"], "left").drop("id_key", "text_key")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)),
                          "items": F.coalesce("items", F.array().cast("array<string>"))}))
