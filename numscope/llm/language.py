"""Language identification: known words first, shorter and shorter character
n-grams for the rest.

The model holds, per language, the log frequency of its common words and of
the character n-grams inside them.  A word of the model scores by its own
frequency.  Any other word backs off to the longest n-grams of it that the
model knows.  A text's languages are compared by their summed scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
WORDS = re.compile(r"[^\W\d_]+")
NO_WORD = re.compile(r"[\W\d_]")
PIECE = 1 << 18
LETTER = regex.compile(r"\p{L}")
WHOLE_WORD = 0  # the "n-gram length" of whole words
CACHED_WORDS = 200_000
RESULT = "lang_pred string, score double"


def pieces(text: str) -> Iterator[str]:
    """A text in pieces of about ``PIECE`` characters that end with a word, so
    that the words of a very long text are never all in memory."""
    start = 0
    while start < len(text):
        gap = NO_WORD.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


@dataclass
class LanguageModel:
    """``scores[terms[n][gram]]`` has one log frequency per language; n = 0
    holds words."""

    languages: list[str]
    terms: dict[int, dict[str, int]]
    scores: np.ndarray
    cache: dict[str, int] = field(default_factory=dict, repr=False)
    table: np.ndarray | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        self.terms.setdefault(WHOLE_WORD, {})
        self.lookups = [(n, self.terms[n].get) for n in sorted(self.terms, reverse=True) if n != WHOLE_WORD]

    def terms_of(self, word: str) -> list[int]:
        """Rows of ``scores`` that speak for a word: its own, or those of the
        longest of its n-grams that are known."""
        known = self.terms[WHOLE_WORD].get(word)
        if known is not None:
            return [known]
        padded = f" {word} "
        for n, get in self.lookups:
            found = [at for i in range(len(padded) - n + 1) if (at := get(padded[i:i + n])) is not None]
            if found:
                return found
        return []

    def rows_of(self, words: list[str]) -> np.ndarray:
        """The score rows of the words, from a bounded cache."""
        if self.table is None or len(self.cache) > CACHED_WORDS:
            self.cache, self.table = {}, np.zeros((0, len(self.languages)))
        cache, size = self.cache, len(self.cache)
        new = [(w, found) for w in set(words).difference(cache) if (found := self.terms_of(w))]
        if new:
            cache.update((w, size + i) for i, (w, _) in enumerate(new))
            counts = np.array([len(found) for _, found in new])
            sums = np.add.reduceat(self.scores[[at for _, found in new for at in found]], np.cumsum(counts) - counts)
            if size + len(new) > len(self.table):
                grown = np.zeros((2 * (size + len(new)), len(self.languages)))
                grown[:size] = self.table[:size]
                self.table = grown
            self.table[size:size + len(new)] = sums / counts[:, None]
        return self.table[[at for w in words if (at := cache.get(w)) is not None]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability.  ``und`` and 0 for null,
        for texts without a letter, and where nothing was learned."""
        total, letters = np.zeros(len(self.languages)), False
        for piece in pieces(text or ""):
            words = WORDS.findall(piece.lower())
            letters = letters or bool(words) and (any(map(str.isalpha, words)) or bool(LETTER.search(piece)))
            if words:
                total += self.rows_of(words).sum(axis=0)
        if not letters or not self.languages:
            return UNDETERMINED, 0.0
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())


def learn_languages(docs: DataFrame, text: str, lang: str, row_id: Column, *,
                    docs_per_language: int = 1000, lengths: Iterable[int] = (1, 2, 3, 4),
                    max_terms: int = 15_000) -> LanguageModel:
    """Fit the model on labelled documents.

    It learns from about ``docs_per_language`` documents of each language,
    picked by a hash of ``row_id`` (all, where there are fewer), and keeps the
    ``max_terms`` most frequent words and n-grams of each length.  Rows with a
    null text or language teach nothing; no rows give an empty model.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                           F.xxhash64(F.lit(7), row_id).alias("pick")
                           ).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], {}, np.zeros((0, 0)))
    limits = F.create_map(*[F.lit(x) for k, n in counts.items()
                            for x in (k, min(1.0, docs_per_language / n))])
    sample = labelled.where(F.pmod("pick", F.lit(1 << 30)) < limits[F.col("lang")] * (1 << 30))
    words = (sample.select("lang", F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("gram"))
        .groupBy("lang", "gram").count())
    padded = F.concat(F.lit(" "), "gram", F.lit(" "))
    pieces = F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))),
                    lambda i, n=n: F.struct(F.lit(n).alias("n"), F.substring(padded, i, F.lit(n)).alias("gram")))
        for n in lengths]))
    grams = (words.select("lang", "count", F.explode(pieces).alias("p"))
             .groupBy("lang", "p.n", "p.gram").agg(F.sum("count").alias("count"))
             .where(F.length("gram") == F.col("n")))
    terms = words.select("lang", F.lit(WHOLE_WORD).alias("n"), "gram", "count").unionByName(grams)
    ranked = Window.partitionBy("lang", "n").orderBy(F.desc("count"), "gram")
    top = terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= max_terms)

    languages = sorted(counts)
    found = top.select("lang", "n", "gram", "count").toPandas()
    known: dict[int, dict[str, int]] = {}
    tables, size = [], 0
    for n, rows in found.groupby("n"):
        table = rows.pivot(index="gram", columns="lang", values="count").reindex(columns=languages).fillna(0) + 0.5
        known[int(n)] = {g: size + i for i, g in enumerate(table.index)}
        tables.append(np.log(table / table.sum(axis=0)).to_numpy())
        size += len(table)
    return LanguageModel(languages, known, np.vstack(tables) if tables else np.zeros((0, len(languages))))


def predict_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text."""
    shared = _broadcast(model)

    @F.pandas_udf(RESULT)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    # Else Spark may copy the call into every place that uses its result.
    return predict.asNondeterministic()(text)


def _broadcast(model: LanguageModel):
    """The model's size is bounded by its languages and ``max_terms``."""
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(model)
