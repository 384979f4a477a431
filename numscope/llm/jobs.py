"""The operators' jobs over the tables of a data folder, and the digests that
sum up their output per document, page or conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numscope.llm.chat import format_windows, read_turns
from numscope.llm.decontamination import overlap
from numscope.llm.language import learn_languages, predict_language
from numscope.llm.lexical import best_documents
from numscope.llm.mixing import plan_mix
from numscope.llm.pages import extract_main_text
from numscope.llm.products import largest_products
from numscope.llm.pseudonyms import pseudonymize
from numscope.llm.sharding import assign_shards
from numscope.llm.similar import similar_groups
from numscope.llm.substrings import remove_repeats
from numscope.llm.text import sha256, word_count
from numscope.llm.whitening import whiten
from numscope.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.  A fifth of the documents, chosen
    by the checksum of their id, teaches the model nothing: ``held_out``."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_languages(docs.where(~held_out), "text", "lang", F.col("doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"), predict_language(model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into training windows, read the windows back and
    sum up each conversation: its turns, and the text that the loss covers."""
    turn = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_turns(format_windows(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        sha256(F.array_join(turn, "")).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        sha256(F.col("loss_text")).alias("loss_sha256"), "formatted_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document."""
    docs = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = plan_mix(docs, F.col("source"), F.col("words"), F.col("doc_id"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("draws")).alias("taken"), "source", "draws")


def private_data_replaced(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """Every document's text with pseudonyms for personal data.  Pass a secret
    ``key`` for data that leaves the house."""
    return documents(spark, data_dir).select("doc_id", pseudonymize(F.col("text"), key).alias("p")).select(
        "doc_id", "p.text", "p.n_found", "p.kinds")


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Shard and slot of every document, in shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("content"))
    placed = assign_shards(docs, n_shards, F.col("size"), F.col("content"), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return overlap(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 words or more
    that an earlier document has too."""
    kept = remove_repeats(documents(spark, data_dir), F.col("doc_id"), F.col("text"))
    return kept.select("doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies among all documents: sets of four-word n-grams that are at
    least 85 per cent alike."""
    return similar_groups(documents(spark, data_dir), F.col("doc_id"), F.col("text"), length=4, percent=85)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    rows = whiten(read_table(spark, data_dir, "embeddings"), F.col("embedding"), components=4)
    return rows.select("vec_id", "component", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"),
                       "whitened", "explained", "identity_error")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings")
    found = largest_products(rows, F.col("vec_id"), F.col("embedding"), F.col("vec_id") % 50 == 0, size=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    items = read_table(spark, data_dir, "benchmark")
    found = best_documents(documents(spark, data_dir), F.col("doc_id"), F.col("text"),
                           items, F.col("item_id"), F.col("text"), size=20)
    return found.select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")
