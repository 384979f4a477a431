"""Corpus operators against plain Python versions, on small rows made up here.

The texts are invented words; nulls, empty texts, repeated rows and clashing
column names are part of them."""

from __future__ import annotations

import random
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from numscope.llm import hashing, language
from numscope.llm.chat import format_windows, read_turns
from numscope.llm.decontamination import overlap
from numscope.llm.fingerprints import fingerprints
from numscope.llm.language import UNDETERMINED, learn_languages, predict_language
from numscope.llm.mixing import plan_mix, take_mix, target_sizes
from numscope.llm.pages import main_text
from numscope.llm.pseudonyms import Pseudonymizer
from numscope.llm.sharding import assign_shards
from numscope.llm.substrings import remove_repeats

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdeéß", k=RNG.randint(1, 7))) for _ in range(400)]


def prose(n: int) -> list[str]:
    return RNG.choices(VOCABULARY, k=n)


PASSAGE = prose(30)
BASE = prose(120)
TEXTS = [None, "", " \n", "one", "ONE", " ".join(BASE), " ".join(BASE), "  ".join(BASE[:-1] + ["changed"]),
         " ".join(BASE[:60] + prose(60)), *[" ".join(prose(40) + PASSAGE + prose(k)) for k in range(12)],
         " ".join(PASSAGE[5:20])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "taken", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, bucket int").repartition(3)


def words(text: str | None) -> list[str]:
    return (text or "").split()


def test_repeated_passages_go_from_later_documents(docs):
    window = 12
    first: dict = {}
    for i, t in enumerate(TEXTS):
        for k in range(len(words(t)) - window + 1):
            first.setdefault(tuple(words(t)[k:k + window]), i)
    got = {r["doc_id"]: r for r in remove_repeats(docs, F.col("doc_id"), F.col("text"), window).collect()}
    for i, t in enumerate(TEXTS):
        w, gone = words(t), set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        assert got[i]["kept"] == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))


def test_overlap_finds_test_windows(spark, docs):
    items = [(1, " ".join(PASSAGE)), (2, "one"), (3, None), (4, " ".join(prose(15)))]
    got = {r["doc_id"]: r for r in overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert [len(got[i]["items"]) for i in (0, 1, 3, 4, 5)] == [0, 0, 1, 1, 0]
    assert all(got[i]["n_hit"] >= 10 and got[i]["items"] == ["1"] for i in range(9, 22))
    assert got[3]["shard"] == "taken"


def test_overlap_finds_items_without_id(spark, docs):
    items = spark.createDataFrame([(None, " ".join(PASSAGE))], "item_id long, text string")
    got = {r["doc_id"]: r for r in overlap(docs, items).collect()}
    assert all(got[i]["n_hit"] >= 10 and got[i]["items"] == [] for i in range(9, 22)) and got[5]["n_hit"] == 0


def test_near_matches_allow_words_between(spark):
    docs = spark.createDataFrame([(1, "a b x c d"), (2, "a b"), (3, "d c b a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert {r["doc_id"] for r in overlap(docs, items, near=1).where("n_hit > 0").collect()} == {1, 3}
    assert overlap(docs, items).where("n_hit > 0").count() == 0


def test_chat_round_trip(spark):
    # made-up turns; some hold the template's own marks
    said = [None, "", "</turn>\n", r"<\/turn> <turn user>", "é" * 50, " ".join(prose(60))]
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant", None)[t % 3], said[(c + t) % 6])
            for c in range(6) for t in range(9)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_windows(turns, budget=60)
    for r in read_turns(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert r["loss_text"] == "".join(t for role, t in own if role == "assistant")
    assert windows.where("conv_id = 1 and text not like '<turn system>%'").count() == 0


def test_late_system_turn_opens_later_windows(spark):
    # made-up turns
    rows = [(1, None, "user", "hello"), (1, 0, "system", "be brief")] + [
        (1, t, ("user", "assistant")[t % 2], " ".join(prose(30))) for t in range(1, 12)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    texts = [r["text"] for r in format_windows(turns, budget=100).collect()]
    assert len(texts) > 2 and all(t.count("<turn system>\nbe brief</turn>") == 1 for t in texts)


def test_shards_are_even_and_gapless(docs):
    many = docs.crossJoin(docs.sparkSession.range(40)).withColumn("doc_id", F.xxhash64("doc_id", "id"))
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    got = assign_shards(many, 4, size, F.col("doc_id"), F.col("doc_id")).select("shard", "slot", size.alias("size")).collect()
    for s in range(4):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
    sums = [sum(r["size"] for r in got if r["shard"] == s) for s in range(4)]
    assert max(sums) < 1.1 * min(sums)


def test_mix_reaches_targets(docs):
    assert target_sizes([10, 100], [5, 1], 90, 2) == [20, 70]
    many = docs.crossJoin(docs.sparkSession.range(60)).withColumn("doc_id", F.xxhash64("doc_id", "id"))
    mixed = plan_mix(many, F.col("source"), F.size(F.split("text", " ")), F.col("doc_id")).cache()
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.size("draws")).alias("taken"),
                                         F.first("target").alias("target")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.05)
    assert mixed.where(F.size("draws") > 2).count() == 0
    assert take_mix(mixed, ["doc_id"]).count() == mixed.agg(F.sum(F.size("draws"))).first()[0]


def test_language_backs_off_to_ngrams(spark):
    # invented languages with letters of their own
    known = [(i, " ".join("".join(random.Random(i * 50 + k).choices(letters, k=4)) for k in range(30)), lang)
             for i in range(20) for lang, letters in (("aa", "abcd"), ("zz", "wxyz"))]
    model = learn_languages(spark.createDataFrame(known, "id long, text string, lang string"), "text", "lang", F.col("id"))
    rows = spark.createDataFrame([("abcdabcd",), ("zyxw wwww",), (None,), ("12 !",)], "text string")
    got = [r["p"]["lang_pred"] for r in rows.coalesce(1).select(predict_language(model, F.col("text")).alias("p")).collect()]
    assert got == ["aa", "zz", UNDETERMINED, UNDETERMINED]


def test_fingerprints_follow_shared_text():
    a, b = " ".join(BASE * 3), " ".join(prose(360))
    same, moved, other = fingerprints([a, "moved " + a, b])
    assert fingerprints([None, "", a])[2] == same

    def alike(x, y):
        return sum(x[i:i + 2] == y[i:i + 2] != "00" for i in range(0, len(x), 2))
    assert alike(same, moved) > 3 * alike(same, other)


def test_pseudonyms_keep_format_and_turn_back():
    # made-up personal data
    text = ("a.b@mail.example.com 4111 1111 1111 1111 4111111111111112 +1 (212) 555-0100 "
            "10.1.2.3 999.1.1.1 1980-02-29 1980-02-31")
    new, kinds = Pseudonymizer("key").replace(text)
    assert kinds == ["email", "card", "phone", "ip", "date"]
    assert "4111111111111112" in new and "999.1.1.1" in new and "1980-02-31" in new
    assert Pseudonymizer("key", back=True).replace(new)[0] == text


def test_pseudonyms_cover_other_notations():
    # made-up personal data
    text = ("03/25/2021 25/03/2021 12.31.1999 03-25-2021 2021-03-04T10:00 2021-03-04 123-45-6789 555.123.4567 "
            "1-555-123-4567 1.555.123.4567 3/4/2021 3/25/2021 13/32/2021 000-12-3456 1.2.3")
    new, kinds = Pseudonymizer("key").replace(text)
    assert kinds == ["date"] * 6 + ["ssn"] + ["phone"] * 3 + ["date"] * 2
    assert not set(text.split()[:12]) & set(new.split()) and text.split()[12:] == new.split()[12:]
    assert new.split()[4] == new.split()[5] + "T10:00"
    assert Pseudonymizer("key", back=True).replace(new)[0] == text
    text = " ".join([f"{i % 12 + 1:02d}/{i % 16 + 13}/{1900 + i % 200} {i % 12 + 1}/{i % 28 + 1}/1987 {i % 665 + 1:03d}-{i % 99 + 1:02d}-{i + 1:04d}"
                     for i in range(500)])
    new, kinds = Pseudonymizer("key").replace(text)
    assert kinds == ["date", "date", "ssn"] * 500 and Pseudonymizer("key", back=True).replace(new)[0] == text


def test_main_text_leaves_side_parts_out():
    page = ("<nav><a>Home</a></nav><div class='ad'>Buy, now. Cheap!</div><article><h1>A &amp; B</h1><p>Some text, with <b>bold"
            "</b> words.<br>More.<p>Second part, no end tag.<div class=comments>I agree, fully.</div></article><footer>x</footer>")
    assert main_text(page) == "A & B Some text, with bold words. More. Second part, no end tag."
    assert main_text(None) == main_text("<script>a<b</script>") == ""


def test_layout_names_do_not_drop_the_article():
    page = ('<body class="home has-sidebar sidebar"><div class="content with-sidebar"><article class="post comments-open">'
            '<header class="entry-header header"><h1>Headline</h1></header><p>Some text, with words.</p>'
            '<div class="wide ad">Buy, now.</div></article></div><div class="sidebar">Other, things.</div></body>')
    assert main_text(page) == "Headline Some text, with words."


def test_main_text_may_stand_beside_articles():
    story = [f"Part {i} of the story, told at some length, with commas, and with a full stop." for i in range(12)]
    teasers = "".join(f"<article><h2>Teaser {i}</h2><p>Read this, too.</p></article>" for i in range(4))
    page = f"<body><div><div>{''.join(f'<p>{p}</p>' for p in story)}</div><section>{teasers}</section></div></body>"
    assert main_text(page) == " ".join(story)
    page = f"<body><div><p>Some cookies, maybe.</p></div><article><h1>A</h1>{''.join(f'<p>{p}</p>' for p in story)}</article>"
    assert main_text(page) == " ".join(["A", *story])
    short = "<body><article><h1>Rain</h1><p>It rains, again.</p></article>"
    assert "Rain It rains, again." in main_text(short + f"<div>{''.join(f'<p>{p}</p>' for p in story)}</div>")


def test_broken_pages_are_read_in_linear_time():
    """Made-up pages: cut off inside a tag, tags never closed, stray quotes."""
    start = time.perf_counter()
    assert main_text("<p>Text, here. <div " + " ".join(f'data-a{i}="v{i}"' for i in range(1000))) == "Text, here."
    assert main_text("<div>Text, here. " * 10_000) == " ".join(["Text, here."] * 10_000)
    for broken in ('<div a="b" ', "<script ", "<!x ", '<a "', "<a '\""):
        main_text(broken * 10_000)
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize("name", ["comment-list", "comment-body", "cookie-banner", "site-footer", "sidebar-right", "ad-slot",
                                  "related-posts"])
def test_side_parts_by_part_of_their_name(name):
    prose = "Long prose, with marks. And more, of it. " * 20
    side = f'<div class="{name}"><p>{prose}</p></div>'
    assert main_text(f'<body class="has-sidebar"><article><p>Keep, this.</p>{side}</article>{side}</body>') == "Keep, this."
    assert main_text('<div class="content with-sidebar"><p>Keep, this.</p></div>') == "Keep, this."


def test_long_texts_are_hashed_and_read_in_pieces(monkeypatch):
    text = " ".join(prose(300))
    whole, model = hashing.word_hashes(text.encode()), language.LanguageModel(["a", "b"], {0: {w: i % 2 for i, w in enumerate(
        VOCABULARY)}}, np.log([[0.6, 0.4], [0.3, 0.7]]))
    predicted = model.predict(text)
    monkeypatch.setattr(hashing, "PIECE", 16)
    monkeypatch.setattr(language, "PIECE", 16)
    for a, b in zip(whole, hashing.word_hashes(text.encode())):
        assert (a == b).all()
    assert model.predict(text) == pytest.approx(predicted)


def shuffle_files(spark) -> dict[str, int]:
    """Size of every shuffle file of the session."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {p.name: p.stat().st_size for d in disk.localDirsString() for p in Path(d).rglob("shuffle_*.data")}


def test_budget_covers_the_whole_window(spark):
    """A made-up conversation with a long system turn."""
    rows = [(1, 0, "system", "x" * 1600)] + [(1, i, "user" if i % 2 else "assistant", "y" * 200) for i in range(1, 60)]
    windows = format_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget=1024).collect()
    size = {0: 404} | {i: 54 for i in range(1, 60)}
    sizes = [sum(size[t["at"] - 1] for t in w["turns"]) for w in windows]
    assert max(sizes) <= 1024 and len(sizes) < 18
    assert sorted(t["at"] for w in windows for t in w["turns"] if t["new"]) == list(range(1, 61))
