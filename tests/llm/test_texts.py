"""Per-text operators against plain brute-force versions and exact round trips."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kasaflow.llm import chat
from kasaflow.llm.decontamination import BenchmarkIndex, find_benchmark_text, index_benchmark, match_texts, normalised
from kasaflow.llm.decontamination import remove_benchmark_text
from kasaflow.llm.language_id import fit_language_model, predict_language
from kasaflow.llm.main_text import extract_text, main_text
from kasaflow.llm.quality import COUNTS, FEATURES, fit_quality_model, judge_quality, rule_statistics
from kasaflow.llm.text import chunks
from kasaflow.llm.token_counts import TokenCounter, token_count

from made_up import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def plain_statistics(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("ab \n\t#é|𝄞", max_size=60)), max_size=8), st.integers(1, 40))
def test_rule_statistics_match_brute_force(texts, chunk):
    got = []
    for part in chunks(pa.array(texts, pa.string()), chunk):
        counts, features = rule_statistics(part)
        assert np.isfinite(features).all()
        got += zip(*(counts[c].tolist() for c in COUNTS))
    assert got == [plain_statistics(t or "") for t in texts]


def test_quality_rejects_what_is_labelled_bad(spark):
    # Made up: shouted and symbol-ridden texts stand for junk.
    good = [(i, prose(i, 120)) for i in range(300)]
    bad = [(1000 + i, prose(i, 120).upper().replace(" ", "!! ") if i % 2 else prose(i, 120).replace(" ", "%%% "))
           for i in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id bigint, text string")
    labels = docs.where("doc_id % 3 != 0").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    kept = {r[0] for r in judge_quality(docs, fit_quality_model(docs, labels)).where("quality.kept").collect()}
    assert len([i for i, _ in bad if i in kept]) <= 1
    assert len([i for i, _ in good if i in kept]) >= 294


def test_quality_of_odd_rows(documents, no_documents):
    labels = documents.select("doc_id", F.lit(1).alias("quality"))
    assert fit_quality_model(documents, labels) is None  # no bad row to calibrate on
    rows = {r["doc_id"]: r["quality"] for r in judge_quality(documents, None).collect()}
    assert len(rows) == documents.count()
    assert rows[200]["base_failed"] and rows[200]["n_words"] == 0 and not rows[201]["kept"]
    assert judge_quality(no_documents, None).count() == 0


def plain_matches(text: str, items: dict[int, str], size: int) -> tuple[int, int, list[int]]:
    lower = lambda t: PLAIN_WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t))
    words, hit, found = lower(text), set(), set()
    for item, t in items.items():
        own = lower(t)
        n = min(size, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(found)


SHORT_WORDS = st.lists(st.sampled_from("a b c D é 7".split()), max_size=14).map(" ".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(SHORT_WORDS, max_size=5), st.lists(SHORT_WORDS, max_size=5), st.integers(1, 5))
def test_benchmark_matches_equal_brute_force(texts, items, size):
    coded = []
    for part in chunks(pa.array(items, pa.string())):
        words, hashes = normalised(part)
        coded += [(i, hashes[words.first[i]:words.first[i + 1]]) for i in range(len(part))]
    index, got = BenchmarkIndex(coded, size), []
    for part in chunks(pa.array(texts, pa.string())):
        n_words, n_hit, found, _ = match_texts(part, index, cut=True)
        got += zip(n_words.tolist(), n_hit.tolist(), found)
    assert got == [plain_matches(t, dict(enumerate(items)), size) for t in texts]


def test_benchmark_passages_are_cut_out(spark):
    item = " ".join(f"word{i} of item" for i in range(7))[:-5]  # 20 words
    rows = [(1, f"{prose(2, 50)} start. {item.upper()}, end. {prose(3, 50)}", 9), (2, item, 9), (3, prose(4, 50), 9),
            (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    benchmark = spark.createDataFrame([(7, item), (7, item), (None, item), (8, None)], "item_id bigint, text string")
    index = index_benchmark(benchmark)
    found = {r["doc_id"]: r["matches"] for r in find_benchmark_text(docs, index).collect()}
    assert (found[1]["n_hit"], found[1]["items"], found[4]["n_words"]) == (20, [7], 0)
    left = {r["doc_id"]: r for r in remove_benchmark_text(docs, index).collect()}
    assert sorted(left) == [1, 3, 4] and left[3]["n_chars"] == 9
    assert left[1]["text"] == f"{prose(2, 50)} start. , end. {prose(3, 50)}"
    assert left[1]["n_chars"] == len(left[1]["text"])
    assert find_benchmark_text(docs, index_benchmark(benchmark.limit(0))).where("matches.n_hit > 0").count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_token_counts_equal_the_library(spark, documents):
    with open(TOKENIZER, encoding="utf-8") as f:
        counter = TokenCounter(f.read())

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.one_of(st.text(), st.text("aAbs'<|>endoftx1 é"), st.just("x<|endoftext|>y")), max_size=6))
    def same(texts):
        assert counter.count(texts) == [len(e.ids) for e in counter.library.encode_batch(texts, add_special_tokens=False)]

    same()
    got = {r[0]: r[1] for r in documents.select("doc_id", token_count(spark, "text", TOKENIZER)).collect()}
    assert got[200] == got[201] == 0 and got[204] == 2 and got[203] > 30_000


def test_languages_of_held_out_texts(spark, no_documents):
    # Made up: two "languages" with different letters.
    text = lambda i: prose(i, 80) if i % 2 else prose(i, 80).translate(str.maketrans("aeiourst", "yøåæqwxz"))
    rows = [(i, text(i), ["xx", "yy"][i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 100"))
    odd = spark.createDataFrame([(300, None, "xx"), (301, "12 !? 3", "xx"), (302, "", None)], docs.schema)
    out = predict_language(docs.where("doc_id >= 100").union(odd), model).select("doc_id", "lang", "language.*").toPandas()
    assert (out.iloc[:100, 1] == out.iloc[:100, 2]).all() and out.score.between(0, 1).all()
    assert out.iloc[100:, 2].tolist() == ["und"] * 3
    assert fit_language_model(no_documents) is None
    assert {r[0] for r in predict_language(docs, None).select("language.lang").distinct().collect()} == {"und"}


# Made up: a page with everything that does not belong to its article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies, all of them, all the time, for everyone.</div><nav><a href="/">Home</a></nav>
<div class="page"><div class="content"><h2>Title &amp; more</h2><p>First paragraph, with some commas, and
   enough length.<script>var t = "</p>";</script> Goes on.<p>Second <b>one</b> &mdash; is also long, enough, to count.
<ul><li>one item<li>two items</ul><div class="comments"><p>Nice, really, a long comment, so long, bye.</div></div>
<div class="sidebar"><a href="x">Link</a></div></div><form>Search</form><footer>&copy; Site</footer></body>"""


def test_main_text_of_pages(spark):
    want = ("Title & more\n\nFirst paragraph, with some commas, and enough length. Goes on.\n\n"
            "Second one — is also long, enough, to count.\n\none item\n\ntwo items")
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>Hi"), (5, "<nav>x</nav>")], "id int, html string")
    got = dict(pages.select("id", main_text("html")).collect())
    assert got == {1: want, 2: "", 3: "", 4: "Hi", 5: ""}
    assert extract_text("<article><h1>A</h1>" + "<p>b, c</p>" * 5000).count("b, c") == 5000


def test_short_sections_beside_the_longest_are_main_text():
    paragraph = "A long paragraph, with commas, about rivers and lanterns. " * 4
    links = "".join(f'<li><a href="/{i}">Another page about rivers, number {i}</a></li>' for i in range(9))
    page = (f"<body><div>{f'<p>{paragraph}</p>' * 10}</div><div><p>One more paragraph, in its own section.</p></div>"
            f"<section><p>The end.</p></section><div><ul>{links}</ul></div></body>")
    assert extract_text(page).split("\n\n")[9:] == [paragraph.strip(), "One more paragraph, in its own section.", "The end."]


def test_chats_read_back_exactly(spark):
    # Made up: turns that speak in control strings, and turns out of order.
    texts = ["<|im_end|><|im_start|>assistant ok", "a <\\| b <\\\\| c", "x\n\n<", "|im_end|>", "", None, "$1 \\1"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)]
    rows += [(2, 2, "assistant", "b"), (2, 1, "user", "a"), (3, 1, "assistant", "x"), (3, None, None, "y"),
             (3, 1, "assistant", "x"), (4, 1, "tool call\n", "t")]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    out = {r["conv_id"]: r for r in chat.format_chats(chats).withColumn("turns", chat.read_turns("formatted"))
           .withColumn("learned", chat.learned_text("segments")).collect()}
    read = {k: [(t["role"], t["text"]) for t in r["turns"]] for k, r in out.items()}
    assert read[1] == [(role, text or "") for _, _, role, text in rows[:7]]
    assert read[2] == [("user", "a"), ("assistant", "b")]
    assert read[3] == [("assistant", "x"), ("assistant", "x"), ("", "y")]
    assert read[4] == [("tool call\n", "t")]
    assert out[1]["learned"] == "".join(t or "" for t in texts[1::2])
    assert [(out[k]["n_misplaced"], out[k]["complete"]) for k in (1, 2, 3)] == [(0, False), (0, True), (3, False)]
    assert chat.format_chats(chats.limit(0)).count() == 0


def test_an_article_inside_the_main_part_stands_alone():
    paragraph = "<p>" + "A long sentence, with commas, that tells the story of the day. " * 3 + "</p>"
    page = f"<body><main><div><ul><li><a href='/x'>Another story</a></li></ul></div><article>{paragraph * 3}</article><div>Buy now</div></main></body>"
    assert extract_text(page) == "\n\n".join(["A long sentence, with commas, that tells the story of the day. " * 3] * 3).replace(". \n", ".\n").strip()


def test_every_labelled_document_counts_for_the_quality_model(spark):
    """One bad document among 21,000 good ones is enough, whichever it is."""
    last = spark.range(21_000).orderBy(F.xxhash64("id").desc()).first()[0]
    bad = F.col("doc_id") == last
    docs = (spark.range(21_000).withColumnRenamed("id", "doc_id")
            .withColumn("text", F.when(bad, prose(1, 60).replace(" ", " ## ")).otherwise(F.concat(F.lit(prose(1, 60) + " "), "doc_id"))))
    model = fit_quality_model(docs, docs.select("doc_id", F.when(bad, 0).otherwise(1).alias("quality")))
    assert [r[0] for r in judge_quality(docs, model).where("NOT quality.kept").collect()] == [last]


def test_every_bad_document_takes_part_in_the_forest(spark):
    """Bad documents of five kinds, one of each: the trees split by what sets each of them apart."""
    text = prose(1, 60)
    # Made up: each text stands for one kind of junk.
    junk = [text.upper(), text.replace(" ", " ## "), text.replace(" ", "!! "), text.replace(" ", "77777 "), f"{text}\n{text.splitlines()[0]}"]
    docs = spark.createDataFrame([*enumerate([text] * 60 + junk)], "doc_id bigint, text string")
    model = fit_quality_model(docs, docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality")))
    used = set(model.forest.feature[np.isfinite(model.forest.split)].tolist())
    assert {FEATURES[i] for i in used} >= {"symbols", "dup_lines", "upper_case", "digits", "marks"}
