"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from kasaflow.llm.phrases import collocations, phrase_counts


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_counts(docs: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][""] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(docs: list[tuple], least: int, reported: int) -> list[tuple]:
    out = []
    for lang, f in plain_counts(docs).items():
        candidates = [p for p in f if " " in p and f[p] >= least]
        rows = []
        for phrase in candidates:
            a, words = f[phrase], phrase.split(" ")
            if any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * f[longer] >= 50 * a for longer in candidates):
                continue
            cuts = []
            for k in range(1, len(words)):
                l, r = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1_000_000 * a * a // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            rows.append((phrase, a, l, r, f[""], score))
        rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        out += [(lang, i, *row) for i, row in enumerate(rows[:reported], 1)]
    return out


def made_up_documents() -> list[tuple]:
    """Random words, of which some follow each other more often than others."""
    rng = random.Random(11)
    words = ["New", "york", "city", "éa", "ÉA", "a|b", "the", "of", "tall", "tree", " x", "ß"]
    docs = []
    for i in range(300):
        out = []
        for _ in range(rng.randrange(40)):
            out.append(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " ! "]))
            if rng.random() < 0.3:
                out.append(rng.choice(["new york city ", "tall  tree\t", "of the "]))
        docs.append((i, "".join(out), ["en", "de", None, "und"][i % 4]))
    return docs + [(900, None, "en"), (901, "", None), (902, " ,. ", "fr"), (903, "one two", "xx"), (904, "la la " * 9000, "en")]


def test_collocations_equal_the_plain_count(spark):
    docs = made_up_documents()
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").repartition(7)
    for least, reported in ((10, 2000), (4, 5)):
        got = [tuple(r) for r in collocations(table, least, reported).collect()]
        assert sorted(got) == sorted(plain_collocations(docs, least, reported))
        assert len(got) > 10


def test_counts_are_whole_for_any_number_of_shards(spark, no_documents):
    docs = made_up_documents()
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").repartition(9)
    expected = {(lang, p): n for lang, f in plain_counts(docs).items() for p, n in f.items() if n >= 10 or not p}
    for shards in (1, 4, 20):
        assert {(r.lang, r.phrase): r.n for r in phrase_counts(table, shards=shards).collect()} == expected
    assert collocations(no_documents).count() == 0


def test_scores_pass_64_bits(spark):
    """A word that stands alone millions of times: squares of counts times a million exceed a long."""
    row = spark.createDataFrame([("en", "p q " * 2_000_000)], "lang string, text string")
    got = {r.phrase: (r.a, r.l, r.r, r.score) for r in collocations(row).collect()}
    n = 2_000_000
    assert got["p q p"] == (n - 1, n, n - 1, 1_000_000 * (n - 1) // n)
