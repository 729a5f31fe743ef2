"""Operators over whole collections against plain versions and their own laws."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kasaflow.llm import near_duplicates
from kasaflow.llm.lm_scoring import SCORE_TURNS, HeldGains, fit_models, score_documents
from kasaflow.llm.mixing import area, mix_sources, rising_priority, word_targets
from kasaflow.llm.near_duplicates import (
    aligned_similarity,
    candidate_pairs,
    connected_groups,
    drop_duplicates,
    duplicate_groups,
    labelled_windows,
    pairs_with_shortest,
    rarest_windows,
    window_parity,
)
from kasaflow.llm.running import add_running_total, block_totals
from kasaflow.llm.sharding import pack, shard_documents
from kasaflow.llm.text import chunks
from kasaflow.session import materialize

from made_up import prose


def test_running_total_of_a_hot_group(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 10).alias("g"),
                                    F.xxhash64("id").alias("h"), (F.col("id") % 7).alias("v"))
    totals = block_totals(rows, "g", "h", "v", 9)
    got = add_running_total(rows, totals, "g", "h", ["id"], "v", "before", 9).toPandas().sort_values(["g", "h"])
    assert (got.groupby("g").v.cumsum() - got.v == got.before).all() and len(got) == 5000


def test_shards_are_balanced_and_whole(documents, no_documents):
    out = shard_documents(documents, shards=4).toPandas()
    assert len(out) == documents.count() and list(out.columns) == [*documents.columns, "shard", "slot"]
    for _, slots in out.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert out[out.text == prose(3, 81)].shard.nunique() == 1
    assert shard_documents(no_documents).count() == 0


def test_a_text_larger_than_a_shard_is_split(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1500, "same text here")
                                    .otherwise(F.concat(F.lit("text "), F.col("id"))).alias("text"))
    sizes = shard_documents(docs, shards=8).groupBy("shard").count().toPandas()["count"]
    assert len(sizes) == 8 and sizes.min() > 330 and sizes.max() < 420


def test_packing_balances_all_dimensions():
    sizes = np.random.default_rng(1).exponential(1, (3000, 3))
    load = np.array([sizes[pack(sizes, 10) == k].sum(axis=0) for k in range(10)])
    assert (load.max(axis=0) / load.mean(axis=0) < 1.02).all()


def test_word_targets_stop_and_are_shared_again():
    targets = word_targets(np.array([10.0, 1000.0, 500.0]), np.array([1.0, 2.0, 3.0]))
    assert targets.tolist() == pytest.approx([30, 592, 888])
    assert [round(area(rising_priority(i))[-1], 9) for i in range(4)] == [1, 2, 3, 1]


def test_mix_meets_targets_in_schedule_order(spark, no_documents):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"),
        F.repeat(F.lit("word "), (F.col("id") % 40).cast("int")).alias("text"), F.lit(1).alias("clash"))
    out = mix_sources(docs).toPandas()
    assert out.position.is_monotonic_increasing and out.position.between(0, 1).all()
    assert out.groupby("doc_id").size().max() <= 3
    for _, part in out.groupby("source", dropna=False):
        assert abs(part["size"].sum() - part.target.iloc[0]) <= 40
    early = lambda s: (out[out.source == s].position < 0.5).mean()
    assert early("s1") == pytest.approx(0.625, abs=0.03)  # weight falls from 1.5 to 0.5
    assert early("s2") == pytest.approx(0.5, abs=0.03)
    assert mix_sources(no_documents.drop("size")).count() == 0


def test_mix_of_odd_rows(documents):
    docs = documents.drop("size")
    out = mix_sources(docs, keep_untaken=True)
    assert out.select("doc_id").distinct().count() == docs.count()
    assert out.where("text IS NULL AND position IS NOT NULL").count() == 0


def test_groups_of_exact_and_near_copies(spark):
    def edited(text: str, places: range) -> str:
        words = text.split(" ")
        for i in places:
            words[i] = f"new{i}"
        return " ".join(words)

    base, passage = prose(1, 400).replace("\n", " "), prose(77, 60)
    rows = [(10, base), (11, base), (12, edited(base, range(50, 350, 100))), (13, edited(base, range(0, 400, 4))),
            (14, "short text"), (15, "short text"), (16, None), (17, None), (18, ""), (19, " ".join(reversed(base.split(" "))))]
    rows += [(100 + i, edited(base, range(i, 400, 200))) for i in range(150)]
    rows += [(500 + i, passage + " " + prose(500 + i, 60)) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    group = dict(duplicate_groups(docs).collect())
    assert len(group) == len(rows)
    assert {group[i] for i in [10, 11, 12, *range(100, 250)]} == {10}
    assert [group[i] for i in (13, 14, 15, 16, 17, 18, 19)] == [13, 14, 14, 16, 16, 18, 19]
    assert all(group[i] == i for i in range(500, 600))
    assert drop_duplicates(docs).count() == 1 + 5 + 100
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_rows_with_equal_ids_are_dropped_one_by_one(spark):
    copied, near, alone = prose(1, 300), prose(1, 299) + " end", prose(2, 300)
    rows = [(3, copied), (5, near), (5, alone), (7, alone), (8, "same row"), (8, "same row"), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = sorted(map(tuple, drop_duplicates(docs).collect()), key=str)
    assert left == sorted([(3, copied), (5, alone), (8, "same row"), (None, copied)], key=str)


def test_documents_meet_others_of_different_groups_only(spark):
    members = spark.createDataFrame([(7, 1, 1, 90), (7, 2, 2, 80), (7, 3, 2, 70), (7, 4, 2, 60), (8, 5, 5, 9), (8, 6, 5, 9)],
                                    "key bigint, a bigint, root bigint, windows bigint")
    assert sorted(map(tuple, pairs_with_shortest(members).collect())) == [(1, 4, 1, 2)]
    members = members.withColumn("parity", F.array_repeat(F.lit(0).cast("bigint"), near_duplicates.PARITY_NUMBERS))
    found = sorted(map(tuple, candidate_pairs(members, 0.0).collect()))
    assert found == [(2, 1, 2, 1), (3, 1, 2, 1), (4, 1, 2, 1)]


def test_all_documents_of_a_frequent_key_meet(spark, monkeypatch):
    """No pair is left out where a key is shared by many groups, nor where several tasks compare its documents."""
    members = spark.range(60).select(F.lit(7).cast("bigint").alias("key"), F.col("id").alias("a"), F.floor(F.col("id") / 2).alias("root"),
                                     F.lit(100).alias("windows"), F.array_repeat(F.lit(0).cast("bigint"), near_duplicates.PARITY_NUMBERS).alias("parity"))
    wanted = [(a, b, a // 2, b // 2) for a in range(60) for b in range(a) if a // 2 != b // 2]
    for rows in (2_000, 7):
        monkeypatch.setattr(near_duplicates, "KEY_ROWS", rows)
        assert sorted(map(tuple, candidate_pairs(members, 0.8).collect())) == wanted


def test_parity_never_exceeds_the_windows_that_differ():
    words = [prose(960, 150) + " " + prose(961 + i, 9 * i) for i in range(12)] + ["", "one", "two"]
    texts = next(chunks(pa.array(words)))
    found, first = labelled_windows(texts)
    whole, bits = [set(w.tolist()) for w in np.split(found, first[1:-1])], window_parity(texts)
    for i, a in enumerate(whole):
        for j, b in enumerate(whole):
            differing = int(np.bitwise_count(bits[i] ^ bits[j]).sum())
            assert differing <= len(a ^ b) and (differing > 0) == (a != b)


def test_texts_alike_only_by_way_of_the_shortest_are_grouped(spark):
    """Twelve texts share a passage; each is like the shortest one, but not like the one of the lowest id."""
    passage = prose(900, 200)
    docs = spark.createDataFrame(
        [(0, passage + " " + prose(901, 45)), (50, passage + " " + prose(902, 1))]
        + [(i, passage + " " + prose(910 + i, 30)) for i in range(1, 11)], "doc_id bigint, text string")
    groups = dict(duplicate_groups(docs).collect())
    assert {groups[i] for i in [*range(1, 11), 50]} == {groups[50]}


def test_similar_texts_share_one_of_their_rarest_windows():
    """All pairs of texts with a growing part of their own, for several ideas of which windows are frequent."""
    shared = prose(950, 120)
    words = [shared + " " + prose(951 + i, 2 * i) for i in range(20)] + ["", "one", "one", shared]
    texts = next(chunks(pa.array(words)))
    found, first = labelled_windows(texts)
    whole = [set(w.tolist()) for w in np.split(found, first[1:-1])]
    values, counts = np.unique(found, return_counts=True)
    similar = 0
    for common in (values[:0], values[counts > 1], values[::3]):
        rare, ends = rarest_windows(texts, common, counts[np.searchsorted(values, common)], 0.8)
        rare = [set(w.tolist()) for w in np.split(rare, ends[1:-1])]
        for i, a in enumerate(whole):
            assert rare[i] <= a and len(rare[i]) <= 0.2 * len(a) + 1
            for j, b in enumerate(whole[:i]):
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    similar += 1
                    assert rare[i] & rare[j]
    assert similar > 30


def test_alignment_heeds_the_order():
    a = np.arange(100, dtype=np.uint64)
    assert aligned_similarity(a, a) == 1 and aligned_similarity(a, a[::-1].copy()) < 0.8
    moved = np.concatenate((a[5:], a[:5]))
    assert aligned_similarity(a, moved) == pytest.approx(95 / 105)


def test_connected_groups_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 200)] + [(7, 7), (300, 301), (301, 300)]
    got = dict(connected_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**{i: 1 for i in range(2, 61)}, **{i: 100 for i in range(101, 200)}, 301: 300}


def test_lm_scores_tell_the_target_apart(spark, documents):
    def trade(text: str) -> str:
        for word, other in {"river": "ledger", "cloud": "invoice", "maple": "tariff", "orbit": "credit"}.items():
            text = text.replace(word, other)
        return text

    rows = [(i, prose(i, 200) if i % 2 else trade(prose(i, 200))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    models = fit_models(docs, docs.where("doc_id % 2 = 0 AND doc_id < 200").select("doc_id"))
    scores = score_documents(docs.where("doc_id >= 200"), models).select("doc_id", "lm.score").toPandas()
    like_target = scores.score < scores.score.median()
    assert (like_target == (scores.doc_id % 2 == 0)).mean() > 0.95
    odd = {r["doc_id"]: r["lm"] for r in score_documents(documents, models).collect()}
    assert odd[200]["score"] is None and odd[201]["n_words"] == 0 and odd[203]["n_words"] == 30_000
    empty = fit_models(docs.limit(0), docs.select("doc_id"))
    assert score_documents(docs, empty).where("lm.score IS NULL").count() == 0


def test_scoring_sends_a_share_of_the_keys_at_a_time():
    texts = next(chunks(pa.array([prose(1, 300), "amber " * 50])))
    none_held = HeldGains(np.zeros(2), np.zeros(0, np.uint64), np.zeros((2, 0)))
    turns = [none_held.split(texts, turn) for turn in range(SCORE_TURNS)]
    assert all(n_words.tolist() == [300, 50] for n_words, *_ in turns)
    assert sum(n.sum() for *_, n in turns) == 2 * 350  # each word, alone and after the one before it
    keys = [keys for *_, keys, _ in turns]
    assert max(map(len, keys)) < sum(map(len, keys)) / 2


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffle_files()
    stored = materialize(spark.range(1000).repartition(4, "id"))
    assert shuffle_files() <= before and stored.count() == 1000


def test_every_target_document_is_in_the_target_model(spark):
    """Two halves that mirror each other, one of them the target, have opposite scores."""
    docs = spark.range(41_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "amber fjord")
                                      .otherwise("maple orbit").alias("text"))
    models = fit_models(docs, docs.where("doc_id % 2 = 0"))
    target, other = (r["lm"]["score"] for r in score_documents(docs.limit(2), models).orderBy("doc_id").collect())
    assert target < 0 and target == pytest.approx(-other)


def test_lm_losses_match_a_plain_model_wherever_gains_are_kept(spark):
    """Rare words count in a large corpus too, and it makes no difference which gains the tasks hold."""
    texts = ["rare fjord rare fjord", "amber maple amber", "amber fjord once", None, "amber fjord once", "maple"]
    rows = [(i, text) for i, text in enumerate(texts)] + [(1, texts[1])] + [(10 + i, "stone " * 1000) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    target = {0, 1, 5}

    words, bigrams, contexts = [Counter(), Counter()], [Counter(), Counter()], [Counter(), Counter()]
    for i, text in rows:
        found = (text or "").split()
        words[i not in target].update(found)
        bigrams[i not in target].update(zip(["", *found], found))
    known = {w for w in words[0] | words[1] if words[0][w] + words[1][w] >= 2}
    pairs = {b for b in bigrams[0] | bigrams[1] if bigrams[0][b] + bigrams[1][b] >= 2}
    for model in (0, 1):
        for b in pairs:
            contexts[model][b[0]] += bigrams[model][b]

    def loss(text: str, model: int) -> float:
        found, total = text.split(), words[model].total() + len(known) + 1
        rare = sum(n for w, n in words[model].items() if w not in known)
        p = [0.3 * ((words[model][w] if w in known else rare) + 1) / total
             + 0.7 * (bigrams[model][v, w] / (contexts[model][v] + 1) if (v, w) in pairs else 0)
             for v, w in zip(["", *found], found)]
        return -np.log(p).mean()

    results = []
    for share in (0, 1e-4, 2):
        scored = score_documents(docs, fit_models(docs, docs.where(F.col("doc_id").isin(target)), share))
        results.append(sorted((r["doc_id"], *r["lm"]) for r in scored.where("text IS NOT NULL").collect()))
    assert results[0] == results[1] == results[2] and len(results[0]) == len(rows) - 1
    for i, n_words, target_loss, background_loss, score in results[0]:
        text = dict(rows)[i]
        assert n_words == len(text.split()) and score == target_loss - background_loss
        assert [target_loss, background_loss] == pytest.approx([loss(text, 0), loss(text, 1)], abs=1e-6)
