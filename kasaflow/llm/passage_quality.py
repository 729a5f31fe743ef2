"""Quality scores by attention over the passages of a document.

A document is a bag of passages with one label.  Every passage is encoded from
what its bytes look like in pairs and from its hashed words.  A gated attention
layer, learned from document labels alone, gives each passage a weight; the
weighted mean of the encoded passages stands for the document and is scored.
So a few poor passages in a long text can decide, and whole texts are read.

The model is fitted on at most ``FIT_ROWS`` labelled documents of together at
most ``FIT_BYTES``, chosen by a hash of their id; every document is scored.

Defined results: a NULL or blank text is one empty passage and gets the score
the model gives that.  Without labelled rows of both kinds every score is the
share of good labels (0.5 without labels).  Extra columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasaflow.llm.text import Texts, chunks, find_words, hash_ranges

PASSAGE_WORDS = 64
WORD_BUCKETS = 128
FIT_ROWS = 6_000
FIT_BYTES = 24_000_000

#: Kinds of bytes that are told apart; all others share one more kind.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,", ";:", "!?",
         "'\"()[]-", "#", "$%", "&*", "|<>", "{}=+~^_`\\/@")
OTHER_KIND = len(KINDS)
LETTER_BEYOND_ASCII = OTHER_KIND + 1
N_KINDS = LETTER_BEYOND_ASCII + 1
FEATURES = N_KINDS * N_KINDS + WORD_BUCKETS + 2


def _kind_table() -> np.ndarray:
    table = np.full(256, OTHER_KIND, np.int64)
    table[128:] = LETTER_BEYOND_ASCII
    for kind, characters in enumerate(KINDS):
        table[list(characters.encode())] = kind
    return table


_KIND = _kind_table()


def passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage, and each text's first passage.

    A passage has ``PASSAGE_WORDS`` words, the last one of a text what is left;
    a text without words is one passage.
    """
    words = find_words(texts)
    count = words.per_text()
    per_text = np.maximum(-(-count // PASSAGE_WORDS), 1)
    first = np.concatenate(([0], np.cumsum(per_text)))
    n = int(first[-1])
    text = np.repeat(np.arange(len(texts)), per_text)
    number = np.arange(n) - first[text]
    begin = texts.offsets[:-1][text].copy()
    later = number > 0
    begin[later] = words.start[words.first[text[later]] + PASSAGE_WORDS * number[later]]
    size = np.diff(np.append(begin, len(texts.data)))

    kind = _KIND[texts.data]
    pairs = kind[:-1] * N_KINDS + kind[1:]
    of_byte = np.repeat(np.arange(n), size)[:len(pairs)]
    looks = np.bincount(of_byte * N_KINDS**2 + pairs, minlength=n * N_KINDS**2).reshape(n, -1)
    looks = np.sqrt(looks / np.maximum(size, 1)[:, None])

    place = np.arange(len(words.start)) - np.repeat(words.first[:-1], count)
    of_word = np.repeat(first[:-1], count) + place // PASSAGE_WORDS
    bucket = (hash_ranges(texts.data, words.start, words.end) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    used = np.bincount(of_word * WORD_BUCKETS + bucket, minlength=n * WORD_BUCKETS).reshape(n, -1)
    n_words = used.sum(axis=1)
    shares = used / np.maximum(n_words, 1)[:, None]
    sameness = np.sqrt((shares**2).sum(axis=1))
    length = np.log1p(n_words) / np.log1p(PASSAGE_WORDS)
    return np.column_stack((looks, np.sqrt(shares), sameness, length)).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class PassageModel:
    """Encoder, gated attention and scorer; ``prior`` is the score where nothing was learned."""

    prior: float = 0.5
    weights: dict[str, np.ndarray] | None = None

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text, from its passages."""
        if self.weights is None:
            return np.full(len(first) - 1, self.prior)
        return _sigmoid(_forward(self.weights, features, first)["logit"])


def _forward(w: dict[str, np.ndarray], features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Encodes passages, weighs those of each text and scores their weighted mean."""
    starts, text = first[:-1], np.repeat(np.arange(len(first) - 1), np.diff(first))
    encoded = np.tanh((features - w["mean"]) @ w["encode"] + w["encode_bias"])
    content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
    pull = (content * gate) @ w["attend"]
    share = np.exp(pull - np.maximum.reduceat(pull, starts)[text])
    share /= np.add.reduceat(share, starts)[text]
    document = np.add.reduceat(share[:, None] * encoded, starts, axis=0)
    return {"text": text, "encoded": encoded, "content": content, "gate": gate, "share": share,
            "document": document, "logit": document @ w["judge"] + w["judge_bias"][0]}


def _gradients(w: dict[str, np.ndarray], features: np.ndarray, first: np.ndarray,
               labels: np.ndarray) -> dict[str, np.ndarray]:
    """How the mean log loss changes with every weight."""
    f = _forward(w, features, first)
    text, encoded, content, gate, share = (f[k] for k in ("text", "encoded", "content", "gate", "share"))
    wrong = (_sigmoid(f["logit"]) - labels) / len(labels)
    to_document = wrong[:, None] * w["judge"]
    to_share = (encoded * to_document[text]).sum(axis=1)
    to_pull = share * (to_share - np.add.reduceat(share * to_share, first[:-1])[text])
    to_both = to_pull[:, None] * w["attend"]
    to_content, to_gate = to_both * gate * (1 - content**2), to_both * content * gate * (1 - gate)
    to_encoded = share[:, None] * to_document[text] + to_content @ w["content"].T + to_gate @ w["gate"].T
    to_encoded *= 1 - encoded**2
    return {"encode": (features - w["mean"]).T @ to_encoded, "encode_bias": to_encoded.sum(axis=0),
            "content": encoded.T @ to_content, "gate": encoded.T @ to_gate, "attend": (content * gate).T @ to_pull,
            "judge": f["document"].T @ wrong, "judge_bias": wrong.sum(keepdims=True)}


def train(features: np.ndarray, first: np.ndarray, labels: np.ndarray, width: int = 24, turns: int = 40,
          batch: int = 128, rate: float = 0.01, decay: float = 1e-4, seed: int = 5) -> dict[str, np.ndarray]:
    """Learns all weights together from document labels, by Adam over shuffled batches of documents."""
    rng = np.random.default_rng(seed)
    start = lambda *shape: (rng.normal(0, 1 / np.sqrt(shape[0]), shape)).astype(np.float32)
    fixed = {"mean": features.mean(axis=0)}
    w = {"encode": start(features.shape[1], width), "encode_bias": np.zeros(width, np.float32),
         "content": start(width, width), "gate": start(width, width), "attend": start(width),
         "judge": start(width), "judge_bias": np.zeros(1, np.float32)}
    slope = {k: np.zeros_like(v) for k, v in w.items()}
    power = {k: np.zeros_like(v) for k, v in w.items()}
    sizes, step = np.diff(first), 0
    for turn in range(turns):
        order = rng.permutation(len(labels))
        for i in range(0, len(order), batch):
            some = order[i:i + batch]
            begin = np.concatenate(([0], np.cumsum(sizes[some])))
            rows = np.arange(begin[-1]) + np.repeat(first[some] - begin[:-1], sizes[some])
            step += 1
            for k, g in _gradients(w | fixed, features[rows], begin, labels[some]).items():
                g = g + decay * w[k]
                slope[k] = 0.9 * slope[k] + 0.1 * g
                power[k] = 0.999 * power[k] + 0.001 * g**2
                change = slope[k] / (1 - 0.9**step) / (np.sqrt(power[k] / (1 - 0.999**step)) + 1e-8)
                w[k] = (w[k] - rate * (1 - turn / turns) * change).astype(np.float32)
    return w | fixed


def _encode(batches):
    """The features of all passages of each labelled text, as bytes."""
    for batch in batches:
        packed = []
        for texts in chunks(batch["text"]):
            features, first = passage_features(texts)
            packed += [features[i:j].astype(np.float16).tobytes() for i, j in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(packed, pa.binary())],
                                         names=["doc_id", "quality", "passages"])


def fit_passage_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS,
                      fit_bytes: int = FIT_BYTES) -> PassageModel:
    """Learns from documents whose ``doc_id`` has a ``quality`` of 1 (good) or 0 in ``labels``.

    Of at most ``fit_rows`` such rows, taken by the hash of their id, those are
    used whose texts together have at most ``fit_bytes``; a text that would pass
    the bound is left out whole.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sizes = found.groupBy("doc_id").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size"))
    used, total = [], 0
    for row in sizes.orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        if total + row["size"] <= fit_bytes:
            used.append((row["doc_id"],))
            total += row["size"]
    if not used:
        return PassageModel()
    ids = docs.sparkSession.createDataFrame(used, docs.select("doc_id").schema)
    rows = (found.join(F.broadcast(ids), "doc_id").select("doc_id", "quality", "text")
            .mapInArrow(_encode, found.select("doc_id", "quality").schema.add("passages", "binary")).toArrow())
    rows = rows.sort_by([("doc_id", "ascending"), ("quality", "ascending"), ("passages", "ascending")])
    labels = rows["quality"].to_numpy().astype(np.float32)
    if labels.min() == labels.max():
        return PassageModel(float(labels.mean()))
    passages = [np.frombuffer(x.as_buffer(), np.float16).reshape(-1, FEATURES) for x in rows["passages"]]
    first = np.concatenate(([0], np.cumsum([len(p) for p in passages])))
    return PassageModel(float(labels.mean()), train(np.concatenate(passages).astype(np.float32), first, labels))


def score_quality(docs: DataFrame, model: PassageModel, name: str = "quality_score") -> DataFrame:
    """``docs`` plus ``name``, the probability (0 to 1) that the text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        parts = [shared.value.score(*passage_features(texts)) for texts in chunks(column)]
        return pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.float64))

    score.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return docs.withColumn(name, F.arrow_udf(score, "double")("text"))
