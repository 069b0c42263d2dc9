"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word has a fixed random index vector with two entries of +1 or -1. A word's own vector is
the sum of the index vectors of the words around it, over all documents, so words used alike get
alike vectors without any training. A document is the mean and spread of its words' vectors. A
network with one hidden layer, written in numpy and fitted to a bounded sample of labelled
documents, turns that into a probability, whose temperature is set on examples it has not seen.

Short words stand for themselves. Longer ones share a vector by case pattern and ending, and runs
of punctuation count as words, so that texts full of unseen words can still be judged. Words are
hashed to ``WORDS`` rows: the table has the same size for any corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecheck.llm.stage import without

WORDS, SIZE, REACH = 1 << 14, 32, 2
#: Labelled documents that the network is fitted to at most.
SAMPLE = 20_000
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_cells = np.random.default_rng(7).integers(0, SIZE, (WORDS, 2))
_signs = np.random.default_rng(8).choice([-1.0, 1.0], (WORDS, 2))


def word_key(token: str) -> str:
    """What a token counts as."""
    if not (token[0].isalnum() or token[0] == "_"):
        return token[:3]
    case = "A" if token.isupper() and len(token) > 1 else "a" if token.islower() else "9" if token.isdigit() else "Aa"
    return case + (token.lower() if len(token) <= 5 else "~" + token[-3:].lower())


def word_rows(text: str, known: dict[str, int]) -> np.ndarray:
    """The table row of each word of ``text``; ``known`` remembers words for the length of a task."""
    tokens = _TOKEN.findall(text)
    if len(known) > 100_000:
        known.clear()
    for token in set(tokens).difference(known):
        known[token] = zlib.crc32(word_key(token).encode()) % WORDS
    return np.array([known[t] for t in tokens], dtype=np.int64)


def count_contexts(texts: Iterable[str], table: np.ndarray, known: dict[str, int]) -> None:
    """Add the index vectors of each word's neighbours, up to ``REACH`` words away, to its row."""
    rows = [np.concatenate([word_rows(t, known), np.full(REACH, -1)]) for t in texts]
    words = np.concatenate(rows) if rows else np.empty(0, np.int64)
    for step in range(1, REACH + 1):
        a, b = words[:-step], words[step:]
        near = (a >= 0) & (b >= 0)
        a, b = a[near], b[near]
        for to, of in ((a, b), (b, a)):
            for k in range(2):
                table += np.bincount(to * SIZE + _cells[of, k], _signs[of, k], WORDS * SIZE)


def word_vectors(docs: DataFrame, text_column: str) -> np.ndarray:
    """Unit word vectors from all documents: ``WORDS`` rows of ``SIZE`` numbers, 2 MB."""
    names = [f"v{i}" for i in range(SIZE)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, known = np.zeros(WORDS * SIZE), {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                count_contexts(batch["text"].iloc[at : at + 500], table, known)
        found = table.reshape(WORDS, SIZE)
        used = np.flatnonzero(found.any(axis=1))
        yield pd.DataFrame(found[used], columns=names).assign(word=used)

    texts = docs.select(F.col(text_column).alias("text")).where("text != ''")
    parts = texts.mapInPandas(count, ", ".join(f"{n} double" for n in names) + ", word long")
    sums = parts.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    vectors = np.zeros((WORDS, SIZE))
    vectors[sums["word"]] = sums[names]
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(text: str | None, vectors: np.ndarray, known: dict[str, int]) -> np.ndarray:
    """Mean and spread of the word vectors, share of distinct words, and log of the word count."""
    rows = word_rows(text or "", known)
    if not rows.size:
        return np.zeros(2 * SIZE + 2, np.float32)
    found, times = np.unique(rows, return_counts=True)
    weight, own = (times / rows.size).astype(np.float32), vectors[found]
    mean = weight @ own
    spread = np.sqrt(np.maximum(weight @ own**2 - mean**2, 0))
    return np.concatenate([mean, spread, [found.size / rows.size, np.log1p(rows.size)]]).astype(np.float32)


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output before the sigmoid."""

    middle: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.middle) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 0) -> Network:
    """Adam on the log loss over four fifths of the rows; the temperature is set on the rest."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(y))
    aside, train = order[: len(y) // 5], order[len(y) // 5 :]
    middle, scale = x[train].mean(axis=0), x[train].std(axis=0) + 1e-3
    width = x.shape[1]
    weights = [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    net = Network(middle, scale, weights)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(train), max(1, len(train) // 128)):
            z = (x[rows] - middle) / scale
            h = np.tanh(z @ weights[0] + weights[1])
            p = 1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30)))
            wrong = (p - y[rows]) / len(rows)
            back = np.outer(wrong, weights[2]) * (1 - h**2)
            slopes = [z.T @ back + 1e-4 * weights[0], back.sum(axis=0), h.T @ wrong + 1e-4 * weights[2], wrong.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(aside):
        logits = net.logit(x[aside])
        loss = lambda t: np.mean(np.logaddexp(0, np.where(y[aside] > 0, -logits, logits) / t))
        net.temperature = float(min(np.geomspace(0.3, 10, 60), key=loss))
    return net


def score_documents(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
) -> DataFrame:
    """``docs`` with ``score``: the probability, from the text alone, that the label is 1.

    Word vectors cover all documents; the network sees at most ``sample`` labelled ones, chosen by
    a hash of their id. Null and empty texts share one score. Labels that are null or belong to no
    document are ignored; without both kinds of label every score is their share, or 0.5. An input
    column named ``score`` is replaced.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs, text_column))

    @F.pandas_udf("array<float>")
    def pooled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            yield pd.Series([pool(t, vectors.value, known) for t in texts])

    kept = docs.select(*without(docs, "score"))
    known = labels.select(F.col(id_column).alias("key"), F.col(label_column).alias("label")).where("key is not null and label is not null")
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)))
    examples = (
        docs.join(chosen, docs[id_column] == chosen["key"]).select("key", pooled(docs[text_column]).alias("x"), "label").toPandas().sort_values("key")
    )
    y = examples["label"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        return kept.withColumn("score", F.lit(float(y.mean()) if len(y) else 0.5))
    net = docs.sparkSession.sparkContext.broadcast(vars(fit(np.stack(examples["x"]).astype(float), y)))  # plain arrays: workers may lack this package

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        network = Network(**net.value)
        for texts in batches:
            x = [pool(t, vectors.value, known) for t in texts]
            yield pd.Series(network.probability(np.stack(x).astype(float)) if x else np.empty(0))

    return kept.withColumn("score", score(text_column))
