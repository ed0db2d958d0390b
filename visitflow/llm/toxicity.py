"""Toxicity scores from a sparse linear model.

Features are hashed words, pairs of neighbours and pairs with one word between
them. FTRL-proximal training gives every coordinate its own learning rate and
sets most weights to exactly zero, so the model that travels to the tasks is a
short list."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.common import Remembered, hashes, mixed
from visitflow.operators.sizing import materialize_counted

BITS = 20
# Different labelled texts used for training, about.
MAX_LABELLED = 8_000
THRESHOLD = 0.3


def _core(word: str) -> int:
    """Hash of a word without case and the marks around it; 0 if none is left."""
    word = unicodedata.normalize("NFKC", word).casefold()
    first, last = 0, len(word)
    while first < last and not word[first].isalnum():
        first += 1
    while last > first and not word[last - 1].isalnum():
        last -= 1
    return xxhash.xxh3_64_intdigest(word[first:last]) if last > first else 0


def word_features(text: str, known: Remembered) -> np.ndarray:
    """Hashed words, neighbours and skip-grams of a text, with repeats."""
    h = hashes(text.split(), known)
    h = h[h != 0]
    one, odd = np.uint64(1), np.uint64(0x9E3779B97F4A7C15)
    parts = [h, mixed(h[:-1] * odd + h[1:]), mixed(h[:-2] * odd + h[2:] + one)]
    return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class SparseWeights:
    """Places and values of the weights that are not zero."""

    index: np.ndarray
    value: np.ndarray
    bias: float


def train_ftrl(features: list[np.ndarray], labels: np.ndarray, passes: int = 4, alpha: float = 0.3, beta: float = 1.0,
               l1: float | None = None, l2: float = 0.5) -> SparseWeights:
    """Logistic regression on binary features by FTRL-proximal.

    z and n hold the shifted gradient sum and the squared gradient sum of each
    coordinate; a weight is zero while |z| is within ``l1``. What chance adds up
    grows with the number of examples, and so does ``l1`` unless given. The
    bias, in the last place, is not regularized."""
    l1 = 0.5 + len(labels) / 700 if l1 is None else l1
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    rate = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    prior = float(np.log(rate / (1 - rate)))

    def weights(i: np.ndarray) -> np.ndarray:
        w = -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2)
        w[np.abs(z[i]) <= l1] = 0
        last = i == size
        w[last] = -z[size] / ((beta + np.sqrt(n[size])) / alpha)
        return w

    order = np.random.default_rng(1)
    for _ in range(passes):
        for row in order.permutation(len(labels)):
            i = np.append(features[row], size)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(prior + w.sum(), -30, 30))) - labels[row]
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - sigma * w
            n[i] += g * g
    w = weights(np.arange(size + 1))
    used = np.flatnonzero(w[:-1])
    return SparseWeights(used, w[used].astype(np.float64), prior + float(w[-1]))


def training_texts(docs: DataFrame, labels: DataFrame | None = None, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``text`` and ``toxic`` of the different labelled texts used for training.

    Labels meet the hashes of the texts. Only the chosen texts are then fetched,
    so the others never leave the task that reads them."""
    hashed = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("h", F.xxhash64("text"))
    marked = hashed if labels is None else hashed.select("doc_id", "h").join(labels.select("doc_id", "toxic"), "doc_id")
    marked = marked.where(F.col("toxic").isin(0, 1)).select("h", F.col("toxic").cast("double").alias("toxic"))
    different = materialize_counted(marked.distinct())
    chosen = different.df
    if different.rows > max_labelled:
        chosen = chosen.where(F.pmod(F.xxhash64("h"), F.lit(different.rows)) < max_labelled)
    found = hashed.select("h", "text").join(F.broadcast(chosen), "h")
    return found.groupBy("h", "toxic").agg(F.first("text").alias("text")).select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame | None = None, max_labelled: int = MAX_LABELLED) -> SparseWeights:
    """Train on ``text`` and ``toxic`` (0 or 1; other labels are left out).

    ``labels`` may hold ``toxic`` apart from the texts, by ``doc_id``. About
    ``max_labelled`` different texts are used at most, chosen by their hash;
    scoring has no such bound. Tasks turn whole texts into features; the Spark
    driver trains on those. Without examples every text gets the same low score."""

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Remembered(_core)
        for batch in batches:
            yield pd.DataFrame({
                "found": [np.unique(word_features(t, known)).astype("<i4").tobytes() for t in batch["text"]],
                "toxic": batch["toxic"],
            })

    got = training_texts(docs, labels, max_labelled).mapInPandas(features, "found binary, toxic double").toPandas()
    got = got.sort_values(["toxic", "found"])
    return train_ftrl([np.frombuffer(x, dtype="<i4").astype(np.int64) for x in got["found"]], got["toxic"].to_numpy())


def toxicity(model: SparseWeights, text: str = "text") -> Column:
    """Score of a whole text, from 0 to 1. Null and empty texts get the score of
    a text without known features."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Remembered(_core)
        weights = np.zeros(1 << BITS)
        weights[model.index] = model.value
        listed = weights != 0
        for batch in batches:
            sums = []
            for words in batch:
                found = word_features(words or "", known)
                sums.append(model.bias + weights[np.unique(found[listed[found]])].sum())
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30))))

    return score(text)


def score_toxicity(docs: DataFrame, model: SparseWeights, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` on) to every row;
    columns of these two names are replaced."""
    return docs.withColumn("score", toxicity(model)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def remove_toxic(docs: DataFrame, model: SparseWeights, threshold: float = THRESHOLD) -> DataFrame:
    """The rows that score below ``threshold``, unchanged."""
    return docs.where(toxicity(model) < threshold)
