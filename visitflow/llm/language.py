"""Language identification in two steps.

A text's letter sequences first decide the family of its language. Within the
family, one linear support vector machine for each pair of languages votes.
Separating close relatives is thus left to models that see nothing else."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.common import mixed

# Families of languages by ISO 639-1 code; a language not listed is a family
# of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("ar", "he", "mt"),
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
UNDETERMINED = "und"
SIZE = 1 << 12
# Different labelled texts used for training, shared out among the languages.
MAX_LABELLED = 5_000


def letter_profile(text: str) -> np.ndarray | None:
    """Unit vector of hashed runs of one, two and three characters.

    Case is ignored and everything but letters counts as a gap between words.
    None for a text without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    ascii_letter = (codes >= 97) & (codes <= 122)
    high = codes > 127
    letter = ascii_letter
    if high.any():
        kinds, back = np.unique(codes[high], return_inverse=True)
        letter = ascii_letter.copy()
        letter[high] = np.array([chr(c).isalpha() for c in kinds])[back]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32).astype(np.uint64)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    codes = np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]])
    two = codes[:-1] << np.uint64(21) | codes[1:]
    three = two[:-1] << np.uint64(21) | codes[2:]
    counts = np.zeros(SIZE)
    for grams in (codes, two, three):
        counts += np.bincount((mixed(grams + np.uint64(1)) % np.uint64(SIZE)).astype(np.int64), minlength=SIZE)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def train_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, passes: int = 30, strength: float = 1e-4) -> np.ndarray:
    """Linear support vector machine by averaged subgradient steps on batches.

    ``y`` is -1 or 1; ``weight`` balances the rows. The last value returned is
    the bias."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    w, mean, steps = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    order = np.random.default_rng(7)
    for epoch in range(passes):
        for batch in np.array_split(order.permutation(len(x)), max(1, len(x) // 64)):
            wrong = batch[y[batch] * (x[batch] @ w) < 1]
            step = 1 / (strength * (steps + 1 / strength / 4))
            w = (1 - step * strength) * w + step * ((weight[wrong] * y[wrong]) @ x[wrong]) / len(batch)
            steps += 1
            if epoch >= passes // 2:
                mean += w
    return mean


@dataclass
class LanguageModel:
    """Weights of the family models and of the models for pairs of languages."""

    families: dict[str, list[str]] = field(default_factory=dict)
    family_weights: np.ndarray | None = None
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and confidence of every row."""
        names = list(self.families)
        if not names:
            return [UNDETERMINED] * len(profiles), np.zeros(len(profiles))
        x = np.hstack([profiles, np.ones((len(profiles), 1), dtype=profiles.dtype)])
        sure = np.ones(len(x))
        family = np.zeros(len(x), dtype=int)
        if len(names) > 1:
            margins = x @ self.family_weights.T
            family = margins.argmax(1)
            sure = 1 / (1 + np.exp(-4 * np.clip(margins.max(1), -7, 7)))
        languages = np.empty(len(x), dtype=object)
        for f, name in enumerate(names):
            rows, members = np.flatnonzero(family == f), self.families[name]
            if not len(rows):
                continue
            votes = np.zeros((len(rows), len(members)))
            for i, j in combinations(range(len(members)), 2):
                p = 1 / (1 + np.exp(-4 * np.clip(x[rows] @ self.pairs[members[i], members[j]], -7, 7)))
                votes[:, i] += p
                votes[:, j] += 1 - p
            best = votes.argmax(1)
            languages[rows] = np.array(members, dtype=object)[best]
            if len(members) > 1:
                sure[rows] *= votes.max(1) / (len(members) - 1)
        return list(languages), sure


def train_languages(x: np.ndarray, lang: np.ndarray) -> LanguageModel:
    """Fit the family models, one against the rest, and within every family a
    model for each pair of its languages."""
    model = LanguageModel()
    for code in sorted(set(lang)):
        model.families.setdefault(FAMILY.get(code.lower()[:2], code), []).append(code)

    def fit(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        y = np.where(first, 1.0, -1.0)
        weight = np.where(first, 0.5 / max(first.mean(), 1e-9), 0.5 / max(1 - first.mean(), 1e-9))
        w = train_svm(x[rows], y, weight)
        scale = np.abs(x[rows] @ w[:-1].astype(x.dtype) + w[-1]).mean()
        return (w / max(scale, 1e-12)).astype(np.float32)

    family = np.array([FAMILY.get(code.lower()[:2], code) for code in lang], dtype=object)
    everything = np.arange(len(lang))
    if len(model.families) > 1:
        model.family_weights = np.array([fit(everything, family == name) for name in model.families])
    for members in model.families.values():
        for a, b in combinations(members, 2):
            rows = np.flatnonzero((lang == a) | (lang == b))
            model.pairs[a, b] = fit(rows, lang[rows] == a)
    return model


def fit_languages(examples: DataFrame, max_labelled: int = MAX_LABELLED) -> LanguageModel:
    """Train on ``text`` and ``lang``; rows without either are left out.

    At most ``max_labelled`` different texts are used, equally many of each
    language, the first by their hash. Tasks read them whole and send profiles of
    fixed size. Every language with a text that has a letter is learned."""
    labelled = examples.where("lang is not null").where(F.regexp_like("text", F.lit(r"\p{L}"))).select("lang", F.xxhash64("text").alias("h"), "text")
    texts = labelled.select("lang", "h").distinct()
    sizes = texts.groupBy("lang").agg(F.count("*").alias("n"))
    each = max(1, max_labelled // max(1, sizes.count()))
    # thin out first, so that a frequent language is not ordered in one task
    share = F.when(F.col("n") <= 20 * each, 1.0).otherwise(2.0 * each / F.col("n"))
    thin = texts.join(sizes, "lang").where(F.pmod(F.xxhash64("h"), F.lit(1 << 20)) / F.lit(float(1 << 20)) <= share)
    chosen = thin.withColumn("_nth", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("_nth") <= each)
    rows = labelled.join(chosen.select("lang", "h"), ["lang", "h"], "left_semi").groupBy("lang", "h").agg(F.first("text").alias("text"))

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [letter_profile(t) for t in batch["text"]]
            out = pd.DataFrame({"lang": batch["lang"], "profile": [None if p is None else p.tobytes() for p in found]})
            yield out[out["profile"].notna()]

    got = rows.select("lang", "h", "text").mapInPandas(profile, "lang string, profile binary").toPandas().sort_values(["lang", "profile"])
    if not len(got):
        return LanguageModel()
    x = np.frombuffer(b"".join(got.pop("profile")), dtype=np.float32).reshape(len(got), -1)
    return train_languages(x, got["lang"].to_numpy(dtype=object))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1); columns of these names are
    replaced. Whole texts are read; a text that is null or has no letter is
    ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, sure = np.full(len(batch), UNDETERMINED, dtype=object), np.zeros(len(batch))
            texts = batch.to_numpy()
            for at in range(0, len(texts), 512):
                profiles = [letter_profile(t) if t else None for t in texts[at : at + 512]]
                rows = [i for i, p in enumerate(profiles) if p is not None]
                if rows:
                    found, score = model.predict(np.array([profiles[i] for i in rows]))
                    names[np.array(rows) + at], sure[np.array(rows) + at] = found, score
            yield pd.DataFrame({"lang_pred": names, "score": sure})

    kept = docs.drop("lang_pred", "score")
    return kept.withColumn("_found", identify("text")).select(*[F.col(f"`{c}`") for c in kept.columns], "_found.*")
