"""Phrases whose words stand together more often than chance would have it.

Counting every phrase of a corpus as text is costly, as most occur once. The
documents are therefore dealt into a few shards, and each shard is mined for
phrases at a support lowered in proportion: a phrase that is frequent in the
whole corpus is frequent in one shard at least. Shards are spread over many tasks
and work with hashes of phrases, which can only add candidates. What is frequent
in any shard is then counted in the whole corpus, exactly and as text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.common import SEPARATORS, mixed, word_hashes
from visitflow.operators.sizing import materialize

MAX_WORDS, MIN_COUNT = 3, 10
# A phrase goes if a longer one that holds it is at least so many percent as frequent.
COVERED = 50
TOP = 2_000
UNKNOWN = "und"
SHARDS = 4
# Bytes of text that a task counts at once.
CHUNK = 1 << 22
# Bits of the filter that carries candidates to the tasks: at least so many for
# each candidate, but never more than 2**MOST_BITS (32 MB). A full filter lets
# more phrases through to the exact count, and loses none.
BITS_EACH, MOST_BITS = 16, 28
# Ways in which the counts of single words are spread over tasks.
SPREAD = 8
# A-Z become lower case, and all that ends a piece of text becomes a line feed.
FOLDED = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


class Words:
    """The words of texts in one language, and hashes of the phrases they form."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang = lang
        self.data = b"\n".join(texts).translate(FOLDED)
        letters = np.frombuffer(self.data, dtype=np.uint8)
        edges = np.diff(np.concatenate([[True], SEPARATORS[letters], [True]]).view(np.int8))
        self.first, self.last = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        self.piece = np.searchsorted(np.flatnonzero(letters == 10), self.first)
        self.hashes = [mixed(word_hashes(self.data) + np.uint64(xxhash.xxh3_64_intdigest(lang)))]

    def phrases(self, words: int) -> np.ndarray:
        """Hash of the phrase of so many words that begins at each word; the last
        words of the texts have none."""
        while len(self.hashes) < words:
            n, before = len(self.hashes), self.hashes[-1]
            self.hashes.append(mixed(before[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[0][n:]))
        return self.hashes[words - 1]

    def together(self, words: int) -> np.ndarray:
        """Whether each of these phrases lies within one piece of text."""
        return self.piece[: max(0, len(self.piece) - words + 1)] == self.piece[words - 1 :]

    def text(self, start: int, words: int) -> str:
        return b" ".join(self.data[self.first[start] : self.last[start + words - 1]].split()).decode("utf-8", "replace")


class Filter:
    """A set of hashes that may hold a few more than were put in."""

    def __init__(self, bits: int, places: np.ndarray, values: np.ndarray):
        self.bits = np.uint64(bits)
        self.values = np.zeros(1 << (bits - 6), dtype=np.uint64)
        self.values[places] = values

    def has(self, hashed: np.ndarray) -> np.ndarray:
        bit = hashed >> (np.uint64(64) - self.bits)
        return (self.values[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[Words]:
    """Texts by language, ``CHUNK`` bytes at once or one longer text."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            data = text.encode("utf-8", "surrogatepass")
            held.setdefault(lang, []).append(data)
            size += len(data)
            if size >= CHUNK:
                yield from (Words(k, t) for k, t in held.items())
                held, size = {}, 0
    yield from (Words(k, t) for k, t in held.items())


def _may_be_frequent(words: Words, length: int, known: list[Filter]) -> np.ndarray:
    """Places where a phrase of this length begins whose parts passed the filters
    of shorter phrases."""
    fits = words.together(length)
    for n, passed in enumerate(known[: length - 2], 2):
        has = passed.has(words.phrases(n))
        for at in range(length - n + 1):
            fits = fits & has[at : at + len(fits)]
    return np.flatnonzero(fits)


def frequent_in_a_shard(docs: DataFrame, length: int, known: list[Filter], min_count: int, shards: int) -> Filter:
    """Phrases of ``length`` words that reach their part of ``min_count`` in one
    of the shards at least."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in _chunks(batches):
            found, times = np.unique(words.phrases(length)[_may_be_frequent(words, length, known)], return_counts=True)
            yield pd.DataFrame({"phrase": found.view(np.int64), "times": times.astype(np.int32)})

    counted = docs.mapInPandas(count, "phrase long, times int").withColumn("shard", F.spark_partition_id() % shards)
    local = -(-min_count // shards)
    frequent = materialize(counted.groupBy("shard", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= local).select("phrase"))
    bits = min(MOST_BITS, max(12, (BITS_EACH * frequent.count()).bit_length()))
    bit = F.shiftrightunsigned("phrase", 64 - bits)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    packed = frequent.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.bit_or(one).alias("value")).toArrow()
    return Filter(bits, packed["place"].to_numpy(), packed["value"].to_numpy().view(np.uint64))


def count_phrases(docs: DataFrame, known: list[Filter], max_words: int) -> DataFrame:
    """Exact counts by ``lang``, ``words`` and ``phrase``: of all single words, of
    the longer phrases that pass the filters, and, with 0 words, of everything."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in _chunks(batches):
            yield pd.DataFrame({"lang": [words.lang], "words": [0], "phrase": [""], "times": [len(words.first)]})
            for length in range(1, max_words + 1):
                places = _may_be_frequent(words, length, known)
                hashed = words.phrases(length)[places]
                if length > 1:
                    passed = known[length - 2].has(hashed)
                    places, hashed = places[passed], hashed[passed]
                _, at, times = np.unique(hashed, return_index=True, return_counts=True)
                if len(at):
                    yield pd.DataFrame({"lang": words.lang, "words": length, "phrase": [words.text(i, length) for i in places[at]], "times": times})

    counted = docs.mapInPandas(count, "lang string, words int, phrase string, times long")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times"))


def _first(phrase: str, words: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), F.lit(1), words), " ")


def _rest(phrase: str, words: Column) -> Column:
    every = F.split(phrase, " ")
    return F.array_join(F.slice(every, words + 1, F.size(every)), " ")


def score_phrases(frequent: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` to the rows of two or more words.

    A phrase is cut at every gap into two parts with l and r occurrences. Its
    score is a million times its own count, squared, over l times r, rounded
    down, at the cut where that is least."""
    spread = lambda words, of: F.when(words == 1, F.pmod(F.xxhash64(of), F.lit(SPREAD)).cast("int")).otherwise(0)
    parts = frequent.where("words > 0").select(
        "lang", F.col("phrase").alias("part"), F.col("times").alias("n_part"),
        F.explode(F.sequence(F.lit(0), F.when(F.col("words") == 1, SPREAD - 1).otherwise(0))).alias("way"),
    )
    cuts = frequent.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    # a common word begins many phrases, so its count is kept in several places
    left = cuts.withColumn("part", _first("phrase", F.col("k"))).withColumn("way", spread(F.col("k"), "phrase"))
    left = left.join(parts, ["lang", "part", "way"]).withColumnRenamed("n_part", "l").drop("part", "way")
    both = left.withColumn("part", _rest("phrase", F.col("k"))).withColumn("way", spread(F.col("words") - F.col("k"), "phrase"))
    both = both.join(parts, ["lang", "part", "way"]).withColumnRenamed("n_part", "r").drop("part", "way")
    exact = both.withColumn("score", F.expr(
        "(cast(times as decimal(15,0)) * cast(times as decimal(15,0)) * 1000000) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    ))
    return exact.groupBy("lang", "words", "phrase", "times").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut")).select(
        "lang", "words", "phrase", "times", "_cut.l", "_cut.r", "_cut.score"
    )


def find_collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, covered: int = COVERED, top: int = TOP,
                      shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. A-Z are
    lower-cased, punctuation and line ends cut texts into pieces, spaces and tabs
    separate words. A candidate has 2 to ``max_words`` words and occurs
    ``min_count`` times within pieces; it is dropped if a longer candidate that
    contains it occurs at least ``covered`` percent as often.

    Returns ``lang``, ``rank`` by score (see ``score_phrases``), then count, then
    phrase, ``phrase``, ``a`` (its count), ``l``, ``r``, ``n`` (words of the
    language) and ``score``. Null texts have no words; a null language is
    ``und``. Repeated rows count each time."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    known: list[Filter] = []
    for length in range(2, max_words + 1):
        known.append(frequent_in_a_shard(texts, length, known, min_count, shards))
    frequent = materialize(count_phrases(texts, known, max_words).where((F.col("times") >= min_count) | (F.col("words") == 0)))
    scored = score_phrases(frequent)
    # every shorter phrase of two words or more inside a longer one
    inside = frequent.where("words > 2").select(
        "lang", "times", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("_n"), "words", "phrase"
    ).select("lang", "times", "_n", "phrase", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_n") + 1)).alias("_at")).select(
        "lang", F.array_join(F.slice(F.split("phrase", " "), F.col("_at"), F.col("_n")), " ").alias("phrase"), "times"
    ).groupBy("lang", "phrase").agg(F.max("times").alias("_longer"))
    left = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_longer") < covered * F.col("times"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("times"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = frequent.where("words = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", F.col("times").alias("a"), "l", "r", "n", "score")
