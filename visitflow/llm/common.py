"""Helpers shared by the corpus operators: word hashing inside Python tasks
and connected components over DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words as the corpus operators count them: runs of anything but ASCII white
# space. `bytes.split()` splits on the same six characters.
WORD = r"[^\x20\x09-\x0D]+"

# Words that a task remembers between documents; the memory is emptied beyond.
REMEMBERED = 100_000


class Remembered(dict):
    """A bounded memory of a pure function of short keys: looking a known key
    up costs one dictionary access, which makes per-word work cheap."""

    def __init__(self, compute: Callable, limit: int = REMEMBERED):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def hashes(words: Sequence, memory: Remembered) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(memory.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers so that every bit of the result
    depends on every bit given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD6E8FEB86659FD93
# Bytes hashed at once, which bounds the memory for a very long text.
STRETCH = 1 << 20


def _powers(base: int) -> np.ndarray:
    steps = np.full(STRETCH, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@cache
def _scales() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    return _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def word_hashes(data: bytes) -> np.ndarray:
    """One unsigned 64-bit hash per word of a text in UTF-8.

    A word's hash is a polynomial of its bytes. Differences of running sums
    give it for all words at once, without a Python object for any."""
    found, at = [], 0
    up, down = _scales()
    while at < len(data):
        end = at + STRETCH
        if end < len(data):  # stop between words; a longer word is hashed by itself
            while end > at and not SEPARATORS[data[end - 1]]:
                end -= 1
            if end == at:
                while end < len(data) and not SEPARATORS[data[end]]:
                    end += 1
                found.append(np.array([xxhash.xxh3_64_intdigest(data[at:end])], dtype=np.uint64))
                at = end
                continue
        part = np.frombuffer(data[at:end], dtype=np.uint8)
        gap = SEPARATORS[part]
        edges = np.flatnonzero(np.concatenate([[not gap[0]], gap[1:] != gap[:-1], [not gap[-1]]]))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[part] * up[: len(part)], out=sums[1:])
        found.append(mixed((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def connected_components(links: DataFrame, a: str = "a", b: str = "b", rounds: int = 100) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two long columns; direction and repetition do not matter.
    Returns ``node``, ``component``, one row for each node of a link. Large
    stars and small stars alternate: every node's larger neighbours, then its
    smaller ones, are tied to its smallest neighbour, until nothing changes.
    The number of links never grows, and paths shrink exponentially. Minima
    are aggregated before the shuffle, so a node with many links is not
    gathered in one task.
    """
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    ).distinct().checkpoint()
    before = None
    for _ in range(rounds):
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = small.unionAll(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"links did not settle in {rounds} rounds")
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionAll(edges.select("v", "v").toDF("node", "component").distinct())
