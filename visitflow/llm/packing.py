"""Packing documents into training sequences.

Documents become token ids; pieces longer than a sequence are cut. How pieces
share sequences depends only on how many there are of each length, a table of
at most one row per possible length. That table is reduced by dominance, the
rest is placed best fit, and the resulting list of placements is applied to
the pieces by their rank among pieces of the same length."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.common import Remembered
from visitflow.operators.sizing import materialize

SEQUENCE_LENGTH = 2048
END_OF_TEXT = 0


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level vocabulary in a folder of public tokenizers."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# ASCII and Latin-1 letters need no normalization but lower case.
PLAIN = re.compile("[\t\n\r -~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*")
# The vocabulary's own split pattern, for such texts.
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^\t\n\r a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")
# Byte-level vocabularies write a byte as the character of its number where that
# is printable, and number the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


@cache
def encoder(path: str):
    """A function from a text to its token ids as little-endian 32-bit bytes.

    This vocabulary splits texts into words and marks, drops white space and
    never joins tokens across it. So each distinct part is encoded once while it
    is remembered. Parts of plain texts go straight to the merges; words of all
    others, and of those with special tokens, through the whole tokenizer."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merges = tokenizer.model

    def merge(part: str) -> bytes:
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(BYTES)
        return array("I", [t.id for t in merges.tokenize(part)]).tobytes()

    parts = Remembered(merge, 800_000)
    words = Remembered(lambda w: array("I", tokenizer.encode(w, add_special_tokens=False).ids).tobytes())

    def encode(text: str) -> bytes:
        if PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(parts.__getitem__, PARTS.findall(text.lower())))
        return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))

    return encode


def cut_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize every text, end it with id 0, and cut what is longer than a
    sequence. Returns per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, and ``task`` and ``rank_in_task``: where it was made and how
    many pieces of its length that task had made before. Null texts are empty."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = encoder(tokenizer), TaskContext.get().partitionId()
        made = np.zeros(length + 1, dtype=np.int64)
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    n = len(part) // 4
                    rows.append((doc, piece, at // 4, n, zlib.crc32(part), task, int(made[n])))
                    made[n] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank_in_task"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank_in_task long"
    )


class Placements:
    """Runs of equal pieces that go to runs of consecutive sequences."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.placed: dict[int, int] = {}
        self.rows: list[tuple[int, int, int, int, int]] = []

    def open(self, count: int) -> int:
        first = self.sequences
        self.sequences += count
        return first

    def put(self, length: int, count: int, sequence: int, offset: int, each: int = 1) -> None:
        """``count`` pieces, ``each`` to a sequence, from ``sequence`` on."""
        done = self.placed.get(length, 0)
        self.rows.append((length, done, sequence, offset, each))
        self.placed[length] = done + count


def reduce_by_dominance(counts: dict[int, int], plan: Placements) -> dict[int, int]:
    """Fix sequences that some best packing contains; return what is left.

    For the longest piece, a set beside it dominates when it is at least as
    good as whatever else could stand there: nothing, if nothing fits; one
    piece that fills the sequence exactly; or the longest piece that fits, if
    no two pieces fit together. Equal cases are fixed in one step."""
    left = dict(counts)
    lengths = sorted(left)

    def take(length: int, count: int) -> None:
        left[length] -= count
        if not left[length]:
            del left[length], lengths[bisect_left(lengths, length)]

    for longest in sorted(counts, reverse=True):
        room = plan.capacity - longest
        while n := left.get(longest, 0):
            at = bisect_left(lengths, room + 1) - 1
            if at >= 0 and lengths[at] == longest and n == 1:
                at -= 1  # the only one of its length has no twin beside it
            if at < 0:
                plan.put(longest, n, plan.open(n), 0)
                take(longest, n)
                break
            beside = lengths[at]
            next_shortest = lengths[0] if left[lengths[0]] > 1 else lengths[1]
            if beside < room and lengths[0] + next_shortest <= room:
                break  # no dominating set is known: best fit places these
            pairs = n // 2 if beside == longest else min(n, left[beside])
            first = plan.open(pairs)
            plan.put(longest, pairs, first, 0)
            plan.put(beside, pairs, first, longest)
            take(longest, pairs)
            take(beside, pairs)
    return left


def best_fit(counts: dict[int, int], plan: Placements) -> None:
    """Longest pieces first, each to the fullest sequence that has room.

    Sequences filled alike are kept as one run (first, count) by their room,
    so the work depends on the number of distinct lengths, not of pieces."""
    runs: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []

    def keep(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, count))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = plan.capacity // length
                count = max(1, n // each)
                room, first = plan.capacity, plan.open(count)
            else:
                room = rooms[at]
                first, count = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
                each = room // length
            if n < each:
                each = n
            used = min(count, n // each)
            plan.put(length, used * each, first, plan.capacity - room, each)
            n -= used * each
            keep(room - each * length, first, used)
            keep(room, first + used, count - used)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> Placements:
    """Place ``counts[length]`` pieces of every length."""
    plan = Placements(capacity)
    best_fit(reduce_by_dominance({k: v for k, v in counts.items() if v}, plan), plan)
    return plan


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack all documents into few sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, repeated
    rows are packed each. Returns one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, the
    piece's place in its sequence. Only the number of pieces of each length,
    at most ``length`` rows, reaches the Spark driver."""
    pieces = materialize(cut_pieces(docs, tokenizer or tokenizer_file(), length))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, length)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    table = np.array(sorted(plan.rows), dtype=np.int64).reshape(-1, 5)
    span = int(max(counts.values(), default=0)) + 1
    keys = table[:, 0] * span + table[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["length"].to_numpy()
            rank = (batch.pop("earlier") + batch.pop("rank_in_task")).to_numpy()
            row = table[np.searchsorted(keys, size * span + rank, side="right") - 1]
            nth = rank - row[:, 1]
            batch["sequence_id"] = row[:, 2] + nth // row[:, 4]
            batch["offset"] = row[:, 3] + nth % row[:, 4] * size
            batch["doc_id"] = batch["doc_id"].astype("Int64")
            yield batch

    return pieces.join(ranks, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "earlier", "rank_in_task"
    ).mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
