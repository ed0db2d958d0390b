"""The smallest sets of columns that identify a row.

Two different rows that agree in some columns rule out all sets of these columns
at once. The search therefore guesses the smallest sets that nothing has ruled
out, looks for rows that agree in one of them, and learns from what else those
rows have in common. A first few rows leave few guesses. Rows that agree in a
guess also agree in any part of it, so each guess is then held against all rows
that share such a part with another row. Hashes find them, and no others move."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.operators.profiling import as_text
from visitflow.operators.sizing import broadcast_if_small, materialize

# Rows that the search learns from first, guesses checked in one pass, and pairs
# of rows that it learns from for each of them.
FIRST_ROWS = 20_000
TOGETHER = 16
PAIRS = 32
# Most hashes of shared values that are sent to every task; they are single numbers.
MAX_SHARED = 2_000_000


def _hash(values: Iterable[Column]) -> Column:
    """One number for a list of values, in which the place of a null counts."""
    listed = list(values)
    return F.xxhash64(*listed, *[v.isNull() for v in listed])


def _agreements(rows: DataFrame, guesses: Iterable[frozenset[int]]) -> set[frozenset[int]]:
    """Sets of places in which two different rows have equal values, some for
    each guess that is no key. ``rows`` has arrays ``r`` and their hashes ``h``."""
    parts = F.array(*[F.struct(F.lit(i).alias("guess"), _hash(F.col("r")[p] for p in sorted(g)).alias("k")) for i, g in enumerate(guesses)])
    groups = rows.select("h", F.explode(parts).alias("p")).groupBy("p.guess", "p.k").agg(F.min("h").alias("a"), F.max("h").alias("b"))
    some = groups.where("a < b").groupBy("guess", F.pmod("k", F.lit(PAIRS))).agg(F.min(F.struct("a", "b")).alias("pair"))
    pairs = {tuple(x.pair) for x in some.collect()}
    if not pairs:
        return set()
    found = rows.where(F.col("h").isin(sorted({h for pair in pairs for h in pair}))).dropDuplicates(["h"])
    row = {x.h: x.r for x in found.collect()}
    return {frozenset(i for i, (v, w) in enumerate(zip(row[a], row[b])) if v == w) for a, b in pairs}


def _rows_that_share(rows: DataFrame, places: frozenset[int]) -> DataFrame:
    """All rows that have the values in these places in common with a different row."""
    keyed = rows.withColumn("k", _hash(F.col("r")[p] for p in sorted(places)))
    shared = keyed.groupBy("k").agg(F.min("h").alias("a"), F.max("h").alias("b")).where("a < b").select("k")
    return materialize(keyed.join(broadcast_if_small(shared, MAX_SHARED), "k", "left_semi").select("r", "h"))


def smallest_keys(df: DataFrame) -> list[list[str]]:
    """All smallest sets of columns in which no two distinct rows agree, each in
    table order. Null equals itself, NaN counts as null, and repeated rows count
    once. ``df`` is read several times and has to return the same rows."""
    columns = df.columns
    texts = [as_text(df, c) for c in columns]
    rows = df.select(F.array(*texts).alias("r"), _hash(texts).alias("h"))
    ruled_out: set[frozenset[int]] = set()
    proven: set[frozenset[int]] = set()
    part, common = materialize(rows.limit(FIRST_ROWS)), None
    while True:
        unbroken: set[frozenset[int]] = set()
        while True:
            for size in range(1, len(columns) + 1):
                guesses = [g for g in map(frozenset, combinations(range(len(columns)), size)) if not any(g <= x for x in ruled_out)]
                if guesses:
                    break
            new = [g for g in guesses if g not in unbroken | proven][:TOGETHER]
            if not new:
                break
            found = _agreements(part, new)
            ruled_out |= found
            unbroken |= {g for g in new if not any(g <= x for x in found)}
        if common is not None:
            proven |= {g for g in unbroken if common <= g}
        left = [g for g in guesses if g not in proven]
        if not left:
            return [[columns[i] for i in sorted(g)] for g in guesses]
        # what most of the guesses have in common, but for one column
        shares = Counter(frozenset(c) for g in left for c in combinations(sorted(g), max(size - 1, 1)))
        common = shares.most_common(1)[0][0]
        part = _rows_that_share(rows, common)
