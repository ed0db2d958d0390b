"""Nearest vectors by inner product.

Projected vectors are laid out along several shifted and rotated Hilbert
curves, each sorted by range over the cluster. Neighbours on a curve tend to be
neighbours in space, so the windows around a query give it good candidates.
Vectors of many dimensions have near neighbours that no curve brings together;
therefore the windows' result is used as a bound, and all rows are then held
against it, block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.vectors import matrix, packed, unpacked, usable_vectors
from visitflow.operators.sizing import materialize

CURVES = 4
DIMENSIONS, BITS = 8, 7
WINDOW = 512
BLOCK = 4_096
# Blocks of rows that one task compares with a block of queries.
ROW_BLOCKS = 4


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells``, whole numbers
    below 2**bits, of which dimensions times bits is at most 63.

    From the highest bit down, the part of the cube that a cell lies in tells
    how the curve is turned inside it; undoing the turns leaves a Gray code."""
    x = cells.T.astype(np.int64).copy()
    one = np.int64(1)
    for b in range(bits - 1, 0, -1):
        low = (one << b) - 1
        for axis in x:
            upper = (axis >> b) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    gray = np.bitwise_xor.accumulate(x, axis=0)
    carry = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        carry ^= np.where((gray[-1] >> b) & 1 == 1, (one << b) - 1, 0)
    gray ^= carry
    key = np.zeros_like(carry)
    for b in range(bits - 1, -1, -1):
        for axis in gray:
            key = key << 1 | (axis >> b) & 1
    return key


def curve_keys(x: np.ndarray, curve: int) -> np.ndarray:
    """Keys of vectors along one of the curves; a curve is its number."""
    rng = np.random.default_rng(curve)
    width = min(DIMENSIONS, x.shape[1])
    turned = np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))[0][:, :width]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True) * np.sqrt(x.shape[1])
    place = (unit @ turned + rng.uniform(-0.5, 0.5, width) + 4) / 8
    return hilbert_keys((np.clip(place, 0, 1 - 1e-9) * (1 << BITS)).astype(np.int64), BITS)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                 at_least: np.ndarray | None = None) -> pd.DataFrame:
    """The ``k`` largest inner products of each query with other rows, ties to
    the smaller id. Scores at least ``at_least`` only. The matrix product finds
    the candidates; each score is then summed anew in one fixed order, so that
    equal vectors get equal scores wherever they stand."""
    found = []
    for q in range(0, len(query_ids), 256):
        part = slice(q, q + 256)
        scores = queries[part] @ vectors.T
        scores[query_ids[part, None] == ids[None, :]] = -np.inf
        slack = 1e-9 * (1 + np.abs(scores, where=np.isfinite(scores), out=np.zeros_like(scores)).max(initial=0))
        least = np.full(len(scores), -np.inf) if at_least is None else at_least[part]
        if scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero((scores >= least[:, None] - slack) & np.isfinite(scores))
        exact = (queries[part][rows] * vectors[columns]).sum(axis=1)
        found.append(pd.DataFrame({"query_id": query_ids[part][rows], "vec_id": ids[columns], "score": exact}))
    out = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    out = out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out[out.groupby("query_id").cumcount() < k].astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def window_matches(vectors: DataFrame, every: int, k: int, curves: int = CURVES, window: int = WINDOW) -> DataFrame:
    """Best matches of each query among its neighbours along the curves."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = matrix(batch["vector"])
                for curve in range(curves):
                    yield batch.assign(curve=curve, key=curve_keys(x, curve))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, run in batch.groupby("curve"):
                ids, x = run["vec_id"].to_numpy(), matrix(run["vector"])
                for at in range(0, len(ids), window):
                    asked = np.flatnonzero(ids[at : at + window] % every == 0) + at
                    near = slice(max(0, at - window), at + 2 * window)
                    yield best_matches(ids[asked], x[asked], ids[near], x[near], k)

    laid = vectors.mapInPandas(keys, "vec_id long, vector array<double>, curve int, key long")
    return laid.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id").mapInPandas(
        search, "query_id long, vec_id long, score double"
    )


def nearest_vectors(rows: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of each row whose id is divisible by ``every``.

    ``rows`` has ``vec_id`` and ``embedding``; rows that cannot be compared (see
    ``usable_vectors``) take no part, other columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller id, and the result is exact. An
    id that repeats is one candidate for each of its distinct vectors."""
    vectors = materialize(usable_vectors(rows).distinct())
    near = window_matches(vectors, every, k).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bounds = near.withColumn("n", F.row_number().over(order)).where(F.col("n") == k).select("query_id", "score")
    chosen = vectors.where(F.col("vec_id") % every == 0)
    blocks = max(1, -(-chosen.count() // BLOCK))
    groups = max(1, -(-vectors.count() // (BLOCK * ROW_BLOCKS)))
    queries = chosen.select(F.col("vec_id").alias("query_id"), "vector").join(bounds, "query_id", "left").repartition(blocks)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = batch.columns
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                x = matrix(part["vector"])
                least = part["score"].fillna(-np.inf).to_numpy(dtype=np.float64) if "score" in columns else np.zeros(0)
                yield pd.DataFrame({"ids": [packed(part.iloc[:, 0].to_numpy(dtype=np.int64))], "vectors": [packed(x)], "width": [x.shape[1]], "least": [packed(least)]})

    kind = "ids binary, vectors binary, width int, least binary"
    asked = queries.select("query_id", "vector", "score").mapInPandas(pack, kind).withColumn("block", F.spark_partition_id())
    held = vectors.repartition(groups).mapInPandas(pack, kind).drop("least").withColumn("part", F.spark_partition_id())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                yield best_matches(unpacked(r.query_ids), unpacked(r.queries, r.width), unpacked(r.ids), unpacked(r.vectors, r.width), k,
                                   np.frombuffer(r.least, dtype=np.float64))

    # every block of queries meets every group of rows once, each pair in its own place
    questions = asked.select(
        "block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "least",
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"),
    )
    rows_for_all = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    meeting = rows_for_all.join(questions.hint("shuffle_hash"), ["block", "part"])
    every_match = meeting.mapInPandas(compare, "query_id long, vec_id long, score double")
    return every_match.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
