"""Compress vectors to a few bytes with learned codebooks.

Vectors are turned into whole numbers and cut into parts; each part is replaced
by the number of the nearest entry of its codebook. The entries are means, found
by Lloyd's rounds in whole numbers, so that every run gives the same codes.

Tasks arrange their vectors in cover trees once. In each round a node takes its
whole subtree to one entry if the triangle inequality leaves no other: running
sums give the subtree's sum without a look at its points. Only where two entries
are too close do its children decide, and at last single points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.sizing import materialize

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1_024
# Components are held within these bounds after scaling, so that squared
# distances fit 64 bits.
LARGEST = 1 << 27
# Vectors in a tree, points in a leaf, and how fast the radius shrinks.
TREE, LEAF, SHRINK = 4_096, 12, 1.3


def square_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``x`` from every row of ``y``, all
    whole numbers. Doubles are exact for small ones, and faster."""
    most = max(np.abs(x).max(initial=0), np.abs(y).max(initial=0))
    kind = np.float64 if int(most) ** 2 * 4 * x.shape[1] < 1 << 53 else np.int64
    x, y = x.astype(kind), y.astype(kind)
    return (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)


def grow_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cover tree of the rows of ``points``.

    Returns their order, in which every node is a run, and the nodes: start, end,
    place of the center in ``points``, radius, first child and end of the
    children. Children of a node lie within its radius over ``SHRINK`` of
    centers chosen among its points, the node's own first."""
    exact = points.astype(np.float64)
    order = np.arange(len(points))
    reach = np.sqrt(((exact - exact[0]) ** 2).sum(axis=1)).max()
    nodes = [np.array([[0, len(points), 0, reach, 0, 0]])]
    made = 1
    while True:
        level = nodes[-1]
        wide = np.flatnonzero((level[:, 1] - level[:, 0] > LEAF) & (level[:, 3] > 0))
        if not len(wide):
            return order, np.concatenate(nodes)
        start, end, center = level[wide, :3].astype(np.int64).T
        sizes = end - start
        of = np.repeat(np.arange(len(wide)), sizes)
        places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[of]
        mine = order[places]
        child, center_of, far = (np.zeros(len(mine), dtype=np.int64) for _ in range(3))
        far = far.astype(np.float64)
        left, turn, center = np.arange(len(mine)), 0, center.copy()
        within = level[wide, 3] / SHRINK
        while len(left):
            distance = np.sqrt(((exact[mine[left]] - exact[center[of[left]]]) ** 2).sum(axis=1))
            near = distance <= within[of[left]]
            taken = left[near]
            child[taken], center_of[taken], far[taken] = turn, center[of[taken]], distance[near]
            left = left[~near]
            again, first = np.unique(of[left], return_index=True)
            center[again] = mine[left[first]]
            turn += 1
        rank = np.lexsort((child, of))
        order[places] = mine[rank]
        of, child, far = of[rank], child[rank], far[rank]
        begins = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (child[1:] != child[:-1])))
        lengths = np.diff(np.append(begins, len(of)))
        grown = np.zeros((len(begins), 6))
        grown[:, 0], grown[:, 1] = places[begins], places[begins] + lengths
        grown[:, 2], grown[:, 3] = center_of[rank][begins], np.maximum.reduceat(far, begins)
        edges = np.searchsorted(of[begins], np.arange(len(wide) + 1)) + made
        level[wide, 4], level[wide, 5] = edges[:-1], edges[1:]
        nodes.append(grown)
        made += len(begins)


def nearest_runs(points: np.ndarray, order: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of the tree's order with their nearest entry (start, end, entry);
    ties go to the lower entry. Together the runs cover every point once."""
    found, front = [], np.array([0])
    while len(front):
        node = nodes[front]
        squares = square_distances(points[node[:, 2].astype(np.int64)], entries)
        best = squares.argmin(axis=1)
        sure = node[:, 3] == 0  # all points are equal
        if len(entries) == 1:
            sure[:] = True
        else:
            two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(np.float64))
            sure |= two[:, 1] - two[:, 0] > 2 * node[:, 3] * (1 + 1e-9) + 1e-3
        found.append((node[sure, 0].astype(np.int64), node[sure, 1].astype(np.int64), best[sure]))
        rest = node[~sure]
        leaf = rest[:, 4] == rest[:, 5]
        single = _ranges(rest[leaf, 0], rest[leaf, 1])
        if len(single):
            found.append((single, single + 1, square_distances(points[order[single]], entries).argmin(axis=1)))
        front = _ranges(rest[~leaf, 4], rest[~leaf, 5])
    return tuple(np.concatenate(x) for x in zip(*found))


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of several ranges."""
    sizes = (end - start).astype(np.int64)
    return np.arange(sizes.sum()) + np.repeat(start.astype(np.int64) - np.cumsum(sizes) + sizes, sizes)


def _trees(rows: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """Vectors in blocks of at most ``TREE``, with a tree for each part."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TREE):
                some = batch.iloc[at : at + TREE]
                x = whole_numbers(some["vector"], width, scale)
                trees = [grow_tree(p) for p in np.split(x, parts, axis=1)]
                yield pd.DataFrame({
                    "ids": [some["id"].to_numpy()], "labels": [some["label"].to_numpy()], "vectors": [x.astype("<i4").tobytes()],
                    "orders": [[o.astype("<i4").tobytes() for o, _ in trees]], "nodes": [[n.astype("<f8").tobytes() for _, n in trees]],
                })

    kind = "ids array<string>, labels array<string>, vectors binary, orders array<binary>, nodes array<binary>"
    return rows.mapInPandas(pack, kind)


def whole_numbers(vectors: pd.Series, width: int, scale: int = SCALE) -> np.ndarray:
    """Components times ``scale``, rounded down, as a matrix; shorter vectors are
    filled up with zeros."""
    x = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        x[i, : len(v)] = v
    return np.clip(np.floor(x * scale), -LARGEST, LARGEST).astype(np.int64)


def _unpacked(block, width: int, parts: int):
    """Per part of a block: its points, their order and the tree's nodes."""
    x = np.frombuffer(block.vectors, dtype="<i4").reshape(-1, width).astype(np.int64)
    for part, order, nodes in zip(np.split(x, parts, axis=1), block.orders, block.nodes):
        yield part, np.frombuffer(order, dtype="<i4"), np.frombuffer(nodes, dtype="<f8").reshape(-1, 6)


def _next_books(trees: DataFrame, books: list[np.ndarray], width: int) -> list[np.ndarray]:
    """One of Lloyd's rounds: each entry becomes the mean, rounded down, of what
    is nearest to it. Entries without any stay."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((len(b), b.shape[1] + 1), dtype=np.int64) for b in books]
        for batch in batches:
            for block in batch.itertuples():
                for total, book, (points, order, nodes) in zip(sums, books, _unpacked(block, width, len(books))):
                    start, end, entry = nearest_runs(points, order, nodes, book)
                    upto = np.zeros((len(points) + 1, total.shape[1]), dtype=np.int64)
                    np.cumsum(points[order], axis=0, out=upto[1:, :-1])
                    upto[:, -1] = np.arange(len(upto))
                    np.add.at(total, entry, upto[end] - upto[start])
        for part, total in enumerate(sums):
            used = np.flatnonzero(total[:, -1])
            yield pd.DataFrame({
                "part": part, "entry": np.repeat(used, total.shape[1]), "place": np.tile(np.arange(total.shape[1]), len(used)), "total": total[used].ravel(),
            })

    moved = trees.mapInPandas(gather, "part int, entry int, place int, total long").groupBy("part", "entry", "place").agg(F.sum("total").alias("total"))
    found = moved.toPandas()
    after = [b.copy() for b in books]
    for part, rows in found.groupby("part"):
        table = rows.pivot(index="entry", columns="place", values="total")
        values = table.to_numpy(dtype=np.int64)
        after[part][table.index.to_numpy()] = values[:, :-1] // values[:, -1:]
    return after


def compress_vectors(rows: DataFrame, label: str | None = None, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn codebooks from all vectors, and encode every vector with them.

    ``rows`` has ``vec_id`` and ``embedding``. Rows whose vector is null or has a
    null or non-finite component are left out; empty vectors, zero vectors and
    repeated rows are not. Shorter vectors are filled up with zeros, to the length
    of the longest, and all to a multiple of ``parts``. Codebooks start as the
    vectors of the smallest ids, ``entries`` of them (256 at most, null ids last).

    Returns ``vec_id``, ``label`` (the column of that name as text, or null),
    ``code``, two hex digits for each part, and ``error``, the squared distance
    from the decoded vector; and the codebooks, one matrix for each part."""
    if not 1 <= entries <= 256:
        raise ValueError("a code of two hex digits has room for 256 entries")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        (F.col(f"`{label}`") if label else F.lit(None)).cast("string").alias("label"),
    ).where(F.col("vector").isNotNull() & F.forall("vector", finite))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toPandas()["vector"]
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or parts
    width = -(-longest // parts) * parts
    books = np.split(whole_numbers(first, width, scale), parts, axis=1)
    trees = materialize(_trees(usable.select(F.col("vec_id").cast("string").alias("id"), "label", "vector"), width, parts, scale))
    for _ in range(rounds if len(first) else 0):
        books = _next_books(trees, books, width)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digits = np.array([f"{i:02x}" for i in range(256)], dtype=object)
        for batch in batches:
            for block in batch.itertuples():
                code, error = "", 0
                for book, (points, order, nodes) in zip(books, _unpacked(block, width, parts)):
                    start, end, entry = nearest_runs(points, order, nodes, book)
                    chosen = np.empty(len(points), dtype=np.int64)
                    chosen[order[_ranges(start, end)]] = np.repeat(entry, end - start)
                    code = code + digits[chosen]
                    error = error + ((points - book[chosen]) ** 2).sum(axis=1)
                yield pd.DataFrame({"id": block.ids, "label": block.labels, "code": code, "error": error})

    coded = trees.mapInPandas(encode, "id string, label string, code string, error long")
    return coded.select(F.col("id").cast("long").alias("vec_id"), "label", "code", "error"), books


def decode(code: str, books: list[np.ndarray]) -> np.ndarray:
    """The whole numbers that a code stands for."""
    return np.concatenate([book[n] for book, n in zip(books, bytes.fromhex(code))])
