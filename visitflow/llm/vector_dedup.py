"""Near-duplicate vectors through a graph over overlapping shards.

Medoids divide the vectors into clusters. Every vector joins the shards of its
closest medoids, so that vectors which lie close together meet. In each shard a
vector is linked to near ones that are not behind another (robust pruning), and
its lists from all shards are united. A search goes from the medoids to the
closest one's shard, there to the neighbours listed, and then spreads out over
everything in range, compared in double precision. Some vectors are also held
against the whole table; where links are missing, the shards overlap more."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.common import connected_components
from visitflow.llm.vectors import matrix, packed, unpacked, usable_vectors
from visitflow.operators.sizing import materialize

LEAST_COSINE = 0.95
# Vectors for each medoid, and bytes of all medoids at most: they reach every task.
CLUSTER, MEDOIDS = 2_000, 1 << 25
# Medoids are chosen further apart than this cosine, or a large group of near
# duplicates would be divided among many.
APART = 0.9
# Shards that a vector joins at first.
OVERLAP = 4
# Vectors of a shard that one task holds. Larger shards are dealt into parts, and
# every part is searched for the vectors of every other.
TOGETHER = 8_192
# Near vectors considered and listed; one is behind another if it is this much nearer to it.
CANDIDATES, DEGREE, SPREAD = 32, 16, 1.2
# Vectors held against the whole table, and the share of their links to be found.
AUDITED, LEAST_RECALL = 1_024, 0.98
# Rows and columns of a matrix product, and vectors whose searches run together.
ROWS, COLUMNS, SEARCHES = 256, 8_192, 64


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; by their largest component first, or very large
    ones would overflow."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the places ``a`` are tied to the places ``b``. A label is the
    smallest place of its group."""
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def near_pairs(x: np.ndarray, y: np.ndarray, least: float):
    """Rows of ``x`` and of ``y``, unit vectors, with a cosine of ``least`` or
    more; one pair of arrays for each matrix product that finds any. Single
    precision rules out nearly all; what it cannot decide is computed again."""
    x_single, y_single = x.astype(np.float32), y.astype(np.float32)
    slack = (x.shape[1] + 4) * 2.0**-23  # more than single precision can be off
    for i in range(0, len(x), ROWS):
        for j in range(0, len(y), COLUMNS):
            cosine = x_single[i : i + ROWS] @ y_single[j : j + COLUMNS].T
            row, column = np.nonzero(cosine >= np.float32(least - slack))
            if len(row):
                unsure = np.flatnonzero(cosine[row, column] < least + slack)
                kept = np.ones(len(row), dtype=bool)
                for at in range(0, len(unsure), 1 << 16):
                    some = unsure[at : at + (1 << 16)]
                    kept[some] = np.einsum("nd,nd->n", x[row[some] + i], y[column[some] + j]) >= least
                yield row[kept] + i, column[kept] + j


def closest_medoids(x: np.ndarray, medoids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` closest medoids of every row, the closest first."""
    found = []
    for at in range(0, len(x), ROWS):
        far = -(x[at : at + ROWS] @ medoids.T)
        some = np.argpartition(far, count - 1, axis=1)[:, :count]
        found.append(np.take_along_axis(some, np.take_along_axis(far, some, axis=1).argsort(axis=1), axis=1))
    return np.concatenate(found)


def choose_medoids(sample: np.ndarray, count: int) -> np.ndarray:
    """At most ``count`` unit vectors of a sample, each the middle of a cluster."""
    chosen = sample[:0]
    for at in range(0, len(sample), ROWS):
        block = sample[at : at + ROWS]
        if len(chosen):
            block = block[(block @ chosen.T).max(axis=1) < APART]
        near, kept = block @ block.T >= APART, []
        for i in range(len(block)):
            if not near[i, kept].any():
                kept.append(i)
        chosen = np.concatenate([chosen, block[kept]])[:count]
        if len(chosen) == count:
            break
    cluster = closest_medoids(sample, chosen, 1)[:, 0]
    sums = np.zeros_like(chosen)
    np.add.at(sums, cluster, sample)
    order = np.lexsort((-np.einsum("nd,nd->n", sample, sums[cluster]), cluster))
    return sample[order[np.unique(cluster[order], return_index=True)[1]]]


def near_lists(x: np.ndarray, y: np.ndarray, same: bool) -> list[np.ndarray]:
    """For every row of ``x`` the places of near rows of ``y``, nearest first,
    without those that are much nearer to one already listed. With ``same`` both
    are the same rows, and none is listed for itself."""
    x, y = x.astype(np.float32), y.astype(np.float32)
    width = min(CANDIDATES, len(y) - same)
    if width < 1:
        return [np.zeros(0, dtype=np.int64)] * len(x)
    lists: list[np.ndarray] = []
    for at in range(0, len(x), ROWS):
        far = 1 - x[at : at + ROWS] @ y.T
        rows = np.arange(len(far))
        if same:
            far[rows, rows + at] = np.inf
        found = np.argpartition(far, width - 1, axis=1)[:, :width]
        distance = np.take_along_axis(far, found, axis=1)
        order = distance.argsort(axis=1)
        found, distance = np.take_along_axis(found, order, axis=1), np.take_along_axis(distance, order, axis=1)
        between = 1 - y[found] @ y[found].transpose(0, 2, 1)
        kept = np.zeros(found.shape, dtype=bool)
        for c in range(width):
            behind = kept & (SPREAD * between[:, :, c] < distance[:, c, None])
            kept[:, c] = ~behind.any(axis=1) & (kept.sum(axis=1) < DEGREE)
        lists.extend(found[i][kept[i]] for i in rows)
    return lists


class Graph:
    """Vectors with their neighbours, in both directions."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, near: list[np.ndarray]):
        order = ids.argsort()
        self.ids, self.x = ids[order], x[order]
        a, b = self.places([near[i] for i in order])
        start, end = np.append(a, b), np.append(b, a)
        self.ends = end[start.argsort(kind="stable")]
        self.edge = np.append(0, np.bincount(start, minlength=len(ids)).cumsum())

    def places(self, near: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Lists of ids as pairs of a list's place and a vector's; ids of vectors
        that are not in the graph are left out."""
        row = np.repeat(np.arange(len(near)), [len(ids) for ids in near])
        ids = np.concatenate([*near, np.zeros(0, dtype=np.int64)]).astype(np.int64)
        place = np.searchsorted(self.ids, ids).clip(max=len(self.ids) - 1)
        here = self.ids[place] == ids
        return row[here], place[here]

    def around(self, places: np.ndarray) -> np.ndarray:
        return np.concatenate([self.ends[self.edge[p] : self.edge[p + 1]] for p in places] or [places])

    def in_range(self, x: np.ndarray, starts: np.ndarray, least: float):
        """Pairs of a row of ``x`` and a vector at least ``least`` close, reached
        from ``starts`` through vectors that are in range of some row."""
        seen = np.zeros(len(self.ids), dtype=bool)
        front = np.unique(starts)
        while len(front):
            seen[front] = True
            reached = np.zeros(len(front), dtype=bool)
            for row, column in near_pairs(x, self.x[front], least):
                reached[column] = True
                yield row, front[column]
            front = np.unique(self.around(front[reached]))
            front = front[~seen[front]]


def search_part(ids: np.ndarray, x: np.ndarray, near: list[np.ndarray], graph: Graph, copies: np.ndarray, least: float) -> pd.DataFrame:
    """Search a graph for vectors in range of those asked for.

    Returns for every vector with a link the rows linked to it, copies included
    (0 where it was only found), and the smallest id tied to it here (``tied``)."""
    every = np.union1d(ids, graph.ids)
    asked, held = np.searchsorted(every, ids), np.searchsorted(every, graph.ids)
    links, label = np.zeros(len(every)), np.arange(len(every))
    for at in range(0, len(ids), SEARCHES):
        some = slice(at, at + SEARCHES)
        for row, place in graph.in_range(x[some], graph.places(near[some])[1], least):
            a, b = asked[some][row], held[place]
            other = a != b
            links += np.bincount(a[other], copies[place[other]], len(every))
            label = join_labels(label, a, b)
    found = (links > 0) | (label != np.arange(len(every)))
    return pd.DataFrame({"vec_id": every[found], "n_links": links[found], "tied": every[label[found]]}).astype("int64")


def _dealt(placed: DataFrame, asks: Column, *columns: str) -> DataFrame:
    """Rows of all tasks: in each, part ``ask`` of a shard meets its part ``hold``."""
    part, other = F.col("part"), F.col("other")
    role = lambda ask, hold, held, asked: F.struct(ask.alias("ask"), hold.alias("hold"), held.alias("held"), asked.alias("asked"))
    holds = role(other, part, F.lit(True), asks & (part == other))
    visits = role(part, other, F.lit(False), F.lit(True))
    roles = F.when(asks & (part != other), F.array(holds, visits)).otherwise(F.array(holds))
    every = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("role", F.explode(roles))
    return every.select("shard", "parts", "role.*", "vec_id", "vector", *columns)


def search_shards(distinct: DataFrame, medoids: np.ndarray, overlap: int, least: float) -> DataFrame:
    """Build the graph with every vector in ``overlap`` shards, and search it for
    every vector. Returns what ``search_part`` does, for all tasks."""
    width = medoids.shape[1]

    def place(batches):
        for batch in batches:
            if len(batch):
                x = unit(matrix(batch["vector"]))
                shards = closest_medoids(x, medoids, overlap)
                vectors = pd.Series([packed(v) for v in x], index=batch.index)
                for i in range(overlap):
                    yield batch.assign(vector=vectors, shard=shards[:, i], main=i == 0)

    placed = materialize(distinct.select("vec_id", "vector", "copies").mapInPandas(
        place, "vec_id long, vector binary, copies long, shard int, main boolean"
    ))
    sizes = placed.groupBy("shard").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("parts"))
    part_of = lambda vec_id: F.pmod(F.xxhash64(vec_id), F.col("parts")).cast("int")
    placed = placed.join(F.broadcast(sizes), "shard").withColumn("part", part_of("vec_id"))  # a row for each medoid at most
    vectors = lambda rows: unpacked(b"".join(rows["vector"]), width)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        asked, held = group[group["asked"]], group[group["held"]]
        lists = near_lists(vectors(asked), vectors(held), bool(group["ask"].iloc[0] == group["hold"].iloc[0]))
        ids = held["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": asked["vec_id"].to_numpy(), "near": [ids[places] for places in lists]})

    lists = _dealt(placed, F.lit(True)).groupBy("shard", "ask", "hold").applyInPandas(link, "vec_id long, near array<long>")
    united = lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asked, held = group[group["asked"]], group[group["held"]]
        if not len(asked) or not len(held):
            return pd.DataFrame({"vec_id": [], "n_links": [], "tied": []}).astype("int64")
        ids = held["vec_id"].to_numpy()
        graph = Graph(ids, vectors(held), list(held["near"]))
        return search_part(asked["vec_id"].to_numpy(), vectors(asked), list(asked["near"]), graph, held["copies"].to_numpy()[ids.argsort()], least)

    tasks = _dealt(placed.join(united, "vec_id"), F.col("main"), "copies", "near")
    tasks = tasks.withColumn("near", F.filter("near", lambda i: part_of(i) == F.col("hold")))
    return materialize(tasks.groupBy("shard", "ask", "hold").applyInPandas(search, "vec_id long, n_links long, tied long"))


def audit_recall(distinct: DataFrame, found: DataFrame, least: float = LEAST_COSINE, asked: int = AUDITED) -> float:
    """Share of links found, on average over those of ``asked`` vectors, chosen
    by hash, that have any. They are held against all rows."""
    some = distinct.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(asked).select("vec_id", "vector", "copies").toPandas()
    ids, x = some["vec_id"].to_numpy(), unit(matrix(some["vector"]))

    def count(batches):
        links = np.zeros(len(ids))
        for batch in batches:
            if len(batch):
                copies, other = batch["copies"].to_numpy(), batch["vec_id"].to_numpy()
                for row, column in near_pairs(x, unit(matrix(batch["vector"])), least):
                    apart = ids[row] != other[column]
                    links += np.bincount(row[apart], copies[column[apart]], len(ids))
        yield pd.DataFrame({"vec_id": ids, "links": links.astype(np.int64)})

    true = distinct.select("vec_id", "vector", "copies").mapInPandas(count, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    held = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    share = F.coalesce("n_links", F.lit(0)) / F.col("links")
    recall = true.where("links > 0").join(held, "vec_id", "left").agg(F.avg(share)).first()[0]
    return 1.0 if recall is None else recall


def link_near_vectors(rows: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Group vectors that are near duplicates.

    ``rows`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors link from cosine ``least`` on, in double precision. Returns one row
    per row: ``vec_id``, ``n_links`` (rows linked to it), ``component_id`` (the
    smallest id reachable) and ``kept``, whether that is its own. Rows that
    cannot be compared (see ``usable_vectors``) have no links. Equal vectors are
    indexed once; every distinct one is indexed and searched for.

    No link below ``least`` is returned. One above it can be missed where two
    vectors share no shard; ``audit_recall`` measures how many are, and the
    overlap doubles until ``LEAST_RECALL`` is met (at the latest when every
    vector is in every shard). The work grows with the number of vectors, and
    within a group of near duplicates with its square, in tasks of bounded size."""
    usable = usable_vectors(rows)
    distinct = materialize(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    count = distinct.count()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = distinct.select(F.size("vector")).first()[0]
    clusters = max(1, min(-(-count // CLUSTER), MEDOIDS // (8 * width)))
    # about four vectors for each medoid, and enough of them in a small table
    share = min(1.0, max(4 * clusters, 1_000) / count)
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    sample = distinct.where(chance < share).select("vec_id", "vector").toPandas().sort_values("vec_id")
    medoids = choose_medoids(unit(matrix(sample["vector"] if len(sample) else distinct.limit(1).toPandas()["vector"])), clusters)
    overlap = min(OVERLAP, len(medoids))
    found = search_shards(distinct, medoids, overlap, least)
    while overlap < len(medoids) and audit_recall(distinct, found, least) < LEAST_RECALL:
        overlap = min(2 * overlap, len(medoids))
        found = search_shards(distinct, medoids, overlap, least)
    components = connected_components(found.where("vec_id <> tied"), "vec_id", "tied")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    groups = distinct.join(links, "vec_id", "left").join(
        components.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    linked = usable.join(groups, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.select(F.col("vec_id").cast("long").alias("vec_id")).join(linked.select("vec_id").distinct(), "vec_id", "left_anti")
    every = linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return every.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
