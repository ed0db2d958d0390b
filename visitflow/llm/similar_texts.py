"""Exact similarity join of documents on word shingles.

A document is the set of its hashed shingles, and two documents link from a
Jaccard similarity of 0.8 on. The range of hashes is cut into segments, as many
as a size band needs: sets that differ in few shingles have equal segments.

* Small sets are cut into few segments, which are indexed with
  all their one-deletion neighbours: a segment of both sets may differ by one
  shingle and still meet. That is selective where single shingles are not.
* Larger sets are cut finely and index equal segments only, of a first part of
  the range that is long enough: one fourth of the set's size may differ, and
  one fifth more is indexed, so similar sets share at least that many segments.

Both leave no similar pair out. Documents that share too few segments with any
other are dropped, and the most frequent segments, such as those of passages
that many documents quote, are left out as far as the margin allows. So are
documents of which more than a fifth stands in no other that is left: what they
quote from others is not enough. The rest is compared exactly, by the shingles
that occur in several sets. Within a group of copies
each document is first compared with the central one, which shares most. Those
that are not similar to it are then compared with the others that share a segment,
but only where both differ from the central one in the same shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.common import connected_components, mixed, word_hashes
from visitflow.operators.sizing import materialize

WORDS = 5
# Bands hold sizes from their start to 2.5 times that; starts double. Two sets
# whose sizes allow the similarity are in one band at least.
FIRST_BAND, LARGE = 4, 128
# Shared segments of large sets, as a share of the set's size.
MARGIN = 0.2
# Signatures that a task packs at once, and those that are compared in one group,
# about; texts whose sets a task holds at once.
PACKED, GROUPED, HELD = 1 << 18, 1 << 20, 256
# How often sets that share too little are left out before any are compared.
PRUNED = 2
# A shingle and the number of sets that hold it.
HELD_BY = np.dtype([("holders", "<u4"), ("hash", "<u8")])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; a shorter text is one
    run. Only A-Z are lower-cased, and only ASCII white space separates words."""
    h = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(h):
        return h
    size = min(WORDS, len(h))
    run = np.full(len(h) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        run = run * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - size + 1 + i]
    run = np.sort(mixed(run))
    return run[np.append(True, run[1:] != run[:-1])]


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number per distinct set."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def _segments(shingles: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and start of each segment that is not empty, of ``count`` equal
    parts of the range of hashes."""
    number = (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
    return number[starts], starts


def segment_signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures under which a set is indexed; an odd one is of a small set's
    segment, of which one in common is enough for a comparison."""
    n, found = len(shingles), []
    start = FIRST_BAND
    while start <= n:
        if n < 2.5 * start:
            largest = int(2.5 * start)
            if start < LARGE:
                # each segment takes up to one difference, two of them break it
                count = (2 * largest // 9 + 2) // 2 + 1
                number, starts = _segments(shingles, count)
                scrambled = mixed(shingles + np.uint64(start))
                sums = np.zeros(count, dtype=np.uint64)
                sums[number.astype(np.int64)] = np.add.reduceat(scrambled, starts)
                sizes = np.diff(np.append(starts, n))
                of = np.repeat(number, sizes)
                whole = mixed(sums + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(977 * start))
                without = mixed(sums[of.astype(np.int64)] - scrambled + (of + np.uint64(1)) * np.uint64(977 * start))
                if 2 * (sizes > 1).sum() + (sizes == 1).sum() > n // 4:
                    # enough segments hold shingles, so nobody need be met in an empty one
                    whole, without = whole[number.astype(np.int64)], without[np.repeat(sizes, sizes) > 1]
                found.append(np.unique(np.concatenate([whole, without])) | np.uint64(1))
            else:
                # so many that enough segments are not empty
                count = int(0.8 * largest)
                number, starts = _segments(shingles, count)
                wanted = n // 4 + int(np.ceil(MARGIN * n))
                sums = np.add.reduceat(mixed(shingles + np.uint64(start)), starts)[:wanted]
                found.append(mixed(sums + number[:wanted]) & ~np.uint64(1))
        start *= 2
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def _dealt(keys: list[int], sizes: list[int], parts: list[np.ndarray], deals: int, kind: str) -> pd.DataFrame:
    """Hashes of several sets in one row for each of the ``deals`` that they
    belong to by their value; ``kind`` is the type that they are stored in."""
    hashes = np.concatenate(parts)
    owner = np.repeat(np.arange(len(keys)), [len(p) for p in parts])
    deal = ((hashes >> np.uint64(32)) % np.uint64(deals)).astype(np.int64)
    order = np.argsort(deal, kind="stable")
    begins = np.flatnonzero(np.append(True, np.diff(deal[order]) != 0))
    rows = []
    for mine in np.split(order, begins[1:]):
        used, place = np.unique(owner[mine], return_inverse=True)
        rows.append((
            int(deal[mine[0]]), hashes[mine].astype(kind).tobytes(), place.astype("<u2" if len(used) < 65536 else "<u4").tobytes(),
            np.array(keys, dtype="<i8")[used].tobytes(), np.array(sizes, dtype="<u4")[used].tobytes(),
        ))
    return pd.DataFrame(rows, columns=["deal", "hashes", "places", "keys", "sizes"])


def _met(group: pd.DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of a deal that occur more than once, in order, with the keys
    and sizes of their sets."""
    hashes = np.concatenate([np.frombuffer(x, kind) for x in group["hashes"]])
    owners, sizes = [], []
    for h, p, k, n in zip(group["hashes"], group["places"], group["keys"], group["sizes"]):
        place = np.frombuffer(p, f"<u{len(p) // (len(h) // np.dtype(kind).itemsize)}")
        owners.append(np.frombuffer(k, "<i8")[place])
        sizes.append(np.frombuffer(n, "<u4")[place])
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    again = ranked[1:] == ranked[:-1]
    order = order[np.append(again, False) | np.append(False, again)]
    return hashes[order], np.concatenate(owners)[order], np.concatenate(sizes)[order]


DEALT = "deal int, hashes binary, places binary, keys binary, sizes binary"


def _deals(docs: DataFrame, hashes: int) -> int:
    """As many groups as that number of hashes asks for."""
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-2 * hashes // GROUPED))


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``key``, equal for equal sets."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(s), set_key(s)) for s in map(shingle_set, batch.pop("text"))]
            yield pd.DataFrame(found, columns=["n_shingles", "key"]).assign(doc_id=batch["doc_id"].astype("Int64"))[["doc_id", "n_shingles", "key"]]

    return docs.select("doc_id", "text").mapInPandas(measure, "doc_id long, n_shingles long, key long")


def shared_segments(docs: DataFrame, shingles: int) -> DataFrame:
    """Distinct sets that may be similar to another: ``key``, size ``n``,
    ``segments``, signatures of which similar sets have one in common at least,
    and ``weight``, how many sets its signatures are shared with in all.

    Signatures are dealt by their value, into as many groups as the number of
    ``shingles`` of all distinct sets asks for. Tasks send them packed, without
    the repeats of equal sets; a collision can only add a comparison."""
    deals = _deals(docs, shingles)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        keys, sizes, parts, held = [], [], [], 0
        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(text)
                if len(shingles) < FIRST_BAND or (key := set_key(shingles)) in seen:
                    continue
                if len(seen) >= 200_000:
                    seen.clear()
                seen.add(key)
                keys.append(key)
                sizes.append(len(shingles))
                parts.append(segment_signatures(shingles))
                held += len(parts[-1])
                if held >= PACKED:
                    yield _dealt(keys, sizes, parts, deals, "<u4")
                    keys, sizes, parts, held = [], [], [], 0
        if held:
            yield _dealt(keys, sizes, parts, deals, "<u4")

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        signatures, owners, sizes = _met(group, "<u4")
        rows = pd.DataFrame({"segment": signatures.astype(np.int64), "key": owners, "n": sizes}).drop_duplicates()
        rows = rows[rows.duplicated("segment", keep=False)]
        # frequent segments get larger numbers
        holders = rows.groupby("segment")["key"].transform("size").to_numpy()
        rows["segment"] += (int(group["deal"].iloc[0]) << 32) + ((np.log2(holders) * 40).astype(np.int64) << 52)
        return rows.assign(weight=holders)[["key", "n", "weight", "segment"]]

    packed = docs.select("text").mapInPandas(index, DEALT)
    met = packed.groupBy("deal").applyInPandas(meet, "key long, n long, weight long, segment long")
    every = met.groupBy("key", "n").agg(F.sum("weight").alias("weight"), F.collect_list("segment").alias("segments"))
    small = F.filter("segments", lambda s: s.bitwiseAND(F.lit(1)) == 1)
    large = F.array_sort(F.filter("segments", lambda s: s.bitwiseAND(F.lit(1)) == 0))
    # a partner may be a fifth smaller, and its margin counts then
    common = F.greatest(F.floor(F.lit(MARGIN * 0.8) * F.col("n")), F.lit(1)).cast("int")
    # sets with so many in common meet in all but that many of the rarest ones
    rarest = F.slice(large, F.lit(1), F.greatest(F.size(large) - common + 1, F.lit(0)))
    return every.select("key", "n", "weight", F.concat(small, rarest).alias("segments")).where(F.size("segments") > 0)


def _without_own_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Take out of each set the shingles that no other one holds, and put those
    that few hold first.

    ``sets`` has ``key``, ``n``, the size of the whole set, and ``shingles``.
    Sets that keep less than ``percent`` hundredths of their size are similar to
    none and are left out."""
    deals = _deals(sets, (sets.agg(F.sum(F.length("shingles"))).first()[0] or 0) // 8)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [np.frombuffer(x, "<u8") for x in batch["shingles"]]
            full = np.cumsum([len(x) for x in parts]) // PACKED
            for at in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(full)) + 1):
                if len(at):
                    part = batch.iloc[at]
                    yield _dealt(part["key"].tolist(), part["n"].tolist(), [parts[i] for i in at], deals, "<u8")

    def shared(group: pd.DataFrame) -> pd.DataFrame:
        hashes, owners, sizes = _met(group, "<u8")
        held = np.empty(len(hashes), dtype=HELD_BY)
        held["hash"], (_, place, holders) = hashes, np.unique(hashes, return_inverse=True, return_counts=True)
        held["holders"] = holders[place]
        order = np.argsort(owners, kind="stable")
        keys, starts = np.unique(owners[order], return_index=True)
        parts = [x.tobytes() for x in np.split(held[order], starts)[1:]]
        return pd.DataFrame({"key": keys, "n": sizes[order][starts], "part": parts})

    @F.pandas_udf("binary")
    def joined(parts: pd.Series) -> pd.Series:
        def one(found: np.ndarray) -> bytes:
            held = np.frombuffer(b"".join(found), HELD_BY)
            return held["hash"][np.lexsort((held["hash"], held["holders"]))].tobytes()

        return parts.map(one)

    parts = sets.mapInPandas(deal, DEALT).groupBy("deal").applyInPandas(shared, "key long, n long, part binary")
    every = parts.groupBy("key", "n").agg(F.collect_list("part").alias("parts"), F.sum(F.length("part")).alias("_bytes"))
    return every.where(100 * F.col("_bytes") >= HELD_BY.itemsize * percent * F.col("n")).select("key", "n", joined("parts").alias("shingles"))


def _may_link(n: str, shared: str, m: str, also: str, percent: int) -> Column:
    """Whether sets of sizes ``n`` and ``m`` can have the similarity at all, if
    so many of their shingles occur in other sets."""
    return (100 + percent) * F.least(shared, also) >= percent * (F.col(n) + F.col(m))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose sets ``a`` and ``b`` have at least ``percent``
    hundredths of their union in common."""

    @F.pandas_udf("long")
    def common(x: pd.Series, y: pd.Series) -> pd.Series:
        def one(p: bytes, q: bytes) -> int:
            both = np.sort(np.concatenate([np.frombuffer(p, "<u8"), np.frombuffer(q, "<u8")]), kind="stable")
            return int(np.count_nonzero(both[1:] == both[:-1]))

        return pd.Series([one(p, q) for p, q in zip(x, y)], dtype="int64")

    first = sets.select(F.col("key").alias("a"), F.col("n").alias("_n"), F.col("shingles").alias("_x"))
    second = sets.select(F.col("key").alias("b"), F.col("n").alias("_m"), F.col("shingles").alias("_y"))
    alike = (100 + percent) * common("_x", "_y") >= percent * (F.col("_n") + F.col("_m"))
    return pairs.join(second, "b").join(first, "a").where(alike).select(*pairs.columns)


def _changes(versions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """In which shingles sets differ from a central one.

    ``versions`` has ``key``, ``center`` and other columns, which are kept.
    Adds the set's size ``n``, how many of its shingles are ``shared`` with any
    other set, ``linked``, whether it is similar to the center, ``size``, how many
    shingles only one of the two holds, and ``changes``, the first of these in an
    order that all versions follow: what the center lacks comes first, as few
    versions share it. A version's own shingles come before all others; they are
    counted, but not listed, as nobody shares them. The center's own are missing
    in every version; they come last, as small numbers.

    Similar sets of size n and m differ in a ninth of n + m at most, which is a
    fourth of n. So one that is far from the center shares all its changes but
    n / 4 with each similar set, and one that is linked with the center shares
    over four ninths of them with each similar set that is not. The first
    change that they share is thus among those kept."""

    @F.pandas_udf("array<long>")
    def differing(x: pd.Series, n: pd.Series, y: pd.Series, m: pd.Series) -> pd.Series:
        def one(p: bytes, n: int, q: bytes, m: int) -> np.ndarray:
            mine, center = np.frombuffer(p, "<u8"), np.frombuffer(q, "<u8")
            added, removed = np.setdiff1d(mine, center, True), np.setdiff1d(center, mine, True)
            own, missing = n - len(mine), np.arange(m - len(center))
            size = own + len(added) + len(removed) + len(missing)
            linked = 100 * (n + m - size) >= percent * (n + m + size)
            kept = (size - size * 4 // 9 if linked else n // 4 + 1) - own
            changes = np.concatenate([added.view("<i8"), removed.view("<i8"), missing])
            return np.concatenate([[linked, size], changes[: max(kept, 0)]]).astype(np.int64)

        return pd.Series([one(*row) for row in zip(x, n, y, m)])

    own = sets.select("key", "n", F.col("shingles").alias("_x"))
    central = sets.select(F.col("key").alias("center"), F.col("n").alias("_m"), F.col("shingles").alias("_y"))
    found = versions.join(central, "center").join(own, "key").withColumn("_d", differing("_x", "n", "_y", "_m"))
    return found.select(
        *versions.columns, "n", (F.length("_x") / 8).cast("long").alias("shared"), (F.col("_d")[0] == 1).alias("linked"),
        F.col("_d")[1].alias("size"), F.slice("_d", 3, F.size("_d")).alias("changes"),
    )


def _pairs_by_changes(versions: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with different leaders that may be similar, at least one
    of them not linked with their center. The first change that two similar
    sets share is followed by enough others in both. Where both share the change
    before as well, they have met there already."""
    left = F.col("size") - F.col("n") + F.col("shared")
    each = F.transform("changes", lambda c, i: F.struct(c.alias("change"), (left - i).alias("left"), F.get("changes", i - 1).alias("before")))
    kept = ["key", "n", "shared", "leader", "linked", "size"]
    rows = materialize(versions.select("center", *kept, F.explode(each).alias("_c")).select("center", *kept, "_c.*"))
    other = rows.select("center", "change", *[F.col(c).alias(f"_{c}") for c in ("key", "n", "shared", "size", "left", "leader", "before")])
    first = F.coalesce(F.col("before") != F.col("_before"), F.lit(True))
    enough = 2 * (100 + percent) * F.least("left", "_left") >= (
        (100 + percent) * (F.col("size") + F.col("_size")) - (100 - percent) * (F.col("n") + F.col("_n"))
    )
    return rows.where("not linked").join(other, ["center", "change"]).where(
        (F.col("leader") != F.col("_leader")) & _may_link("n", "shared", "_n", "_shared", percent) & enough & first
    ).select(F.least("key", "_key").alias("a"), F.greatest("key", "_key").alias("b")).distinct()


def group_similar_texts(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Components of documents that link by similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links, its own included. ``percent`` is at least 80. Null and
    empty texts have no shingles and no links; a null id is reached by nobody,
    and gets the component of its text's group."""
    if percent < 80:
        raise ValueError("the index is built for a similarity of 80 percent or more")
    measured = materialize(document_sets(docs))
    shingles = measured.select("key", "n_shingles").distinct().agg(F.sum("n_shingles")).first()[0] or 0
    near = materialize(shared_segments(docs, shingles))
    # one document for each set that may be similar to another
    chosen = measured.join(near.select("key"), "key").groupBy("key").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), HELD):
                part = batch.iloc[at : at + HELD]
                sets = [shingle_set(t) for t in part["text"]]
                keys = np.array([set_key(s) for s in sets], dtype=np.int64)
                out = pd.DataFrame({"key": keys, "n": [len(s) for s in sets], "shingles": [s.astype("<u8").tobytes() for s in sets]})
                yield out[keys == part["key"].to_numpy()]

    texts = docs.select("doc_id", "text").join(chosen.hint("shuffle_hash"), "doc_id").select("key", "text")
    sets = materialize(texts.mapInPandas(fetch, "key long, n long, shingles binary").dropDuplicates(["key"]))
    # without the sets left out, more shingles of the others are their own
    for _ in range(PRUNED):
        sets = materialize(_without_own_shingles(sets, percent))
    left = near.join(sets.select("key", (F.length("shingles") / 8).cast("long").alias("shared")), "key")
    members = materialize(left.select("key", "n", "shared", "weight", F.explode("segments").alias("segment")))
    # the set that shares most is likely the original of a group of copies
    rank = F.struct("weight", "key")
    central = members.groupBy("segment").agg(F.max(F.struct("weight", "key", "n", "shared")).alias("_c"))
    stars = members.join(central, "segment").where((F.col("key") != F.col("_c.key")) & _may_link("n", "shared", "_c.n", "_c.shared", percent)).select(
        F.col("key").alias("a"), F.col("_c.key").alias("b"), F.col("_c.weight").alias("weight")
    ).distinct()
    links = materialize(_similar(stars, sets, percent))
    # each set goes by the highest one that it is linked with, or by itself
    known = links.groupBy(F.col("a").alias("key")).agg(F.max(F.struct("weight", F.col("b").alias("key"))).alias("_known"))
    placed = materialize(members.join(known, "key", "left").select("segment", "key", F.coalesce("_known", rank).alias("leader")))
    # where a segment's sets have different leaders, all are compared with the highest of these
    untied = placed.groupBy("segment").agg(F.min("leader").alias("_low"), F.max("leader").alias("_high")).where("_low < _high")
    versions = placed.join(untied.select("segment", F.col("_high.key").alias("center")), "segment").where("key <> center").select(
        "key", "center", F.col("leader.key").alias("leader")
    ).distinct()
    versions = materialize(_changes(versions, sets, percent))
    late = _similar(_pairs_by_changes(versions, percent), sets, percent).unionByName(
        versions.where("linked").select(F.col("key").alias("a"), F.col("center").alias("b"))
    )
    groups = connected_components(links.select("a", "b").unionByName(late))
    placed_docs = measured.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("_group", F.coalesce("component", "key"))
    lowest = placed_docs.where("n_shingles > 0").groupBy("_group").agg(F.min("doc_id").alias("_lowest"))
    return placed_docs.join(lowest, "_group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_lowest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Drop every document that is similar to one with a smaller id, directly or
    through others. All columns are kept; rows that repeat an id stay with it."""
    groups = group_similar_texts(docs, percent)
    later = groups.where("component_id < doc_id").select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(later.hint("shuffle_hash"), F.col("doc_id") == F.col("_later"), "left_anti")
