"""Merging a cleaned batch into the curated tables.

Flags only rise: a stored flag of 1 is carried onto the batch, and a stored
row is replaced only when its flag goes from a known, different value to 1.
The upsert is one full outer join on the key. Several daily batches are merged
in one plan too, which keeps each version of a row with the days it was valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.operators.sizing import MAX_BROADCAST_ROWS, is_small
from visitflow.schemas import KEY


def _small(df: DataFrame, broadcast_rows: int, known_rows: int | None) -> bool:
    """Size check, skipped when an upper bound on the row count is known."""
    if known_rows is not None:
        return known_rows <= broadcast_rows
    return is_small(df, broadcast_rows)


def carry_flag(batch: DataFrame, stored_flags: DataFrame, flag: str, key: str = KEY,
               broadcast_rows: int = MAX_BROADCAST_ROWS, batch_rows: int | None = None) -> DataFrame:
    """Raise each batch row's ``flag`` to 1 when the stored flag of its key is
    already 1; otherwise keep the batch value. One row per batch row.

    For a small batch (measured, or given as ``batch_rows``), its keys are
    broadcast to pick the matching stored flags, so the stored table is
    scanned but not shuffled; those few flags are then broadcast back.
    """
    stored = stored_flags.select(F.col(key), F.col(flag).alias("_stored_flag")).where(F.col("_stored_flag") == 1)
    if _small(batch, broadcast_rows, batch_rows):
        keys = F.broadcast(batch.select(key))
        stored = F.broadcast(stored.join(keys, on=key, how="left_semi"))
    joined = batch.join(stored, on=key, how="left")
    return joined.select(
        *[
            F.when(F.col("_stored_flag") == 1, F.lit(1)).otherwise(F.col(flag)).cast("int").alias(c)
            if c == flag else F.col(c)
            for c in batch.columns
        ]
    )


def merged_flags(stored_flags: DataFrame, batch_flags: DataFrame, flag: str, key: str = KEY) -> DataFrame:
    """One flag per key across stored and batch rows: 1 if any is 1, else 0 if
    any is 0, else null."""
    both = stored_flags.select(key, flag).unionByName(batch_flags.select(key, flag))
    return both.groupBy(key).agg(F.max(flag).cast("int").alias(flag))


def _replaces(stored_flag: Column, batch_flag: Column) -> Column:
    """A stored row is replaced only when its flag is known, differs from the
    batch flag, and the batch flag is 1 (so a null stored flag never is)."""
    return stored_flag.isNotNull() & (stored_flag != batch_flag) & (batch_flag == 1)


def upsert_with_actions(stored: DataFrame, batch: DataFrame, flag: str, key: str = KEY) -> DataFrame:
    """The merged table with an ``_action`` column per row: 'kept' (stored, not
    in the batch), 'inserted', 'updated' (replaced by the batch row) or
    'unchanged' (in both, stored row kept).

    Batch keys must be unique. Columns follow the stored table. One full outer
    join reads both sides once; a stored table that is bucketed by the key stays
    where it is, and only the batch is shuffled.
    """
    cols = stored.columns
    s = stored.select(key, F.struct(*cols).alias("_s"))
    b = batch.select(key, F.struct(*cols).alias("_b"))
    j = s.join(b, on=key, how="full_outer")
    in_s, in_b = F.col("_s").isNotNull(), F.col("_b").isNotNull()
    take = ~in_s | (in_b & _replaces(F.col("_s").getField(flag), F.col("_b").getField(flag)))
    action = (
        F.when(~in_b, F.lit("kept"))
        .when(~in_s, F.lit("inserted"))
        .when(take, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        F.when(take, F.col("_b")).otherwise(F.col("_s")).alias("_r"), action.alias("_action")
    ).select(*[F.col("_r").getField(c).alias(c) for c in cols], "_action")


def upsert_by_flag(stored: DataFrame, batch: DataFrame, flag: str, key: str = KEY) -> DataFrame:
    """Insert unseen keys; replace a stored row only when its flag rises to 1."""
    return upsert_with_actions(stored, batch, flag, key).drop("_action")


def change_counts(merged_with_actions: DataFrame, table_name: str) -> DataFrame:
    """Batch rows inserted, updated and left unchanged by one merge."""
    a = F.col("_action")
    return merged_with_actions.where(a != "kept").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(a == "inserted").alias("inserted"),
        F.count_if(a == "updated").alias("updated"),
        F.count_if(a == "unchanged").alias("unchanged"),
    ).select(F.lit(table_name).alias("table_name"), "batch_rows", "inserted", "updated", "unchanged")


def key_violations(sessions: DataFrame, hits: DataFrame, key: str = KEY) -> DataFrame:
    """Keys that would break the curated constraints: 'null_key' (once, with
    the count of null-key rows), 'duplicate_key' for keys on more than one
    row, 'orphan' for non-null keys without any hit. ``n_rows`` is the key's
    row count in ``sessions``."""
    per_key = sessions.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    nulls = per_key.where(F.col(key).isNull()).select(key, F.lit("null_key").alias("violation"), "n_rows")
    dups = per_key.where(F.col(key).isNotNull() & (F.col("n_rows") > 1)).select(
        key, F.lit("duplicate_key").alias("violation"), "n_rows"
    )
    # Distinct hit keys first: combining map-side shrinks a session with
    # millions of hits to one row before the shuffle.
    hit_keys = hits.select(key).where(F.col(key).isNotNull()).distinct()
    orphans = (
        per_key.where(F.col(key).isNotNull())
        .join(hit_keys, on=key, how="left_anti")
        .select(key, F.lit("orphan").alias("violation"), "n_rows")
    )
    return nulls.unionByName(dups).unionByName(orphans)


def row_versions(stored: DataFrame, batches: DataFrame, flag: str, batch_col: str, key: str = KEY) -> DataFrame:
    """Every version of every row while daily batches are merged in turn.

    ``batches`` holds cleaned rows, one per (``batch_col``, key); the column is a
    date and orders the batches. Applying them one after another with the upsert
    rule changes a key at most twice: when it first appears, and when the
    earliest later row that converts replaces a row whose flag is known and not
    1. Two minimums per key tell both, so no loop over the batches is needed.

    Returns the columns of ``stored`` with ``version`` (from 1), ``valid_from``
    (null for stored rows) and ``valid_until`` (null for the current version):
    the days of the batches that wrote and replaced it.
    """
    cols = stored.columns
    row = F.struct(F.col(batch_col).alias("_b"), *[F.col(c) for c in cols])
    summary = batches.groupBy(key).agg(
        F.min(row).alias("_first"),
        F.min(F.when(F.col(flag) == 1, row)).alias("_conv"),
    )
    j = stored.select(key, F.struct(*cols).alias("_s")).join(summary, on=key, how="full_outer")

    def strip(c: Column) -> Column:
        return F.struct(*[c.getField(x).alias(x) for x in cols])

    has_s = F.col("_s").isNotNull()
    state = F.when(has_s, F.col("_s")).otherwise(strip(F.col("_first")))
    since = F.when(~has_s, F.col("_first").getField("_b"))
    replaced = F.when(
        state.getField(flag).isNotNull() & (state.getField(flag) != 1) & F.col("_conv").isNotNull(), F.col("_conv").getField("_b")
    )

    def version(number: int, r: Column, first: Column, until: Column) -> Column:
        return F.struct(r.alias("r"), F.lit(number).alias("version"), first.alias("valid_from"), until.alias("valid_until"))

    both = F.array(
        version(1, state, since, replaced),
        F.when(replaced.isNotNull(), version(2, strip(F.col("_conv")), replaced, F.lit(None).cast("date"))),
    )
    return j.select(F.explode(F.filter(both, lambda v: v.isNotNull())).alias("v")).select(
        *[F.col("v.r").getField(c).alias(c) for c in cols], "v.version", "v.valid_from", "v.valid_until"
    )


def as_of(versions: DataFrame, day: dt.date | None = None) -> DataFrame:
    """The table after the batch of ``day``, or after all batches."""
    current = F.col("valid_until").isNull()
    if day is not None:
        current = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day))) & (current | (F.col("valid_until") > F.lit(day)))
    return versions.where(current).drop("version", "valid_from", "valid_until")


def sessions_with_hit(sessions: DataFrame, stored_hits: DataFrame, batch_hits: DataFrame,
                      batch_col: str | None = None, key: str = KEY,
                      broadcast_rows: int = MAX_BROADCAST_ROWS, session_rows: int | None = None) -> DataFrame:
    """Keep batch session rows whose key has a curated hit: a stored one, or
    one in the hit batch (with ``batch_col``, in the same or an earlier batch).

    The stored hit table is probed with the batch's distinct session keys,
    broadcast when their measured count is small, so the stored table is only
    scanned, never shuffled, for a daily batch.
    """
    wanted = sessions.select(key).distinct()
    if _small(wanted, broadcast_rows, session_rows):
        wanted = F.broadcast(wanted)
    stored = stored_hits.select(key).join(wanted, on=key, how="left_semi").withColumn("_stored", F.lit(True))
    if batch_col is None:
        first = batch_hits.select(key).distinct().withColumn("_first_hit", F.lit(0))
        when_ok = F.col("_first_hit").isNotNull()
    else:
        first = batch_hits.groupBy(key).agg(F.min(batch_col).alias("_first_hit"))
        when_ok = F.col("_first_hit") <= F.col(batch_col)
    marked = sessions.join(stored, on=key, how="left").join(first, on=key, how="left")
    return marked.where(F.coalesce(F.col("_stored"), F.lit(False)) | F.coalesce(when_ok, F.lit(False))).select(
        *sessions.columns
    )


# DuckDB statement of key_violations over ga_sessions and ga_hits (test oracle).
KEY_VIOLATIONS_SQL = """
WITH k AS (SELECT session_id, count(*)::BIGINT AS n_rows FROM ga_sessions GROUP BY session_id)
SELECT session_id, 'null_key' AS violation, n_rows FROM k WHERE session_id IS NULL
UNION ALL
SELECT session_id, 'duplicate_key' AS violation, n_rows FROM k WHERE session_id IS NOT NULL AND n_rows > 1
UNION ALL
SELECT session_id, 'orphan' AS violation, n_rows FROM k
WHERE session_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ga_hits h WHERE h.session_id = k.session_id)
"""
