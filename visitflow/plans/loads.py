"""Warehouse loads: the initial build from the history export, the merge of
one batch of drop files, and the merge of many arrival days at once.

Hits are always merged before sessions: a new session is kept only when its
key has a curated hit, stored or arriving in the same (or an earlier) batch.
Statistics used by cleaning (medians, the OS lookup) come from the batch
alone. Outputs go to fresh folders and are published together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.cleaning import clean_hits, clean_sessions
from visitflow.operators.merge import (
    carry_flag,
    change_counts,
    row_versions,
    sessions_with_hit,
    upsert_with_actions,
)
from visitflow.operators.sizing import materialize, materialize_counted
from visitflow.schemas import (
    CURATED_HITS,
    CURATED_SESSIONS,
    HIT_FLAG,
    KEY,
    RAW_HITS,
    RAW_SESSIONS,
    SESSION_FLAG,
    names,
)
from visitflow.sources.drops import ingest_hit_drops, ingest_session_drops
from visitflow.sources.warehouse import Warehouse

HITS = "curated_hits"
SESSIONS = "curated_sessions"
RAW_HIT_TABLE = "raw_hits"
RAW_SESSION_TABLE = "raw_sessions"

# Input order of drop records: file name (binary), date position, record position.
DROP_ORDER = ("src_file", "date_pos", "record_pos")

# Batch column of a multi-day merge: the calendar day a file arrived.
BATCH_DAY = "batch_day"


class KeyViolation(ValueError):
    """A curated table would break its primary or foreign key."""


def check_curated_keys(tables: dict[str, DataFrame]) -> None:
    """Raise when a curated key is null or repeated, or a session has no hit.
    Runs on the written tables, before they are published, as one job."""
    hits, sessions = tables[HITS], tables[SESSIONS]

    def bad_keys(df: DataFrame, name: str) -> DataFrame:
        per_key = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
        return per_key.where(F.col(KEY).isNull() | (F.col("n") > 1)).select(
            F.lit(f"{name}: null or repeated key").alias("problem")
        )

    orphans = sessions.join(hits.select(KEY), on=KEY, how="left_anti").select(
        F.lit(f"{SESSIONS}: session without a curated hit").alias("problem")
    )
    found = bad_keys(hits, HITS).unionByName(bad_keys(sessions, SESSIONS)).unionByName(orphans).limit(1).collect()
    if found:
        raise KeyViolation(found[0].problem)


def empty_curated(spark: SparkSession) -> dict[str, DataFrame]:
    return {HITS: spark.createDataFrame([], CURATED_HITS), SESSIONS: spark.createDataFrame([], CURATED_SESSIONS)}


def start_from(wh: Warehouse, hits_path: str, sessions_path: str, version: int = 0) -> None:
    """Publish existing curated tables as the warehouse's starting version."""
    wh.register({HITS: hits_path, SESSIONS: sessions_path}, version)


def start_empty(wh: Warehouse, version: int = 0) -> None:
    """Publish empty curated tables as the starting version."""
    wh.publish(empty_curated(wh.spark), version, bucketed=False)


def initial_load(wh: Warehouse, raw_hits: DataFrame, raw_sessions: DataFrame, version: int = 0) -> DataFrame:
    """Build raw and curated tables from the history export.

    The raw tables are replaced by the export rows; curated hits are the
    cleaned hits; curated sessions are the cleaned sessions that have a
    curated hit. Keys are checked on the written tables before both are
    published. Returns the published curated sessions.
    """
    wh.replace_raw(RAW_HIT_TABLE, raw_hits)
    wh.replace_raw(RAW_SESSION_TABLE, raw_sessions)
    hits = clean_hits(wh.read_raw(RAW_HIT_TABLE))
    sessions = clean_sessions(wh.read_raw(RAW_SESSION_TABLE))
    wh.publish(
        {HITS: hits, SESSIONS: lambda written: sessions.join(written[HITS].select(KEY), on=KEY, how="left_semi")},
        version,
        validate=check_curated_keys,
    )
    return wh.read(SESSIONS)


@dataclass
class Increment:
    """Frames of one merged batch. Snapshots, the hit batch and the kept
    sessions are materialized; the rest are plans over them."""

    hit_flags: DataFrame
    session_flags: DataFrame
    hit_rows: DataFrame
    session_rows: DataFrame
    hit_batch: DataFrame
    session_batch: DataFrame
    kept_sessions: DataFrame
    hits_merged: DataFrame
    sessions_merged: DataFrame

    def change_counts(self) -> DataFrame:
        return change_counts(self.hits_merged, "hits").unionByName(
            change_counts(self.sessions_merged, "sessions")
        )


def prepare_increment(wh: Warehouse, hit_files: DataFrame, session_files: DataFrame,
                      segment: str | None = None) -> Increment:
    """Stage one batch of drop files against the current curated tables:
    snapshot stored flags, ingest and append the drop records to the raw
    tables, clean the batch, carry stored flags, and define both merges."""
    stored_hits = wh.read(HITS)
    stored_sessions = wh.read(SESSIONS)
    hit_flags = materialize(stored_hits.select(KEY, HIT_FLAG))
    session_flags = materialize(stored_sessions.select(KEY, SESSION_FLAG))
    arrived = materialize_counted(ingest_session_drops(session_files))
    session_rows, n_session_rows = arrived.df, arrived.rows
    if segment is not None:
        # The appended raw segment doubles as the batch's persisted hit rows.
        wh.append_raw(RAW_HIT_TABLE, ingest_hit_drops(hit_files), segment)
        hit_rows = wh.spark.read.parquet(wh.raw_path(RAW_HIT_TABLE, segment))
        wh.append_raw(RAW_SESSION_TABLE, session_rows.select(*names(RAW_SESSIONS)), segment)
    else:
        hit_rows = materialize(ingest_hit_drops(hit_files))
    n_hit_rows = hit_rows.count()
    # Cleaning never adds rows, so the ingested counts bound the batch sizes.
    hit_batch = materialize_counted(
        carry_flag(clean_hits(hit_rows), hit_flags, HIT_FLAG, batch_rows=n_hit_rows)
    )
    # The session batch is only consumed through the orphan filter, which is
    # materialized; its size is bounded by the ingested session rows.
    session_batch = carry_flag(clean_sessions(session_rows, order=DROP_ORDER), session_flags, SESSION_FLAG,
                               batch_rows=n_session_rows)
    kept = materialize_counted(
        sessions_with_hit(session_batch, stored_hits, hit_batch.df, session_rows=n_session_rows)
    )
    return Increment(
        hit_flags=hit_flags,
        session_flags=session_flags,
        hit_rows=hit_rows,
        session_rows=session_rows,
        hit_batch=hit_batch.df,
        session_batch=session_batch,
        kept_sessions=kept.df,
        hits_merged=upsert_with_actions(stored_hits, hit_batch.df, HIT_FLAG),
        sessions_merged=upsert_with_actions(stored_sessions, kept.df, SESSION_FLAG),
    )


def incremental_load(wh: Warehouse, hit_files: DataFrame, session_files: DataFrame, version: int,
                     segment: str | None = None) -> Increment:
    """Merge one batch of drop files into the curated tables and publish the
    merged hits and sessions together at ``version``."""
    inc = prepare_increment(wh, hit_files, session_files, segment or f"v{version}")
    wh.publish(
        {HITS: inc.hits_merged.drop("_action"), SESSIONS: inc.sessions_merged.drop("_action")},
        version,
        validate=check_curated_keys,
    )
    return inc


def with_batch_day(files: DataFrame) -> DataFrame:
    return files.withColumn(BATCH_DAY, F.to_date(F.col("arrived_at")))


def merge_drop_days(wh: Warehouse, hit_files: DataFrame, session_files: DataFrame, version: int,
                    base_version: int | None = None,
                    raw_files: tuple[DataFrame, DataFrame, str] | None = None,
                    publish_each_day: bool = False) -> dict[str, str]:
    """Merge drop files as one batch per arrival day, days in order, each day
    exactly as :func:`incremental_load` would, in a single plan.

    Each day's batch is cleaned on its own (cleaning groups by the day), and
    the sequence of flag upserts is folded per key. Starts from the curated
    tables at ``base_version`` (latest when None) and publishes at
    ``version``. ``raw_files`` (hit files, session files, segment) are the
    files whose records are appended to the raw tables.

    The tables are stored as versions of their rows, with the days each was
    valid. With ``publish_each_day`` they can also be read as they were after
    each arrival day, at that day's version; that stores no further rows.
    """
    stored_hits = wh.read(HITS, base_version)
    stored_sessions = wh.read(SESSIONS, base_version)
    hit_rows = materialize(ingest_hit_drops(with_batch_day(hit_files), keep=[BATCH_DAY]))
    session_rows = materialize(ingest_session_drops(with_batch_day(session_files), keep=[BATCH_DAY]))
    if raw_files is not None:
        raw_hit_files, raw_session_files, segment = raw_files
        if raw_hit_files is hit_files and raw_session_files is session_files:
            # Same files as the merge: append the rows already parsed above.
            raw_hits, raw_sessions = hit_rows, session_rows
        else:
            raw_hits, raw_sessions = ingest_hit_drops(raw_hit_files), ingest_session_drops(raw_session_files)
        wh.append_raw(RAW_HIT_TABLE, raw_hits.select(*names(RAW_HITS)), segment)
        wh.append_raw(RAW_SESSION_TABLE, raw_sessions.select(*names(RAW_SESSIONS)), segment)
    hit_batch = materialize_counted(clean_hits(hit_rows, within=[BATCH_DAY]))
    session_batch = materialize_counted(clean_sessions(session_rows, order=DROP_ORDER, within=[BATCH_DAY]))
    kept = materialize_counted(
        sessions_with_hit(session_batch.df, stored_hits, hit_batch.df, batch_col=BATCH_DAY,
                          session_rows=session_batch.rows)
    )

    moments = {day_version(d): d for d in arrival_days(hit_files, session_files)[:-1]} if publish_each_day else {}
    return wh.publish_versions(
        {
            HITS: row_versions(stored_hits, hit_batch.df, HIT_FLAG, BATCH_DAY),
            SESSIONS: row_versions(stored_sessions, kept.df, SESSION_FLAG, BATCH_DAY),
        },
        moments | {version: None},
        validate=check_curated_keys,
    )


def arrival_days(*files: DataFrame) -> list:
    """Distinct arrival days of the drop files, ascending (one small row per day)."""
    days = None
    for f in files:
        d = f.select(F.to_date("arrived_at").alias("d")).distinct()
        days = d if days is None else days.unionByName(d)
    return [r.d for r in days.distinct().orderBy("d").collect()]


def day_version(day) -> int:
    """Version number of the tables published after an arrival day."""
    return int(day.strftime("%Y%m%d"))


def backfill_from_drops(wh: Warehouse, hit_files: DataFrame, session_files: DataFrame,
                        publish_each_day: bool = False) -> DataFrame:
    """Rebuild curated tables from the drop archive alone: start from empty
    tables and merge each arrival day's files in day order.

    All days are merged in one plan. With ``publish_each_day`` the tables can
    be read as of every day, at that day's version; otherwise only the final
    tables are published.
    """
    start_empty(wh, 0)
    days = arrival_days(hit_files, session_files)
    last = day_version(days[-1]) if days else 1
    merge_drop_days(wh, hit_files, session_files, version=last, base_version=0,
                    raw_files=(hit_files, session_files, "backfill"), publish_each_day=publish_each_day)
    return wh.read(SESSIONS)
