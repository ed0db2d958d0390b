"""Streaming merges of arriving drop files.

Drop files are a file stream (a folder of JSON files, or rows of a Parquet
table of files). Progress is kept in a streaming checkpoint, so a stopped
job resumes where it left off without reprocessing or skipping a file.

``stream_raw_append`` is a plain stateless stream into the Parquet file
sink, whose commit log makes every file's rows appear exactly once.

``stream_curated_merge`` folds files into the curated tables in arrival-day
batches from ``foreachBatch`` and publishes the tables after every day. Each micro-batch first logs its files under
its batch id (a replayed batch finds its log and skips it), then merges
every logged day from the earliest day it touches: normally only the new
days, but a file arriving late for an already merged day reopens that day,
so results never depend on how files were split into micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.plans.loads import HITS, SESSIONS, arrival_days, day_version, merge_drop_days
from visitflow.schemas import DROP_FILES
from visitflow.sources.drops import ingest_hit_drops
from visitflow.sources.warehouse import Warehouse

DROP_LOG = "drop_log"


def tag_kind(files: DataFrame, kind: str) -> DataFrame:
    return files.select("file_name", "arrived_at", "content", F.lit(kind).alias("kind"))


def stream_raw_append(hit_files: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    """Start appending the valid records of each arriving hit drop file to
    the raw hit folder ``sink_path``. A malformed file fails its micro-batch,
    which then appends nothing. Returns the started query."""
    rows = ingest_hit_drops(hit_files)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_path)


def stream_into_raw_table(hit_files: DataFrame, wh: Warehouse, table: str, checkpoint: str, available_now: bool = True):
    """Start appending the valid records of arriving hit drop files to a raw
    table of ``wh``. Each micro-batch is a segment named by its id, so a batch
    that is repeated after a stop adds nothing. Returns the started query."""

    def append(batch: DataFrame, batch_id: int) -> None:
        wh.append_raw(table, ingest_hit_drops(batch), f"stream-{batch_id:010d}")

    writer = hit_files.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _merge_batch(wh: Warehouse, then=None):
    """Merges a micro-batch of drop files; ``then`` is called after it with the
    last day of the tables it started from, and the days it merged."""

    def run(batch: DataFrame, batch_id: int) -> None:
        segment = f"b{batch_id:010d}"
        appended = wh.append_raw(DROP_LOG, batch, segment)
        if appended is None:
            new_files = wh.spark.read.parquet(wh.raw_path(DROP_LOG, segment))
        else:
            new_files = wh.spark.read.parquet(appended)
        first = new_files.agg(F.min(F.to_date("arrived_at")).alias("d")).first().d
        if first is None:
            return
        start = day_version(first)
        versions = sorted(v for v in wh.versions(HITS) if v < start)
        base = versions[-1]
        log = wh.read_raw(DROP_LOG)
        if base != 0:
            log = log.where(F.to_date("arrived_at") > F.lit(_version_day(base)))
        last = log.agg(F.max(F.to_date("arrived_at")).alias("d")).first().d
        hits = log.where(F.col("kind") == "hits")
        sessions = log.where(F.col("kind") == "sessions")
        raw = (
            new_files.where(F.col("kind") == "hits"),
            new_files.where(F.col("kind") == "sessions"),
            segment,
        )
        version = day_version(last)
        merged_days = {day_version(d) for d in arrival_days(hits, sessions)}
        merge_drop_days(wh, hits, sessions, version=version, base_version=base, raw_files=raw,
                        publish_each_day=True)
        # Versions of days no longer in the log's fold (none, unless files were
        # replaced) would be stale after a refold.
        stale = [v for v in wh.versions(HITS) if base < v < version and v not in merged_days]
        wh.retire(HITS, stale)
        wh.retire(SESSIONS, stale)
        if then is not None:
            then(_version_day(base) if base else None, arrival_days(hits, sessions))

    return run


def _version_day(version: int) -> dt.date:
    """Last arrival day merged into the tables at a day version."""
    return dt.datetime.strptime(str(version), "%Y%m%d").date()


def stream_curated_merge(hit_files: DataFrame, session_files: DataFrame, wh: Warehouse, checkpoint: str,
                         available_now: bool = True, then=None):
    """Start folding arriving hit and session drop files into the curated
    tables of ``wh``, one batch per arrival day, publishing after each
    micro-batch. ``hit_files`` and ``session_files`` are streaming frames of
    drop files. Returns the started query. ``then`` is called after each
    micro-batch (see ``campaign_reports.refresh``)."""
    files = tag_kind(hit_files, "hits").unionByName(tag_kind(session_files, "sessions"))
    writer = files.writeStream.foreachBatch(_merge_batch(wh, then)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_drop_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame of drop files stored as Parquet rows (one row per drop
    file). ``table`` is a Parquet file or a folder of them."""
    r = spark.readStream.schema(DROP_FILES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # a stream takes a plain path for a folder; a pattern may name a file too
    return r.parquet(f"{table[:-1]}[{table[-1]}]")
