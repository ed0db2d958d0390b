"""Reports that watch the incoming data: late records, files sent twice, and
sessions that look like crawlers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.numeric import nan_to_null
from visitflow.operators.medians import exact_group_median
from visitflow.operators.sizing import materialize


def _real_date(text: str) -> Column:
    """The date that a text of the form yyyy-MM-dd names, else null."""
    return F.when(F.col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(text).try_cast("date"))


def late_records(files: DataFrame, records: DataFrame, date: str, source: str, max_days: int = 7) -> DataFrame:
    """Per drop file: how many of its records are older than ``max_days`` when
    the file arrives, how many have no valid date, and the greatest age.

    ``records`` are the ingested records with their file's ``file_name`` and
    ``arrived_at``. Files without records are reported with zeros."""
    age = F.date_diff(F.to_date("arrived_at"), _real_date(date))
    count = lambda c: F.count(F.when(c, 1))
    per_file = records.select("file_name", age.alias("age")).groupBy("file_name").agg(
        F.count("*").alias("records"), count(F.col("age") > max_days).alias("late"),
        count(F.col("age").isNull()).alias("undated"), F.max("age").alias("oldest_days"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return files.select("file_name", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at")).join(per_file, "file_name", "left").select(
        F.lit(source).alias("source"), "file_name", "arrived_at", zero("records"), zero("late"), zero("undated"), "oldest_days"
    )


def resent_files(records: DataFrame, files: DataFrame, source: str) -> DataFrame:
    """Drop files whose content arrived before under another name.

    Of files with equal content the earliest is the original (ties: the lowest
    name). Contents are compared by length and a 256-bit digest, so no document
    is moved. Files without ingested records are left out."""
    kept = records.groupBy("file_name").agg(F.count("*").alias("repeated_records"))
    digests = files.select(
        "file_name", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"),
        F.length("content").alias("size"), F.sha2("content", 256).alias("digest"),
    ).join(kept, "file_name")
    first = digests.groupBy("size", "digest").agg(F.min(F.struct("arrived_at", "file_name")).alias("first"))
    return digests.join(first, ["size", "digest"]).where(F.col("file_name") != F.col("first.file_name")).select(
        F.lit(source).alias("source"), "file_name", "arrived_at", F.col("first.file_name").alias("original_file"), "repeated_records"
    )


def crawler_sessions(hits: DataFrame, factor: float = 20.0) -> DataFrame:
    """Sessions with more than ``factor`` times the median number of hits or of
    hits per minute.

    A session lasts until its latest hit time, one minute at least; without any
    time it has no rate. Medians are exact and cover all sessions."""
    latest = F.max(nan_to_null(F.col("hit_time")))
    minutes = F.greatest(latest / 60_000, F.lit(1.0))
    sessions = materialize(hits.where("session_id is not null").groupBy("session_id").agg(
        F.count("*").alias("hits"), F.when(latest.isNotNull(), F.count("*") / minutes).alias("hits_per_minute")
    ))
    both = sessions.select(F.explode(F.array(
        F.struct(F.lit("hits").alias("measure"), F.col("hits").cast("double").alias("value")),
        F.struct(F.lit("rate").alias("measure"), F.col("hits_per_minute").alias("value")),
    )).alias("m")).select("m.*")
    medians = exact_group_median(both, "measure", "value").agg(
        F.max(F.when(F.col("measure") == "hits", F.col("median"))).alias("_hits"),
        F.max(F.when(F.col("measure") == "rate", F.col("median"))).alias("_rate"),
    )
    above = sessions.crossJoin(F.broadcast(medians)).select(  # one row of medians
        "session_id", "hits", "hits_per_minute",
        F.coalesce(F.col("hits") > factor * F.col("_hits"), F.lit(False)).alias("high_count"),
        F.coalesce(F.col("hits_per_minute") > factor * F.col("_rate"), F.lit(False)).alias("high_rate"),
    )
    return above.where("high_count or high_rate")
