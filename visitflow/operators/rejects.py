"""Why raw session rows do not become curated sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.cleaning import device_os_lookup
from visitflow.operators.sizing import broadcast_if_small
from visitflow.schemas import KEY, RAW_SESSIONS, ROW_ORDER, SESSION_COLUMNS_DROPPED, names

# Columns that a complete row needs; the operating system comes from the lookup.
NEEDED = [c for c in names(RAW_SESSIONS) if c not in (*SESSION_COLUMNS_DROPPED, "device_os")]


def rejected_sessions(raw_sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """The raw session rows that the initial load leaves out.

    ``hits`` are the curated hits of the same load. Adds ``reason``, the first
    filter that stops the row (``no_os``, ``incomplete``, ``repeated`` or
    ``no_hit``), and ``missing``, its null columns joined by commas. Every row is
    either rejected here or loaded."""
    pair = ["device_category", "device_brand"]
    lookup = broadcast_if_small(device_os_lookup(raw_sessions).select(*pair, F.lit(True).alias("_os")))
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in NEEDED])
    marked = raw_sessions.join(lookup, pair, "left").withColumn("missing", missing)
    usable = F.col("_os").isNotNull() & (F.col("missing") == "")
    # one row per session, combined before the shuffle
    kept = marked.where(usable).groupBy(KEY).agg(F.min(ROW_ORDER).alias("_kept")).join(
        hits.select(KEY, F.lit(True).alias("_hit")), KEY, "left"
    )
    known = marked.join(kept, KEY, "left")
    reason = (
        F.when(F.col("_os").isNull(), "no_os")
        .when(F.col("missing") != "", "incomplete")
        .when(F.col(ROW_ORDER) != F.col("_kept"), "repeated")
        .when(F.col("_hit").isNull(), "no_hit")
    )
    return known.withColumn("reason", reason).where("reason is not null").select(*raw_sessions.columns, "reason", "missing")


# DuckDB statement of the rejected rows, their reason and their null columns.
REJECTED_SESSIONS_SQL = f"""
WITH lk AS (
  SELECT DISTINCT device_category, device_brand FROM ga_sessions
  WHERE device_category IS NOT NULL AND device_brand IS NOT NULL AND device_os IS NOT NULL AND device_os <> '(not set)'),
m AS (
  SELECT s.row_no, s.session_id, lk.device_brand IS NOT NULL AS os,
         concat_ws(',', {', '.join(f"CASE WHEN s.{c} IS NULL THEN '{c}' END" for c in NEEDED)}) AS missing
  FROM ga_sessions s LEFT JOIN lk ON s.device_category = lk.device_category AND s.device_brand = lk.device_brand),
k AS (SELECT session_id, min(row_no) AS kept FROM m WHERE os AND missing = '' GROUP BY session_id),
h AS (
  SELECT DISTINCT session_id FROM ga_hits g
  WHERE hit_date IS NOT NULL AND hit_number IS NOT NULL AND hit_page_path IS NOT NULL AND event_action IS NOT NULL
    AND event_category IN (SELECT event_category FROM ga_hits WHERE hit_time IS NOT NULL AND NOT isnan(hit_time))),
r AS (
  SELECT m.row_no, m.session_id, m.missing,
         CASE WHEN NOT os THEN 'no_os' WHEN missing <> '' THEN 'incomplete' WHEN row_no <> kept THEN 'repeated'
              WHEN h.session_id IS NULL THEN 'no_hit' END AS reason
  FROM m LEFT JOIN k ON m.session_id = k.session_id LEFT JOIN h ON m.session_id = h.session_id)
SELECT row_no, session_id, reason, missing FROM r WHERE reason IS NOT NULL
"""
