"""Which landing pages, on-site actions and visit attributes lead to conversions.

The reports over raw hits first bring every session down to a few values. These
aggregations combine before the shuffle, so a crawler session with millions of
hits arrives as one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.flags import conversion_flag, conversion_pattern
from visitflow.operators.reports import ANALYSIS_FRAME_SQL
from visitflow.schemas import KEY

SEGMENTS = (
    "utm_source", "utm_medium", "device_category", "device_brand", "device_os_y", "device_browser", "geo_country", "geo_city", "organic_traff",
)


def landing_page_report(hits: DataFrame) -> DataFrame:
    """Per landing page: its sessions, those that converted and those that went
    no further than one hit (``bounces``).

    A session begins on the page of its lowest ``hit_number`` (ties: the lowest
    page), without the address's parameters. Sessions without any numbered page
    are left out; a conversion counts wherever in the session it stands."""
    page = F.substring_index("hit_page_path", "?", 1)
    numbered = F.col("hit_number").isNotNull() & page.isNotNull()
    sessions = hits.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.min(F.when(numbered, F.struct("hit_number", page.alias("page")))).alias("_first"),
        F.coalesce(F.max(conversion_flag("event_action")), F.lit(0)).alias("_converted"),
        (F.min("hit_number") == F.max("hit_number")).alias("_bounced"),
    )
    return sessions.where("_first is not null").groupBy(F.col("_first.page").alias("page")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_converted").alias("conversions"), F.count_if("_bounced").alias("bounces")
    ).withColumn("conversion_rate", F.col("conversions") / F.col("sessions"))


def actions_before_conversion(hits: DataFrame) -> DataFrame:
    """Per on-site action: the sessions that took it before their first conversion
    (or never converted), and how many of them converted.

    ``hit_number`` gives the order; rows without session, number or action don't
    count. What follows the first conversion is left out, and so are conversions."""
    usable = hits.select(KEY, "hit_number", "event_action").na.drop()
    firsts = usable.where(conversion_flag("event_action") == 1).groupBy(KEY).agg(F.min("hit_number").alias("_converted_at"))
    taken = usable.groupBy(KEY, "event_action").agg(F.min("hit_number").alias("_taken_at")).join(firsts, KEY, "left")
    before = F.col("_converted_at").isNull() | (F.col("_taken_at") < F.col("_converted_at"))
    return taken.where(before).groupBy("event_action").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("_converted_at").alias("conversions")
    ).withColumn("conversion_rate", F.col("conversions") / F.col("sessions"))


def segment_conversion(af: DataFrame, attributes: Sequence[str] = SEGMENTS) -> DataFrame:
    """Per value of each visit attribute: sessions of the analysis frame,
    conversions, and the share of conversions among sessions with a known flag.
    Values compare exactly; null is no value."""
    values = af.select("target", *[F.col(a).cast("string").alias(a) for a in attributes])
    return values.unpivot("target", list(attributes), "attribute", "value").where("value is not null").groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("target") == 1).alias("conversions"),
        F.avg("target").alias("conversion_rate"),
    )


# DuckDB statements of the three reports.
LANDING_PAGE_REPORT_SQL = f"""
WITH r AS (
  SELECT session_id, hit_number, split_part(hit_page_path, '?', 1) AS page,
         coalesce(regexp_matches(event_action, '{conversion_pattern()}'), false) AS conv
  FROM ga_hits WHERE session_id IS NOT NULL),
f AS (
  SELECT session_id, page, row_number() OVER (PARTITION BY session_id ORDER BY hit_number, page) AS rn
  FROM r WHERE hit_number IS NOT NULL AND page IS NOT NULL),
s AS (SELECT session_id, bool_or(conv) AS conv, count(DISTINCT hit_number) = 1 AS bounced FROM r GROUP BY session_id)
SELECT page, count(*) AS sessions, count(*) FILTER (conv) AS conversions, count(*) FILTER (bounced) AS bounces,
       count(*) FILTER (conv) / count(*) AS conversion_rate
FROM f JOIN s ON f.session_id = s.session_id WHERE rn = 1 GROUP BY page
"""

ACTIONS_BEFORE_CONVERSION_SQL = f"""
WITH r AS (
  SELECT session_id, hit_number, event_action FROM ga_hits
  WHERE session_id IS NOT NULL AND hit_number IS NOT NULL AND event_action IS NOT NULL),
c AS (SELECT session_id, min(hit_number) AS at FROM r WHERE regexp_matches(event_action, '{conversion_pattern()}') GROUP BY session_id)
SELECT event_action, count(DISTINCT r.session_id) AS sessions, count(DISTINCT c.session_id) AS conversions,
       count(DISTINCT c.session_id) / count(DISTINCT r.session_id) AS conversion_rate
FROM r LEFT JOIN c ON r.session_id = c.session_id WHERE c.at IS NULL OR r.hit_number < c.at GROUP BY event_action
"""

SEGMENT_CONVERSION_SQL = f"WITH af AS ({ANALYSIS_FRAME_SQL})" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS attribute, {a}::VARCHAR AS value, count(*) AS sessions, count(*) FILTER (target = 1) AS conversions,
       avg(target) AS conversion_rate
FROM af WHERE {a} IS NOT NULL GROUP BY {a}"""
    for a in SEGMENTS
)
