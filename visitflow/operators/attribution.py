"""Crediting conversions to the visit that brought the visitor.

The latest paid visit before a conversion is a running value along each
visitor's visits. Visits are sorted over the whole cluster and cut into slices;
each slice finds its own running values, and what earlier slices of the same
visitor end with is handed on. A visitor with very many visits is thus spread
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.sizing import materialize
from visitflow.schemas import KEY

LOOKBACK_DAYS = 30
NOT_A_VISITOR = "(not set)"


def attribute_conversions(af: DataFrame, sessions: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row per converting session of the analysis frame ``af``, with the
    visitor's latest paid (not organic) visit up to that session.

    Visits are ordered by date, time as text and session id; a credited visit is
    at most ``lookback_days`` older. Sessions without a date or a visitor can only
    be credited themselves. ``credited_session``, ``credited_campaign`` and
    ``days_before`` are null where no visit qualifies."""
    converted = af.where("target = 1").select(F.col(KEY))
    credit = F.struct("visit_date", F.col(KEY).alias("credited_session"), F.col("utm_campaign").alias("credited_campaign"))
    visits = sessions.select(
        KEY, "client_id", "visit_date", "visit_time", F.when(F.col("organic_traff") == 0, credit).alias("paid"),
        (F.coalesce(F.col("client_id") != NOT_A_VISITOR, F.lit(False)) & F.col("visit_date").isNotNull()).alias("_known"),
    )
    along = ["visit_date", F.asc_nulls_first("visit_time"), KEY]
    sliced = materialize(
        visits.where("_known").repartitionByRange("client_id", *along).withColumn("slice", F.spark_partition_id())
    )
    here = Window.partitionBy("client_id", "slice").orderBy(*along).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("client_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # a struct of the sort keys makes the slice's last paid visit a maximum
    place = F.struct("visit_date", "visit_time", KEY)
    ends = sliced.groupBy("client_id", "slice").agg(F.max_by("paid", F.when(F.col("paid").isNotNull(), place)).alias("_end"))
    handed_on = ends.withColumn("_earlier", F.last("_end", ignorenulls=True).over(before)).where("_earlier is not null").select(
        "client_id", "slice", "_earlier"
    )
    running = sliced.withColumn("_latest", F.last("paid", ignorenulls=True).over(here)).join(converted, KEY, "left_semi")
    known = running.join(handed_on, ["client_id", "slice"], "left").withColumn("_credit", F.coalesce("_latest", "_earlier"))
    days = F.date_diff("visit_date", F.col("_credit.visit_date"))
    within = F.coalesce(days <= lookback_days, F.lit(False))
    alone = visits.where("not _known").join(converted, KEY, "left_semi")
    return known.select(
        KEY, "client_id",
        *[F.when(within, F.col(f"_credit.{c}")).alias(c) for c in ("credited_session", "credited_campaign")],
        F.when(within, days).alias("days_before"),
    ).unionByName(alone.select(
        KEY, "client_id", "paid.credited_session", "paid.credited_campaign", F.when(F.col("paid").isNotNull(), 0).alias("days_before"),
    ))


# DuckDB statement of attribute_conversions over the curated tables.
ATTRIBUTE_CONVERSIONS_SQL = f"""
WITH c AS (
  SELECT s.* FROM curated_sessions s JOIN curated_hits h ON h.session_id = s.session_id WHERE h.target = 1),
p AS (
  SELECT c.session_id, c.client_id, v.session_id AS credited_session, v.utm_campaign AS credited_campaign,
         coalesce(date_diff('day', v.visit_date, c.visit_date), 0) AS days_before,
         row_number() OVER (PARTITION BY c.session_id ORDER BY v.visit_date DESC, v.visit_time DESC NULLS LAST, v.session_id DESC) AS rn
  FROM c LEFT JOIN curated_sessions v ON v.organic_traff = 0 AND (
    v.session_id = c.session_id
    OR v.client_id = c.client_id AND c.client_id <> '{NOT_A_VISITOR}' AND v.visit_date >= c.visit_date - {LOOKBACK_DAYS}
       AND (v.visit_date < c.visit_date OR v.visit_date = c.visit_date AND (
            coalesce(v.visit_time, '') < coalesce(c.visit_time, '')
            OR coalesce(v.visit_time, '') = coalesce(c.visit_time, '') AND v.session_id < c.session_id))))
SELECT session_id, client_id, credited_session, credited_campaign,
       CASE WHEN credited_session IS NOT NULL THEN days_before END::INTEGER AS days_before
FROM p WHERE rn = 1
"""
