"""The campaign report, kept current from what merges change.

Counts per date and campaign are stored as changes: the counts at the start, and
for each merged day what the sessions that it inserted or replaced add and take
away. Their sums give the report after any day, without the other sessions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.reports import analysis_frame, campaign_day_counts, report_from_counts
from visitflow.operators.sizing import materialize
from visitflow.plans.loads import HITS, SESSIONS, day_version
from visitflow.schemas import KEY
from visitflow.sources.warehouse import Warehouse

CHANGES, REPORTS = "campaign_changes", "campaign_reports"
COUNTS = ("sessions", "value_target", "organic_traff_add", "organic_traff_on_target_one")


def count_changes(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """What each day changes in the counts per date and campaign.

    Both tables hold row versions. A session counts while a version of its hit
    and one of its visit are valid together; it enters the counts on the first
    day of that time and leaves them on the last. Only sessions with a row that
    some day wrote or replaced are looked at."""
    changed = F.col("valid_from").isNotNull() | F.col("valid_until").isNotNull()
    keys = materialize(hits.where(changed).select(KEY).union(sessions.where(changed).select(KEY)).distinct())
    left = hits.select(KEY, "hit_date", "target", F.col("valid_from").alias("_f"), F.col("valid_until").alias("_u"))
    right = sessions.select(KEY, "utm_campaign", "organic_traff", "valid_from", "valid_until")
    pairs = left.join(keys, KEY, "left_semi").join(right.join(keys, KEY, "left_semi"), KEY)
    since, until = F.greatest("_f", "valid_from"), F.least("_u", "valid_until")
    together = pairs.where(since.isNull() | until.isNull() | (since < until)).where("hit_date is not null")
    moves = F.array(F.struct(since.alias("day"), F.lit(1).alias("sign")), F.struct(until.alias("day"), F.lit(-1).alias("sign")))
    each = together.select("*", F.explode(moves).alias("_m")).where("_m.day is not null")
    sign, converts, organic = F.col("_m.sign"), F.col("target") == 1, F.col("organic_traff") == 1
    conditions = (F.lit(True), converts, organic, converts & organic)
    return each.groupBy(F.col("_m.day").alias("day"), "hit_date", "utm_campaign").agg(
        *[F.sum(F.when(c, sign).otherwise(0)).alias(name) for name, c in zip(COUNTS, conditions)]
    )


def reports_after(changes: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The campaign report after each of ``days``, told apart by ``as_of``."""
    listed = F.array(*[F.lit(d) for d in days])
    later = F.filter(listed, lambda d: F.col("day").isNull() | (d >= F.col("day")))
    counts = changes.select("*", F.explode(later).alias("as_of")).groupBy("as_of", "hit_date", "utm_campaign").agg(
        *[F.sum(c).alias(c) for c in COUNTS]
    )
    return report_from_counts(counts.where("sessions > 0"), within=["as_of"])


def refresh(wh: Warehouse):
    """What to do after each micro-batch of ``stream_curated_merge``: bring the
    counts up to date and publish the report after every merged day."""

    def run(base: dt.date | None, days: Sequence[dt.date]) -> None:
        hits, sessions = wh.read_versions(HITS), wh.read_versions(SESSIONS)
        if wh.versions(CHANGES):
            # a day that a late file reopens is counted anew
            known = wh.read(CHANGES).where(F.col("day").isNull() | (F.col("day") <= F.lit(base)))
        else:
            started = [wh.read(t, day_version(base) if base else 0) for t in (HITS, SESSIONS)]
            known = campaign_day_counts(analysis_frame(*started)).withColumn("day", F.lit(None).cast("date"))
        wh.publish({
            CHANGES: known.unionByName(count_changes(hits, sessions)),
            REPORTS: lambda written: reports_after(written[CHANGES], days),
        }, day_version(days[-1]), bucketed=False)

    return run


def current_report(wh: Warehouse) -> DataFrame:
    """The report after the last merged day."""
    last = dt.datetime.strptime(str(max(wh.versions(REPORTS))), "%Y%m%d").date()
    return wh.read(REPORTS).where(F.col("as_of") == F.lit(last)).drop("as_of")
