"""Distinct visitors of any period from small daily summaries.

Distinct counts of days cannot be added up, as visitors return. A sketch per day
can be merged with others, so visits are read once, when their day is stored."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.attribution import NOT_A_VISITOR

# log2 of the sketch's size: a standard error of 0.6 %, at most 32 KB a day.
SKETCH_SIZE = 15
PERIODS = (1, 7, 30)


def daily_visitors(sessions: DataFrame) -> DataFrame:
    """One row per visit date: a sketch of its distinct visitors."""
    visits = sessions.where(F.col("visit_date").isNotNull() & (F.col("client_id") != NOT_A_VISITOR))
    return visits.groupBy("visit_date").agg(F.hll_sketch_agg("client_id", SKETCH_SIZE).alias("visitors"))


def visitors_between(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """Estimated distinct visitors from ``first`` to ``last``, both included."""
    chosen = summaries.where(F.col("visit_date").between(F.lit(first), F.lit(last)))
    return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("n")).first().n or 0


def visitor_reach(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Per visit date, the estimated distinct visitors of the ``periods`` (days)
    that end with it. Each summary is sent to the dates whose periods hold it."""
    until = F.sequence("visit_date", F.date_add("visit_date", max(periods) - 1))
    spread = summaries.select("visit_date", "visitors", F.explode(until).alias("date")).join(
        summaries.select(F.col("visit_date").alias("date")), "date", "left_semi"
    )
    age = F.date_diff("date", "visit_date")
    return spread.groupBy(F.col("date").alias("visit_date")).agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("visitors")))).alias(f"visitors_{n}d") for n in periods
    ])
