"""Deleting visitors who have not been seen for long, with all their traces."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.operators.attribution import NOT_A_VISITOR
from visitflow.operators.sizing import broadcast_if_small, materialize
from visitflow.plans.loads import HITS, RAW_HIT_TABLE, RAW_SESSION_TABLE, SESSIONS
from visitflow.schemas import KEY
from visitflow.sources.warehouse import Warehouse

SEEN_SINCE = dt.date(2024, 4, 1)


def _known() -> Column:
    """Whether a session row names its visitor."""
    return F.coalesce(F.col("client_id") != NOT_A_VISITOR, F.lit(False))


def _day(sessions: DataFrame) -> Column:
    """The visit date; text that is not a real day in ISO form gives null."""
    day = F.col("visit_date")
    if dict(sessions.dtypes)["visit_date"] == "date":
        return day
    return F.when(day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))


@dataclass
class Expired:
    """Visitors to delete (``client_id``, ``last_visit``, ``session_rows``), and the
    sessions that go with them (``client_id``, ``session_id``). Both are written."""

    visitors: DataFrame
    sessions: DataFrame

    def without_visitors(self, sessions: DataFrame) -> DataFrame:
        """Session rows of all others. Rows that name no visitor stay out of the
        join, where they would meet in one task."""
        gone = broadcast_if_small(self.visitors.select("client_id"), persist=False)
        stay = sessions.where(_known()).join(gone, "client_id", "left_anti")
        return sessions.where(~_known()).unionByName(stay)

    def without_sessions(self, hits: DataFrame) -> DataFrame:
        """Hits of all other sessions, and those without a session."""
        gone = broadcast_if_small(self.sessions.select(KEY).distinct(), persist=False)
        return hits.join(gone, KEY, "left_anti").select(*hits.columns)

    def report(self, *hits: DataFrame) -> DataFrame:
        """Per deleted visitor: the last visit, and the deleted session and hit rows."""
        counted = None
        for table in hits:
            per_session = table.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
            counted = per_session if counted is None else counted.unionByName(per_session)
        rows = self.sessions.join(counted, KEY).groupBy("client_id").agg(F.sum("n").alias("hit_rows"))
        return self.visitors.join(rows, "client_id", "left").select(
            "client_id", "last_visit", "session_rows", F.coalesce("hit_rows", F.lit(0)).alias("hit_rows")
        )


def expired_visitors(seen_since: dt.date, *session_tables: DataFrame) -> Expired:
    """Visitors whose latest visit in any of the tables is before ``seen_since``.

    Visitors without any date stay. A session goes when every row that carries its
    id belongs to a deleted visitor, so no remaining session loses a hit."""
    visits = None
    for table in session_tables:
        rows = table.select("client_id", KEY, _day(table).alias("_day"))
        visits = rows if visits is None else visits.unionByName(rows)
    seen = visits.where(_known()).groupBy("client_id").agg(
        F.max("_day").alias("last_visit"), F.count(F.lit(1)).alias("session_rows")
    )
    found = Expired(materialize(seen.where(F.col("last_visit") < F.lit(seen_since))), visits.select("client_id", KEY))
    remaining = found.without_visitors(visits).select(KEY)
    theirs = visits.where(_known() & F.col(KEY).isNotNull()).join(
        broadcast_if_small(found.visitors.select("client_id"), persist=False), "client_id", "left_semi"
    )
    found.sessions = materialize(theirs.select("client_id", KEY).distinct().join(remaining, KEY, "left_anti"))
    return found


def expire_visitors(wh: Warehouse, raw_sessions: DataFrame, sessions: DataFrame, raw_hits: DataFrame, hits: DataFrame,
                    seen_since: dt.date = SEEN_SINCE, version: int = 1) -> DataFrame:
    """Write the raw and curated tables without the visitors not seen since a
    date, and return the report of what was deleted. Both curated tables become
    visible together, after the raw ones."""
    expired = expired_visitors(seen_since, raw_sessions, sessions)
    wh.replace_raw(RAW_SESSION_TABLE, expired.without_visitors(raw_sessions))
    wh.replace_raw(RAW_HIT_TABLE, expired.without_sessions(raw_hits))
    wh.publish({HITS: expired.without_sessions(hits), SESSIONS: expired.without_visitors(sessions)}, version)
    return expired.report(raw_hits, hits)


# DuckDB statement of the report.
EXPIRED_VISITORS_SQL = rf"""
WITH v AS (
  SELECT client_id, session_id, CASE WHEN regexp_full_match(visit_date, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_cast(visit_date AS DATE) END AS d
  FROM ga_sessions UNION ALL SELECT client_id, session_id, visit_date FROM curated_sessions),
e AS (
  SELECT client_id, max(d) AS last_visit, count(*) AS session_rows FROM v WHERE client_id <> '{NOT_A_VISITOR}'
  GROUP BY client_id HAVING max(d) < DATE '{SEEN_SINCE}'),
m AS (SELECT v.client_id, v.session_id, e.client_id IS NOT NULL AS gone FROM v LEFT JOIN e ON v.client_id = e.client_id WHERE session_id IS NOT NULL),
g AS (SELECT session_id FROM m GROUP BY session_id HAVING bool_and(gone)),
h AS (
  SELECT session_id, count(*) AS n FROM (SELECT session_id FROM ga_hits UNION ALL SELECT session_id FROM curated_hits)
  WHERE session_id IN (SELECT session_id FROM g) GROUP BY session_id),
p AS (SELECT client_id, sum(n) AS n FROM (SELECT DISTINCT client_id, session_id FROM m WHERE gone) d JOIN h ON d.session_id = h.session_id GROUP BY client_id)
SELECT e.client_id, last_visit, session_rows, coalesce(n, 0)::BIGINT AS hit_rows FROM e LEFT JOIN p ON e.client_id = p.client_id
"""
