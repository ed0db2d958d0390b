"""Campaign and traffic reports over the curated tables.

All reports start from the analysis frame, the 1:1 join of curated hits and
curated sessions. Loops over dates and campaigns become one grouped
aggregation; top-k per date is a ranked window over that (small) aggregate.
Each report has a DuckDB statement of the same result, used as its test
oracle; both read tables named ``curated_hits`` and ``curated_sessions``.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.numeric import decimal_text, finite, guarded_ratio, pearson, round_half_even
from visitflow.operators.ranking import row_number_by
from visitflow.schemas import (
    CURATED_HITS,
    CURATED_SESSIONS,
    DEFAULT_REPORT_DATE,
    KEY,
    LEADER_THRESHOLD,
    TOP_CAMPAIGNS,
    names,
)

ANALYSIS_COLUMNS = names(CURATED_HITS) + [c for c in names(CURATED_SESSIONS) if c != KEY]

# Variables of the correlation matrix, in report order.
CORRELATION_VARIABLES = ("hit_time", "hit_number", "target", "client_id", "organic_traff", "visit_number")


def analysis_frame(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Inner join of curated hits and sessions on session_id: hit columns,
    then session columns other than the key."""
    return hits.join(sessions, on=KEY, how="inner").select(*ANALYSIS_COLUMNS)


def campaign_day_counts(af: DataFrame) -> DataFrame:
    """Per (date, campaign), null campaign included: sessions, conversions,
    organic sessions and sessions that are both, in one grouped pass."""
    conv = F.col("target") == 1
    org = F.col("organic_traff") == 1
    return af.where(F.col("hit_date").isNotNull()).groupBy("hit_date", "utm_campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(conv).alias("value_target"),
        F.count_if(org).alias("organic_traff_add"),
        F.count_if(conv & org).alias("organic_traff_on_target_one"),
    )


def _metrics(df: DataFrame, all_target: str | F.Column) -> list:
    total = F.col(all_target) if isinstance(all_target, str) else all_target
    return [
        F.col("value_target"),
        round_half_even(guarded_ratio(F.col("value_target"), total)).alias("coff_target"),
        round_half_even(guarded_ratio(F.col("sessions"), F.col("value_target"))).alias("add_on_target"),
        F.col("organic_traff_add"),
        F.col("organic_traff_on_target_one"),
    ]


def ranked_campaigns(af: DataFrame, top: int = TOP_CAMPAIGNS) -> DataFrame:
    """The ``top`` campaigns with most sessions on each date of the analysis
    frame (see :func:`rank_counts`)."""
    return rank_counts(campaign_day_counts(af), top)


def rank_counts(counts: DataFrame, top: int = TOP_CAMPAIGNS, within: Sequence[str] = ()) -> DataFrame:
    """The ``top`` campaigns with most sessions on each date (ties by campaign
    name), with the day's totals over all its sessions and the 0-based rank.

    ``counts`` has one row per date and campaign (and ``within`` columns, each
    value ranked on its own), so the windows never run over session rows.
    """
    day = Window.partitionBy(*within, "hit_date")
    with_day = counts.select(
        "*",
        F.sum("value_target").over(day).alias("all_target"),
        F.sum("sessions").over(day).alias("day_sessions"),
        F.sum("organic_traff_add").over(day).alias("day_organic"),
    )
    named = with_day.where(F.col("utm_campaign").isNotNull())
    rank = F.row_number().over(day.orderBy(F.col("sessions").desc(), F.col("utm_campaign").asc()))
    return named.withColumn("rank", rank - 1).where(F.col("rank") < top)


def campaign_report(af: DataFrame, top: int = TOP_CAMPAIGNS) -> DataFrame:
    """For every date, the ``top`` campaigns with most sessions, with
    conversions, share of the day's conversions, sessions per conversion and
    organic counts. Ratios are rounded to 2 decimals, halves to even."""
    return report_from_counts(campaign_day_counts(af), top)


def report_from_counts(counts: DataFrame, top: int = TOP_CAMPAIGNS, within: Sequence[str] = ()) -> DataFrame:
    """The campaign report from the counts of :func:`campaign_day_counts`."""
    r = rank_counts(counts, top, within)
    return r.select(
        *within,
        F.col("hit_date").alias("date"),
        F.col("utm_campaign").alias("add_compain"),
        *_metrics(r, "all_target"),
    )


def campaign_report_for_date(af: DataFrame, report_date: str | dt.date = DEFAULT_REPORT_DATE,
                             top: int = TOP_CAMPAIGNS) -> DataFrame:
    """One date's report with the rank (0 for most sessions) and the day's
    totals over all its sessions. The date filter reaches the hit scan."""
    day = F.lit(str(report_date)).cast("date")
    r = ranked_campaigns(af.where(F.col("hit_date") == day), top)
    return r.select(
        F.col("rank").cast("int").alias("rank"),
        F.col("hit_date").alias("date"),
        F.col("utm_campaign").alias("add_compain"),
        *_metrics(r, "all_target"),
        F.col("day_sessions"),
        F.col("all_target").alias("day_conversions"),
        F.col("day_organic"),
    )


def date_totals(af: DataFrame) -> DataFrame:
    """Per date: sessions, conversions and organic sessions."""
    return af.where(F.col("hit_date").isNotNull()).groupBy("hit_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("target") == 1).alias("conversions"),
        F.count_if(F.col("organic_traff") == 1).alias("organic"),
    )


def top_campaigns_per_date(af: DataFrame, top: int = TOP_CAMPAIGNS) -> DataFrame:
    """The campaigns with most sessions per date, ranked from 0."""
    r = ranked_campaigns(af, top)
    return r.select("hit_date", "utm_campaign", "sessions", F.col("rank").cast("int").alias("rank"))


def daily_trend(af: DataFrame) -> DataFrame:
    """Per date: mean conversion flag, mean organic flag (nulls ignored) and
    number of sessions."""
    return af.where(F.col("hit_date").isNotNull()).groupBy("hit_date").agg(
        F.avg(F.col("target").cast("double")).alias("target"),
        F.avg(F.col("organic_traff").cast("double")).alias("organic_traff"),
        F.count(F.lit(1)).alias("active_actions"),
    )


def leader_trend(af: DataFrame, threshold: int = LEADER_THRESHOLD, top: int = TOP_CAMPAIGNS) -> DataFrame:
    """Per date: the reported campaign with most conversions (ties: more
    sessions, then name), the conversions of all reported campaigns, and
    whether the leader is above ``threshold``."""
    r = ranked_campaigns(af, top)
    day = Window.partitionBy("hit_date")
    lead = F.row_number().over(
        day.orderBy(F.col("value_target").desc(), F.col("sessions").desc(), F.col("utm_campaign").asc())
    )
    scored = r.select(
        "hit_date", "utm_campaign", "sessions", "value_target", "all_target",
        lead.alias("lead"),
        F.sum("value_target").over(day).alias("top_total"),
    ).where(F.col("lead") == 1)
    return scored.select(
        F.col("hit_date").alias("date"),
        F.col("value_target"),
        round_half_even(guarded_ratio(F.col("sessions"), F.col("value_target"))).alias("add_on_target"),
        F.col("utm_campaign").alias("add_compain"),
        F.col("top_total"),
        (F.col("value_target") > F.lit(threshold)).alias("above_threshold"),
    )


def correlation_matrix(af: DataFrame, variables=CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of every ordered pair of ``variables`` over rows
    where both are present and finite, in long form (col_x, col_y, corr).

    One aggregation computes each unordered pair once; the diagonal is 1.0
    wherever the variable varies. client_id is read as a decimal number.
    """
    text = {f.name for f in af.schema.fields if f.dataType.typeName() == "string"}
    vals = af.select(*[
        finite((decimal_text(v) if v in text else F.col(v)).try_cast("double")).alias(v) for v in variables
    ])
    aggs = []
    for i, x in enumerate(variables):
        aggs.append(F.when(F.min(x) < F.max(x), F.lit(1.0)).alias(f"{x}|{x}"))
        for y in variables[i + 1:]:
            aggs.append(pearson(F.col(y), F.col(x)).alias(f"{x}|{y}"))
    wide = vals.agg(*aggs)
    pairs = []
    for x, y in itertools.product(variables, variables):
        name = f"{x}|{y}" if f"{x}|{y}" in wide.columns else f"{y}|{x}"
        pairs.append(F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), F.col(f"`{name}`").alias("corr")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.col_x", "p.col_y", "p.corr")


def busiest_dates(af: DataFrame) -> DataFrame:
    """Dates ranked by joined sessions, busiest first, ties by date. The
    ranking sees one row per date and never needs a single task for all."""
    per_day = af.where(F.col("hit_date").isNotNull()).groupBy("hit_date").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    ranked = row_number_by(per_day, [], [F.col("sessions").desc(), F.col("hit_date").asc()])
    return ranked.select("hit_date", "sessions", F.col("rank").cast("int").alias("rank"))


def campaign_totals(af: DataFrame) -> DataFrame:
    """Every campaign over the whole period with the daily report's metrics;
    the share is of all conversions, unnamed campaigns included."""
    conv = F.col("target") == 1
    org = F.col("organic_traff") == 1
    per = af.groupBy("utm_campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(conv).alias("value_target"),
        F.count_if(org).alias("organic_traff_add"),
        F.count_if(conv & org).alias("organic_traff_on_target_one"),
    )
    # From the per-campaign aggregate (unnamed campaigns included), so the
    # subquery reuses that aggregate's exchange rather than a second join.
    all_target = per.agg(F.sum("value_target")).scalar()
    named = per.where(F.col("utm_campaign").isNotNull())
    return named.select(
        F.col("utm_campaign").alias("add_compain"),
        F.col("sessions"),
        *_metrics(named, all_target),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same reports, used as test oracles.

ANALYSIS_FRAME_SQL = """
SELECT h.session_id, h.hit_date, h.hit_time, h.hit_number, h.hit_page_path,
       h.event_category, h.event_action, h.target,
       s.client_id, s.visit_date, s.visit_time, s.visit_number, s.utm_source,
       s.utm_medium, s.utm_campaign, s.utm_adcontent, s.device_category,
       s.device_brand, s.device_screen_resolution, s.device_browser,
       s.geo_country, s.geo_city, s.device_os_y, s.organic_traff
FROM curated_hits h JOIN curated_sessions s ON h.session_id = s.session_id
"""

_CAMPAIGN_COUNTS_SQL = f"""
af AS ({ANALYSIS_FRAME_SQL}),
g AS (
  SELECT hit_date, utm_campaign, count(*) AS sessions,
         count(*) FILTER (WHERE target = 1) AS value_target,
         count(*) FILTER (WHERE organic_traff = 1) AS organic_traff_add,
         count(*) FILTER (WHERE target = 1 AND organic_traff = 1) AS organic_traff_on_target_one
  FROM af WHERE hit_date IS NOT NULL GROUP BY hit_date, utm_campaign),
d AS (
  SELECT *, sum(value_target) OVER (PARTITION BY hit_date) AS all_target,
         sum(sessions) OVER (PARTITION BY hit_date) AS day_sessions,
         sum(organic_traff_add) OVER (PARTITION BY hit_date) AS day_organic
  FROM g),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hit_date ORDER BY sessions DESC, utm_campaign) - 1 AS rank
  FROM d WHERE utm_campaign IS NOT NULL)
"""

_RATIO_SQL = """
  CASE WHEN value_target = 0 OR all_target = 0 THEN 0.0
       ELSE round_even((value_target::DOUBLE / all_target::DOUBLE) * 100, 0) / 100 END AS coff_target,
  CASE WHEN value_target = 0 THEN 0.0
       ELSE round_even((sessions::DOUBLE / value_target::DOUBLE) * 100, 0) / 100 END AS add_on_target
"""

CAMPAIGN_REPORT_SQL = f"""
WITH {_CAMPAIGN_COUNTS_SQL}
SELECT hit_date AS date, utm_campaign AS add_compain, value_target::BIGINT AS value_target,
  {_RATIO_SQL},
  organic_traff_add::BIGINT AS organic_traff_add,
  organic_traff_on_target_one::BIGINT AS organic_traff_on_target_one
FROM r WHERE rank < {TOP_CAMPAIGNS}
"""

CAMPAIGN_REPORT_FOR_DATE_SQL = f"""
WITH {_CAMPAIGN_COUNTS_SQL}
SELECT rank::INTEGER AS rank, hit_date AS date, utm_campaign AS add_compain,
  value_target::BIGINT AS value_target,
  {_RATIO_SQL},
  organic_traff_add::BIGINT AS organic_traff_add,
  organic_traff_on_target_one::BIGINT AS organic_traff_on_target_one,
  day_sessions::BIGINT AS day_sessions, all_target::BIGINT AS day_conversions,
  day_organic::BIGINT AS day_organic
FROM r WHERE rank < {TOP_CAMPAIGNS} AND hit_date = DATE '{DEFAULT_REPORT_DATE}'
"""

DAILY_TREND_SQL = f"""
WITH af AS ({ANALYSIS_FRAME_SQL})
SELECT hit_date, avg(target::DOUBLE) AS target, avg(organic_traff::DOUBLE) AS organic_traff,
       count(*)::BIGINT AS active_actions
FROM af WHERE hit_date IS NOT NULL GROUP BY hit_date
"""

LEADER_TREND_SQL = f"""
WITH {_CAMPAIGN_COUNTS_SQL},
top AS (SELECT * FROM r WHERE rank < {TOP_CAMPAIGNS}),
l AS (
  SELECT *, row_number() OVER (PARTITION BY hit_date
              ORDER BY value_target DESC, sessions DESC, utm_campaign) AS lead,
         sum(value_target) OVER (PARTITION BY hit_date) AS top_total
  FROM top)
SELECT hit_date AS date, value_target::BIGINT AS value_target,
  CASE WHEN value_target = 0 THEN 0.0
       ELSE round_even((sessions::DOUBLE / value_target::DOUBLE) * 100, 0) / 100 END AS add_on_target,
  utm_campaign AS add_compain, top_total::BIGINT AS top_total,
  value_target > {LEADER_THRESHOLD} AS above_threshold
FROM l WHERE lead = 1
"""

BUSIEST_DATES_SQL = f"""
WITH af AS ({ANALYSIS_FRAME_SQL})
SELECT hit_date, count(*)::BIGINT AS sessions,
       (row_number() OVER (ORDER BY count(*) DESC, hit_date))::INTEGER AS rank
FROM af WHERE hit_date IS NOT NULL GROUP BY hit_date
"""

CAMPAIGN_TOTALS_SQL = f"""
WITH af AS ({ANALYSIS_FRAME_SQL}),
g AS (
  SELECT utm_campaign, count(*) AS sessions,
         count(*) FILTER (WHERE target = 1) AS value_target,
         count(*) FILTER (WHERE organic_traff = 1) AS organic_traff_add,
         count(*) FILTER (WHERE target = 1 AND organic_traff = 1) AS organic_traff_on_target_one,
         (SELECT count(*) FILTER (WHERE target = 1) FROM af) AS all_target
  FROM af GROUP BY utm_campaign)
SELECT utm_campaign AS add_compain, sessions::BIGINT AS sessions, value_target::BIGINT AS value_target,
  {_RATIO_SQL},
  organic_traff_add::BIGINT AS organic_traff_add,
  organic_traff_on_target_one::BIGINT AS organic_traff_on_target_one
FROM g WHERE utm_campaign IS NOT NULL
"""

CAMPAIGN_DAY_COUNTS_SQL = f"""
WITH {_CAMPAIGN_COUNTS_SQL}
SELECT hit_date, utm_campaign, sessions::BIGINT AS sessions, value_target::BIGINT AS value_target,
       organic_traff_add::BIGINT AS organic_traff_add,
       organic_traff_on_target_one::BIGINT AS organic_traff_on_target_one
FROM g
"""

DATE_TOTALS_SQL = f"""
WITH af AS ({ANALYSIS_FRAME_SQL})
SELECT hit_date, count(*)::BIGINT AS sessions,
       (count(*) FILTER (WHERE target = 1))::BIGINT AS conversions,
       (count(*) FILTER (WHERE organic_traff = 1))::BIGINT AS organic
FROM af WHERE hit_date IS NOT NULL GROUP BY hit_date
"""

TOP_CAMPAIGNS_PER_DATE_SQL = f"""
WITH {_CAMPAIGN_COUNTS_SQL}
SELECT hit_date, utm_campaign, sessions::BIGINT AS sessions, rank::INTEGER AS rank
FROM r WHERE rank < {TOP_CAMPAIGNS}
"""
