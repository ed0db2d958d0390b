"""Cleaning of raw hits and raw sessions into curated rows.

Hits: parse the date, drop unused columns, fill missing times with their
category's exact median, drop incomplete rows, label conversions and keep one
hit per session. Sessions: repair the operating system from the first valid
one seen for the device category and brand, drop incomplete rows, keep the
first row per session and label organic traffic.

Per-session deduplication is an aggregation (minimum of a struct whose first
fields are the preference order), not a window: it combines map-side, so a
crawler session with millions of hits never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.flags import conversion_flag, organic_flag
from visitflow.functions.numeric import nan_to_null
from visitflow.operators.medians import exact_group_median_bounded
from visitflow.operators.profiling import detect_unique_key
from visitflow.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small
from visitflow.schemas import (
    CONVERSION_ACTIONS,
    CURATED_HITS,
    CURATED_SESSIONS,
    KEY,
    ORGANIC_MEDIUMS,
    OS_NOT_SET,
    ROW_ORDER,
    SESSION_COLUMNS_DROPPED,
    names,
)

HIT_VALUE_COLUMNS = [c for c in names(CURATED_HITS) if c != "target"]
SESSION_VALUE_COLUMNS = [c for c in names(CURATED_SESSIONS) if c != "organic_traff"]


def impute_group_median(df: DataFrame, group: str = "event_category", value: str = "hit_time",
                        within: Sequence[str] = ()) -> DataFrame:
    """Fill null (or NaN) ``value`` with the exact median of its ``group``
    (separately per ``within`` columns, such as a batch id).

    Every input row feeds the median, including rows removed later. Rows with
    a null group, or in a group without any value, stay null. The median table
    has one row per group; it is broadcast after its size is checked.
    """
    cols = df.columns
    keys = [*within, group]
    base = df.withColumn(value, nan_to_null(F.col(value)))
    med, bound = exact_group_median_bounded(base, group, value, within)
    med = med.select(*keys, F.col("median").alias("_median"))
    # The median table has at most as many rows as the counted (group, value)
    # pairs; measure it only when that bound is not already small enough.
    medians = F.broadcast(med) if bound <= MAX_BROADCAST_ROWS else broadcast_if_small(med, persist=False)
    filled = base.join(medians, on=keys, how="left")
    return filled.select(
        *[F.coalesce(F.col(value), F.col("_median")).alias(value) if c == value else F.col(c) for c in cols]
    )


def keep_preferred(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                   columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order``, then by the
    remaining ``columns`` (so the choice is deterministic).

    Computed as the minimum of a struct, which aggregates partially on the map
    side before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in columns if c not in keys]
    pref = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(pref).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in rest])


def label_and_dedup(
    df: DataFrame,
    actions: Sequence[str] = CONVERSION_ACTIONS,
    action_col: str = "event_action",
    flag_col: str = "target",
    key: str = KEY,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the 0/1 conversion flag and keep one row per session (per
    ``within`` columns), preferring a converting row; ties go to the lowest
    hit_number, then the other columns."""
    labelled = df.withColumn(flag_col, conversion_flag(action_col, actions))
    order = [F.lit(1) - F.col(flag_col)]
    if "hit_number" in df.columns:
        order.append(F.col("hit_number"))
    return keep_preferred(labelled, [*within, key], order, labelled.columns)


def clean_hits(raw_hits: DataFrame, actions: Sequence[str] = CONVERSION_ACTIONS,
               within: Sequence[str] = ()) -> DataFrame:
    """Raw hits to curated hits: one row per session with the imputed
    hit_time and the 0/1 conversion flag ``target``.

    ``within`` names batch columns: each batch is cleaned on its own (its own
    medians and one row per session per batch), and the columns are kept.
    """
    within = list(within)
    typed = raw_hits.select(
        *[F.col(c) for c in within],
        F.col("session_id"),
        F.to_date("hit_date").alias("hit_date"),
        nan_to_null(F.col("hit_time").cast("double")).alias("hit_time"),
        F.col("hit_number").cast("int").alias("hit_number"),
        F.col("hit_page_path"),
        F.col("event_category"),
        F.col("event_action"),
    )
    filled = impute_group_median(typed, "event_category", "hit_time", within)
    complete = filled.na.drop(how="any", subset=HIT_VALUE_COLUMNS)
    return label_and_dedup(complete, actions, within=within).select(*within, *names(CURATED_HITS))


def valid_os_rows(df: DataFrame) -> Column:
    return (
        F.col("device_category").isNotNull()
        & F.col("device_brand").isNotNull()
        & F.col("device_os").isNotNull()
        & (F.col("device_os") != F.lit(OS_NOT_SET))
    )


def valid_os_combinations(raw_sessions: DataFrame) -> DataFrame:
    """Distinct (device_category, device_brand, device_os) triples with a
    known operating system."""
    return (
        raw_sessions.where(valid_os_rows(raw_sessions))
        .select("device_category", "device_brand", "device_os")
        .distinct()
    )


def device_os_lookup(raw_sessions: DataFrame, order: Sequence[str] = (ROW_ORDER,),
                     within: Sequence[str] = ()) -> DataFrame:
    """For each (device_category, device_brand), the device_os of the first
    valid row in input order, and the number of valid rows of the pair
    (separately per ``within`` columns)."""
    pref = F.struct(*[F.col(c) for c in order], F.col("device_os"))
    return (
        raw_sessions.where(valid_os_rows(raw_sessions))
        .groupBy(*within, "device_category", "device_brand")
        .agg(F.min(pref).getField("device_os").alias("device_os_y"), F.count(F.lit(1)).alias("n_valid_rows"))
    )


def detect_session_key(raw_sessions: DataFrame) -> str:
    """The first column of the curated sessions, taken as it is from the export,
    whose values are all distinct (null counts as one); the session if none is."""
    candidates = [c for c in SESSION_VALUE_COLUMNS if c in raw_sessions.columns]
    found = detect_unique_key(raw_sessions.select(*candidates), "sessions").first()
    return (found and found.key_column) or KEY


def clean_sessions(
    raw_sessions: DataFrame,
    order: Sequence[str] = (ROW_ORDER,),
    mediums: Sequence[str] = ORGANIC_MEDIUMS,
    within: Sequence[str] = (),
    key: str | Sequence[str] = KEY,
) -> DataFrame:
    """Raw sessions to curated sessions.

    Every row takes the OS of the first valid row (in ``order``) of its device
    category and brand, whatever its own; rows whose pair has none are
    removed, then rows with any null, then all but the first row per ``key``: one
    or more columns, by default the session, or ``"detect"`` for the column that
    :func:`detect_session_key` finds. ``organic_traff`` flags the organic mediums. ``within`` names batch
    columns: each batch is cleaned on its own, and the columns are kept.
    """
    order, within = list(order), list(within)
    keys = [detect_session_key(raw_sessions)] if key == "detect" else [key] if isinstance(key, str) else list(key)
    pair = [*within, "device_category", "device_brand"]
    lookup = broadcast_if_small(device_os_lookup(raw_sessions, order, within).select(*pair, "device_os_y"))
    kept_cols = [c for c in raw_sessions.columns if c not in SESSION_COLUMNS_DROPPED and c != "device_os"]
    repaired = raw_sessions.select(*kept_cols).join(lookup, pair, "inner")
    complete = repaired.na.drop(how="any", subset=SESSION_VALUE_COLUMNS)
    first = keep_preferred(complete, [*within, *keys], [F.col(c) for c in order], SESSION_VALUE_COLUMNS)
    return first.select(
        *[F.col(c) for c in within],
        *[
            F.to_date("visit_date").alias("visit_date") if c == "visit_date" else F.col(c)
            for c in SESSION_VALUE_COLUMNS
        ],
        organic_flag("utm_medium", mediums).alias("organic_traff"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same cleaning over tables ga_hits and ga_sessions,
# used as test oracles. They fix the representative hit with the same order
# as clean_hits: converting first, then lowest hit_number, then the columns.

_NOT_NULL_HITS = " AND ".join(f"{c} IS NOT NULL" for c in HIT_VALUE_COLUMNS)
_NOT_NULL_SESSIONS = " AND ".join(f"{c} IS NOT NULL" for c in SESSION_VALUE_COLUMNS)
_ORGANIC_LIST = ", ".join(f"'{m}'" for m in ORGANIC_MEDIUMS)
_CONVERSION_RE = "|".join(CONVERSION_ACTIONS)

CLEAN_HITS_SQL = f"""
WITH h AS (
  SELECT session_id, CAST(hit_date AS DATE) AS hit_date,
         CASE WHEN isnan(hit_time) THEN NULL ELSE hit_time END AS hit_time,
         hit_number, hit_page_path, event_category, event_action
  FROM ga_hits),
m AS (
  SELECT event_category, median(hit_time) AS med FROM h
  WHERE event_category IS NOT NULL AND hit_time IS NOT NULL GROUP BY event_category),
f AS (
  SELECT h.session_id, h.hit_date, coalesce(h.hit_time, m.med) AS hit_time, h.hit_number,
         h.hit_page_path, h.event_category, h.event_action
  FROM h LEFT JOIN m ON h.event_category = m.event_category),
c AS (
  SELECT *, CASE WHEN regexp_matches(event_action, '{_CONVERSION_RE}') THEN 1 ELSE 0 END AS target
  FROM f WHERE {_NOT_NULL_HITS}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY target DESC, hit_number, hit_date,
           hit_time, hit_page_path, event_category, event_action) AS rn
  FROM c)
SELECT session_id, hit_date, hit_time, hit_number, hit_page_path, event_category, event_action,
       target::INTEGER AS target
FROM r WHERE rn = 1
"""

DEVICE_OS_LOOKUP_SQL = f"""
SELECT device_category, device_brand, arg_min(device_os, row_no) AS device_os_y,
       count(*)::BIGINT AS n_valid_rows
FROM ga_sessions
WHERE device_category IS NOT NULL AND device_brand IS NOT NULL AND device_os IS NOT NULL
  AND device_os <> '{OS_NOT_SET}'
GROUP BY device_category, device_brand
"""

CLEAN_SESSIONS_SQL = f"""
WITH lk AS ({DEVICE_OS_LOOKUP_SQL}),
j AS (
  SELECT s.*, lk.device_os_y FROM ga_sessions s
  JOIN lk ON s.device_category = lk.device_category AND s.device_brand = lk.device_brand),
c AS (SELECT * FROM j WHERE {_NOT_NULL_SESSIONS}),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY row_no) AS rn FROM c)
SELECT session_id, client_id, CAST(visit_date AS DATE) AS visit_date, visit_time, visit_number,
       utm_source, utm_medium, utm_campaign, utm_adcontent, device_category, device_brand,
       device_screen_resolution, device_browser, geo_country, geo_city, device_os_y,
       (CASE WHEN utm_medium IN ({_ORGANIC_LIST}) THEN 1 ELSE 0 END)::INTEGER AS organic_traff
FROM r WHERE rn = 1
"""

CURATED_FROM_HISTORY_SQL = f"""
WITH ch AS ({CLEAN_HITS_SQL}), cs AS ({CLEAN_SESSIONS_SQL})
SELECT cs.* FROM cs WHERE EXISTS (SELECT 1 FROM ch WHERE ch.session_id = cs.session_id)
"""

GROUP_MEDIAN_SQL = """
SELECT event_category, count(*)::BIGINT AS n, median(t) AS median
FROM (SELECT event_category, CASE WHEN isnan(hit_time) THEN NULL ELSE hit_time END AS t FROM ga_hits)
WHERE event_category IS NOT NULL AND t IS NOT NULL
GROUP BY event_category
"""

IMPUTE_GROUP_MEDIAN_SQL = f"""
WITH h AS (
  SELECT * REPLACE (CASE WHEN isnan(hit_time) THEN NULL ELSE hit_time END AS hit_time) FROM ga_hits),
m AS ({GROUP_MEDIAN_SQL})
SELECT h.* REPLACE (coalesce(h.hit_time, m.median) AS hit_time)
FROM h LEFT JOIN m ON h.event_category = m.event_category
"""

VALID_OS_COMBINATIONS_SQL = f"""
SELECT DISTINCT device_category, device_brand, device_os FROM ga_sessions
WHERE device_category IS NOT NULL AND device_brand IS NOT NULL AND device_os IS NOT NULL
  AND device_os <> '{OS_NOT_SET}'
"""
