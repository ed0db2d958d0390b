"""Ready-to-run jobs over a data folder.

Each job takes a Spark session and a folder holding the project's tables as
Parquet (``ga_hits``, ``ga_sessions``, ``hit_drops``, ``session_drops``,
``curated_hits``, ``curated_sessions``), runs one piece of the ETL or one
report, and returns the result as a DataFrame. Jobs that write tables do so
in a fresh warehouse under the session's shared checkpoint folder and return
what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from visitflow.functions.storage import coarse_storage_types
from visitflow.operators import conversions, monitoring, profiling, reach, reports
from visitflow.operators.attribution import LOOKBACK_DAYS, attribute_conversions
from visitflow.operators.cleaning import clean_hits, clean_sessions, device_os_lookup
from visitflow.operators.keys import smallest_keys
from visitflow.operators.medians import approx_group_median
from visitflow.operators.merge import (
    carry_flag,
    key_violations,
    merged_flags,
    sessions_with_hit,
    upsert_by_flag,
)
from visitflow.operators.rejects import rejected_sessions
from visitflow.operators.sizing import materialize, materialize_counted
from visitflow.plans import campaign_reports, loads, rebuild, retention
from visitflow.schemas import (
    DEFAULT_REPORT_DATE,
    HIT_DROP_PATTERN,
    HIT_FLAG,
    KEY,
    RAW_HITS,
    RAW_SESSIONS,
    ROW_ORDER,
    SESSION_DROP_PATTERN,
    SESSION_FLAG,
)
from visitflow.session import fresh_folder
from visitflow.sources import csv_io
from visitflow.sources.drops import drop_file_audit, ingest_hit_drops, ingest_session_drops
from visitflow.sources.warehouse import Warehouse
from visitflow.streaming import drops as drop_streams

RAW_SESSIONS_WITH_ORDER = T.StructType(RAW_SESSIONS.fields + [T.StructField(ROW_ORDER, T.LongType())])


# -- inputs -----------------------------------------------------------------
def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def raw_hits(spark, data_dir):
    return read_table(spark, data_dir, "ga_hits", RAW_HITS)


def raw_sessions(spark, data_dir):
    return read_table(spark, data_dir, "ga_sessions", RAW_SESSIONS_WITH_ORDER)


def curated_hits(spark, data_dir):
    return read_table(spark, data_dir, "curated_hits")


def curated_sessions(spark, data_dir):
    return read_table(spark, data_dir, "curated_sessions")


def hit_drops(spark, data_dir):
    return read_table(spark, data_dir, "hit_drops")


def session_drops(spark, data_dir):
    return read_table(spark, data_dir, "session_drops")


def new_warehouse(spark: SparkSession, prefix: str = "warehouse") -> Warehouse:
    """A fresh warehouse whose curated tables are bucketed by session_id into
    as many buckets as the session's shuffle partitions, so each later merge
    shuffles only its batch."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return Warehouse(spark, fresh_folder(spark, prefix), buckets=buckets)


def stored_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A fresh warehouse whose starting curated tables are the stored ones."""
    wh = new_warehouse(spark)
    loads.start_from(wh, table_path(data_dir, "curated_hits"), table_path(data_dir, "curated_sessions"))
    return wh


def _both_raw(spark, data_dir):
    return {"ga_hits": raw_hits(spark, data_dir), "ga_sessions": raw_sessions(spark, data_dir)}


def _union(frames):
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


# -- drop files ---------------------------------------------------------------
def ingest_hit_drops_job(spark, data_dir):
    """Valid raw hit records of the hit drop files."""
    return ingest_hit_drops(hit_drops(spark, data_dir))


def ingest_session_drops_job(spark, data_dir):
    """Valid raw session records of the session drop files, with input order."""
    return ingest_session_drops(session_drops(spark, data_dir))


def ingest_drops_skip_empty_job(spark, data_dir):
    """Hit drop records where an empty date is skipped rather than ending the file."""
    return ingest_hit_drops(hit_drops(spark, data_dir), on_empty="skip")


def drop_file_audit_job(spark, data_dir):
    """Per drop file: name match, and records kept, lacking keys or cut off."""
    return drop_file_audit(hit_drops(spark, data_dir), RAW_HITS, HIT_DROP_PATTERN, "hits").unionByName(
        drop_file_audit(session_drops(spark, data_dir), RAW_SESSIONS, SESSION_DROP_PATTERN, "sessions")
    )


def late_drop_records_job(spark, data_dir, max_days=7):
    """Per drop file: how many records are dated long before its arrival."""
    hits, sessions, keep = hit_drops(spark, data_dir), session_drops(spark, data_dir), ("file_name", "arrived_at")
    return monitoring.late_records(hits, ingest_hit_drops(hits, keep=keep), "hit_date", "hits", max_days).unionByName(
        monitoring.late_records(sessions, ingest_session_drops(sessions, keep=keep), "visit_date", "sessions", max_days)
    )


def resent_drop_files_job(spark, data_dir):
    """Drop files that were sent again under a new name."""
    hits, sessions = hit_drops(spark, data_dir), session_drops(spark, data_dir)
    return monitoring.resent_files(ingest_hit_drops(hits, keep=("file_name",)), hits, "hits").unionByName(
        monitoring.resent_files(ingest_session_drops(sessions, keep=("file_name",)), sessions, "sessions")
    )


def crawler_sessions_job(spark, data_dir, factor=20.0):
    """Sessions with far more hits, or hits per minute, than the rest."""
    return monitoring.crawler_sessions(raw_hits(spark, data_dir), factor)


def raw_hits_warehouse(spark, data_dir, prefix="warehouse"):
    """A fresh warehouse whose raw hit table is the history export, in place."""
    wh = new_warehouse(spark, prefix)
    wh.register_raw(loads.RAW_HIT_TABLE, table_path(data_dir, "ga_hits"))
    return wh


def append_raw_hits_job(spark, data_dir):
    """The raw hit table after appending the drop records to the history rows."""
    wh = raw_hits_warehouse(spark, data_dir)
    wh.append_raw(loads.RAW_HIT_TABLE, ingest_hit_drops(hit_drops(spark, data_dir)), "drops")
    return wh.read_raw(loads.RAW_HIT_TABLE)


def raw_history_load_job(spark, data_dir):
    """The raw hit table replaced by the history export, in coarse storage types."""
    wh = new_warehouse(spark)
    wh.replace_raw(loads.RAW_HIT_TABLE, coarse_storage_types(raw_hits(spark, data_dir)))
    return wh.read_raw(loads.RAW_HIT_TABLE)


# -- flags and merges -----------------------------------------------------------
# DuckDB statements of the two flag snapshots (test oracles).
HIT_FLAG_SNAPSHOT_SQL = "SELECT session_id, target FROM curated_hits"
SESSION_FLAG_SNAPSHOT_SQL = "SELECT session_id, organic_traff FROM curated_sessions"


def hit_flag_snapshot_job(spark, data_dir):
    """Stored conversion flags, persisted before a merge."""
    return materialize(curated_hits(spark, data_dir).select(KEY, HIT_FLAG))


def session_flag_snapshot_job(spark, data_dir):
    """Stored organic flags, persisted before a merge."""
    return materialize(curated_sessions(spark, data_dir).select(KEY, SESSION_FLAG))


def _hit_batch(spark, data_dir):
    return clean_hits(ingest_hit_drops(hit_drops(spark, data_dir)))


def _session_batch(spark, data_dir):
    return clean_sessions(ingest_session_drops(session_drops(spark, data_dir)), order=loads.DROP_ORDER)


def carry_hit_flags_job(spark, data_dir):
    """Cleaned hit batch with stored conversion flags of 1 carried over."""
    batch = materialize_counted(_hit_batch(spark, data_dir))
    return carry_flag(batch.df, curated_hits(spark, data_dir), HIT_FLAG, batch_rows=batch.rows)


def carry_session_flags_job(spark, data_dir):
    """Cleaned session batch with stored organic flags of 1 carried over."""
    batch = materialize_counted(_session_batch(spark, data_dir))
    return carry_flag(batch.df, curated_sessions(spark, data_dir), SESSION_FLAG, batch_rows=batch.rows)


def merged_flags_job(spark, data_dir):
    """One conversion flag per session over stored and new hits; 1 wins."""
    return merged_flags(curated_hits(spark, data_dir), _hit_batch(spark, data_dir), HIT_FLAG)


def remove_orphan_new_sessions_job(spark, data_dir):
    """Flag-carried new sessions that have a stored or new hit."""
    return sessions_with_hit(
        carry_session_flags_job(spark, data_dir), curated_hits(spark, data_dir), _hit_batch(spark, data_dir)
    )


def upsert_curated_hits_job(spark, data_dir):
    """Curated hits after merging the flag-carried hit batch, published anew."""
    wh = stored_warehouse(spark, data_dir)
    batch = materialize(carry_hit_flags_job(spark, data_dir))
    wh.publish({loads.HITS: upsert_by_flag(wh.read(loads.HITS), batch, HIT_FLAG)}, 1)
    return wh.read(loads.HITS)


def incremental_load_job(spark, data_dir):
    """Curated sessions after merging all drop files as one batch."""
    wh = stored_warehouse(spark, data_dir)
    loads.incremental_load(wh, hit_drops(spark, data_dir), session_drops(spark, data_dir), version=1)
    return wh.read(loads.SESSIONS)


def upsert_change_counts_job(spark, data_dir):
    """Batch rows inserted, updated and unchanged per curated table."""
    wh = stored_warehouse(spark, data_dir)
    inc = loads.prepare_increment(wh, hit_drops(spark, data_dir), session_drops(spark, data_dir))
    return inc.change_counts()


# -- cleaning and loads ---------------------------------------------------------
def clean_hits_job(spark, data_dir):
    """Raw hits to curated hits."""
    return clean_hits(raw_hits(spark, data_dir))


def clean_sessions_job(spark, data_dir):
    """Raw sessions to curated sessions."""
    return clean_sessions(raw_sessions(spark, data_dir))


def clean_sessions_by_key_job(spark, data_dir, key="client_id"):
    """Raw sessions to curated sessions, one row per ``key``: one or more
    columns, or "detect" for the first column that identifies a row."""
    return clean_sessions(raw_sessions(spark, data_dir), key=key)


def rejected_sessions_job(spark, data_dir, quarantine=None):
    """Every raw session row that the initial load leaves out, with the reason.
    The whole rows are written to ``quarantine`` (by default a fresh folder)."""
    folder = quarantine or fresh_folder(spark, "quarantine")
    rejected_sessions(raw_sessions(spark, data_dir), clean_hits(raw_hits(spark, data_dir))).write.parquet(folder)
    return spark.read.parquet(folder).select(ROW_ORDER, KEY, "reason", "missing")


def device_os_lookup_job(spark, data_dir):
    """First valid OS per device category and brand."""
    return device_os_lookup(raw_sessions(spark, data_dir))


def key_violations_job(spark, data_dir):
    """Raw session keys that are null, repeated or without hits."""
    return key_violations(raw_sessions(spark, data_dir), raw_hits(spark, data_dir))


def initial_load_job(spark, data_dir):
    """Curated sessions built from the history export."""
    wh = new_warehouse(spark)
    return loads.initial_load(wh, raw_hits(spark, data_dir), raw_sessions(spark, data_dir))


def history_and_increment_load_job(spark, data_dir):
    """Curated sessions after the history build and one merge of all drops."""
    wh = new_warehouse(spark)
    loads.initial_load(wh, raw_hits(spark, data_dir), raw_sessions(spark, data_dir), version=0)
    loads.incremental_load(wh, hit_drops(spark, data_dir), session_drops(spark, data_dir), version=1)
    return wh.read(loads.SESSIONS)


def rebuild_differences_job(spark, data_dir):
    """Curated sessions that differ between the loaded tables (the history build
    and one merge of all drops) and a rebuild over all raw records."""
    wh = new_warehouse(spark)
    exported = raw_sessions(spark, data_dir)
    loads.initial_load(wh, raw_hits(spark, data_dir), exported, version=0)
    merged = loads.incremental_load(wh, hit_drops(spark, data_dir), session_drops(spark, data_dir), version=1)
    # the merge has appended the hits of the drop files to the raw table
    rebuilt = rebuild.rebuilt_sessions(wh.read_raw(loads.RAW_HIT_TABLE), exported, merged.session_rows)
    return rebuild.row_differences(wh.read(loads.SESSIONS), rebuilt)


def expire_visitors_job(spark, data_dir, seen_since=retention.SEEN_SINCE):
    """Delete visitors not seen since a date from all four tables; one row per
    deleted visitor with the numbers of deleted rows."""
    return retention.expire_visitors(
        new_warehouse(spark), raw_sessions(spark, data_dir), curated_sessions(spark, data_dir),
        raw_hits(spark, data_dir), curated_hits(spark, data_dir), seen_since,
    )


def backfill_from_drops_job(spark, data_dir):
    """Curated sessions rebuilt from the drop archive, day by day from empty."""
    wh = new_warehouse(spark)
    return loads.backfill_from_drops(wh, hit_drops(spark, data_dir), session_drops(spark, data_dir),
                                     publish_each_day=True)


def export_curated_csv_job(spark, data_dir, folder=None):
    """Both curated tables exported as headered CSV into ``folder`` (by default
    a fresh one); the hits export read back."""
    out = folder or fresh_folder(spark, "export")
    hits_dir, sessions_dir = f"{out}/curated_hits", f"{out}/curated_sessions"
    csv_io.export_csv(curated_hits(spark, data_dir), hits_dir)
    csv_io.export_csv(curated_sessions(spark, data_dir), sessions_dir)
    return csv_io.read_csv_text(spark, hits_dir)


# -- profiles -----------------------------------------------------------------
def column_cardinality_job(spark, data_dir):
    return _union(profiling.column_cardinality(df, n) for n, df in _both_raw(spark, data_dir).items())


def approx_column_cardinality_job(spark, data_dir):
    return _union(profiling.approx_column_cardinality(df, n) for n, df in _both_raw(spark, data_dir).items())


def null_counts_job(spark, data_dir):
    return _union(
        profiling.null_counts(df, n).drop("n_rows") for n, df in _both_raw(spark, data_dir).items()
    )


def null_percent_job(spark, data_dir):
    return _union(
        profiling.null_percent(profiling.null_counts(df, n)) for n, df in _both_raw(spark, data_dir).items()
    )


def table_summary_job(spark, data_dir):
    return _union(profiling.table_summary(df, n) for n, df in _both_raw(spark, data_dir).items())


def detect_unique_key_job(spark, data_dir):
    return _union(profiling.detect_unique_key(df, n) for n, df in _both_raw(spark, data_dir).items())


def category_value_counts_job(spark, data_dir):
    return profiling.value_counts(raw_sessions(spark, data_dir))


def approx_category_median_job(spark, data_dir):
    return approx_group_median(raw_hits(spark, data_dir), "event_category", "hit_time")


def smallest_keys_job(spark, data_dir):
    """The smallest sets of columns that identify a row of the raw exports."""
    found = [
        (name, ",".join(key), len(key))
        for name, df in (("ga_hits", raw_hits(spark, data_dir)), ("ga_sessions", raw_sessions(spark, data_dir).drop(ROW_ORDER)))
        for key in smallest_keys(df)
    ]
    return spark.createDataFrame(found, "table_name string, key_columns string, n_columns int")


# -- building blocks -------------------------------------------------------------
def group_median_job(spark, data_dir):
    """Exact median hit time per event category over the raw hits."""
    from visitflow.operators.medians import exact_group_median

    return exact_group_median(raw_hits(spark, data_dir), "event_category", "hit_time")


def impute_group_median_job(spark, data_dir):
    """Raw hits with missing hit times filled from their category's median."""
    from visitflow.operators.cleaning import impute_group_median

    return impute_group_median(raw_hits(spark, data_dir), "event_category", "hit_time")


def valid_os_combinations_job(spark, data_dir):
    """Distinct device category, brand and known OS triples of the raw sessions."""
    from visitflow.operators.cleaning import valid_os_combinations

    return valid_os_combinations(raw_sessions(spark, data_dir))


def campaign_day_counts_job(spark, data_dir):
    """Per date and campaign: sessions, conversions, organic and both."""
    return reports.campaign_day_counts(analysis_frame_job(spark, data_dir))


def date_totals_job(spark, data_dir):
    """Per date: sessions, conversions and organic sessions."""
    return reports.date_totals(analysis_frame_job(spark, data_dir))


def top_campaigns_per_date_job(spark, data_dir):
    """The six campaigns with most sessions per date, ranked from 0."""
    return reports.top_campaigns_per_date(analysis_frame_job(spark, data_dir))


# -- reports -----------------------------------------------------------------
def analysis_frame_job(spark, data_dir):
    return reports.analysis_frame(curated_hits(spark, data_dir), curated_sessions(spark, data_dir))


def campaign_report_job(spark, data_dir):
    return reports.campaign_report(analysis_frame_job(spark, data_dir))


def campaign_report_for_date_job(spark, data_dir, report_date: str = DEFAULT_REPORT_DATE):
    return reports.campaign_report_for_date(analysis_frame_job(spark, data_dir), report_date)


def daily_trend_job(spark, data_dir):
    return reports.daily_trend(analysis_frame_job(spark, data_dir))


def leader_trend_job(spark, data_dir):
    return reports.leader_trend(analysis_frame_job(spark, data_dir))


def correlation_matrix_job(spark, data_dir):
    return reports.correlation_matrix(analysis_frame_job(spark, data_dir))


def busiest_dates_job(spark, data_dir):
    return reports.busiest_dates(analysis_frame_job(spark, data_dir))


def campaign_totals_job(spark, data_dir):
    return reports.campaign_totals(analysis_frame_job(spark, data_dir))


def campaign_report_from_raw_job(spark, data_dir):
    """The daily campaign report straight from the raw history export."""
    hits, sessions = clean_hits(raw_hits(spark, data_dir)), clean_sessions(raw_sessions(spark, data_dir))
    return reports.campaign_report(reports.analysis_frame(hits, sessions))


def attribute_conversions_job(spark, data_dir, lookback_days=LOOKBACK_DAYS):
    """Every conversion with the visitor's latest paid visit before it."""
    return attribute_conversions(analysis_frame_job(spark, data_dir), curated_sessions(spark, data_dir), lookback_days)


def landing_page_report_job(spark, data_dir):
    """Per landing page: sessions, conversions and bounces of the raw hits."""
    return conversions.landing_page_report(raw_hits(spark, data_dir))


def actions_before_conversion_job(spark, data_dir):
    """Per on-site action: sessions that took it, and those that converted later."""
    return conversions.actions_before_conversion(raw_hits(spark, data_dir))


def segment_conversion_job(spark, data_dir):
    """Per value of each visit attribute: sessions and conversion rate."""
    return conversions.segment_conversion(analysis_frame_job(spark, data_dir))


def visitor_reach_job(spark, data_dir):
    """Distinct visitors of the day, week and month that end with each date,
    from summaries that are stored once per day."""
    return reach.visitor_reach(materialize(reach.daily_visitors(curated_sessions(spark, data_dir))))


def conversion_propensity_job(spark, data_dir):
    """Per curated session: modelled probability of converting."""
    from visitflow.operators.propensity import conversion_propensity

    return conversion_propensity(analysis_frame_job(spark, data_dir))


def directory_load_job(spark, data_dir):
    """Load every table of a folder into a fresh warehouse, keyed tables
    through the key check; one row per loaded table."""
    from visitflow.sources.directory import directory_load

    return directory_load(spark, data_dir, new_warehouse(spark))


# -- streams -----------------------------------------------------------------
def stream_raw_append_job(spark, data_dir):
    """The raw hit table after streaming every hit drop file's records into it
    exactly once."""
    wh = raw_hits_warehouse(spark, data_dir, "stream-raw")
    files = drop_streams.read_drop_stream(spark, table_path(data_dir, "hit_drops"))
    drop_streams.stream_into_raw_table(files, wh, loads.RAW_HIT_TABLE, f"{wh.root}/_checkpoints/raw_hits").awaitTermination()
    return wh.read_raw(loads.RAW_HIT_TABLE)


def stream_incremental_upsert_job(spark, data_dir):
    """Curated sessions after streaming all drop files in, day by day."""
    wh = stored_warehouse(spark, data_dir)
    hits = drop_streams.read_drop_stream(spark, table_path(data_dir, "hit_drops"))
    sessions = drop_streams.read_drop_stream(spark, table_path(data_dir, "session_drops"))
    q = drop_streams.stream_curated_merge(hits, sessions, wh, f"{wh.root}/_checkpoints/curated")
    q.awaitTermination()
    return wh.read(loads.SESSIONS)


def curated_session_history_job(spark, data_dir):
    """Every version of each curated session while the drop files are merged day
    by day, with the days it was valid."""
    wh = stored_warehouse(spark, data_dir)
    loads.merge_drop_days(wh, hit_drops(spark, data_dir), session_drops(spark, data_dir), version=1, base_version=0)
    versions = wh.read_versions(loads.SESSIONS)
    values = [c for c in versions.columns if c not in (KEY, "version", "valid_from", "valid_until")]
    return versions.select(KEY, "version", *values, "valid_from", "valid_until")


def refresh_campaign_report_job(spark, data_dir):
    """The campaign report after streaming all drop files in, kept current from
    the sessions that each day changed."""
    wh = stored_warehouse(spark, data_dir)
    hits = drop_streams.read_drop_stream(spark, table_path(data_dir, "hit_drops"))
    sessions = drop_streams.read_drop_stream(spark, table_path(data_dir, "session_drops"))
    drop_streams.stream_curated_merge(
        hits, sessions, wh, f"{wh.root}/_checkpoints/curated", then=campaign_reports.refresh(wh)
    ).awaitTermination()
    return campaign_reports.current_report(wh)
