"""Loads: the one-plan fold of many days against applying days one by one,
the monotone merge laws, and restarts of the streaming merge."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from visitflow import jobs
from visitflow.operators import reports
from visitflow.operators.merge import as_of
from visitflow.plans import campaign_reports, loads
from visitflow.sources.warehouse import Warehouse
from visitflow.streaming import drops as drop_streams

from table_checks import data_dir, norm_rows


def rows_of(df):
    return norm_rows(tuple(r) for r in df.collect())


def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def sequential(spark, wh, hit_files, session_files):
    """Brute force: one incremental_load per arrival day, in day order,
    published at the day's version."""
    for day in loads.arrival_days(hit_files, session_files):
        on_day = F.to_date("arrived_at") == F.lit(day)
        loads.incremental_load(wh, hit_files.where(on_day), session_files.where(on_day),
                               version=loads.day_version(day))
    return wh.read(loads.HITS), wh.read(loads.SESSIONS)


@pytest.fixture(scope="module")
def small(spark):
    d = data_dir("sf0.001")
    return d, jobs.hit_drops(spark, d), jobs.session_drops(spark, d)


def test_fold_equals_day_by_day_from_empty(spark, small):
    d, hits, sessions = small
    seq = warehouse(spark)
    loads.start_empty(seq, 0)
    want_h, want_s = sequential(spark, seq, hits, sessions)
    fold = warehouse(spark)
    got_s = loads.backfill_from_drops(fold, hits, sessions, publish_each_day=True)
    assert rows_of(fold.read(loads.HITS)) == rows_of(want_h)
    assert rows_of(got_s) == rows_of(want_s)
    # the tables after every day, not only the last
    days = loads.arrival_days(hits, sessions)
    assert len(days) > 1
    for day in days:
        v = loads.day_version(day)
        for t in (loads.HITS, loads.SESSIONS):
            assert rows_of(fold.read(t, v)) == rows_of(seq.read(t, v)), (t, day)
    # every session has a hit
    assert got_s.join(fold.read(loads.HITS), "session_id", "left_anti").count() == 0


def test_fold_equals_day_by_day_from_stored(spark, small):
    d, hits, sessions = small
    seq = warehouse(spark)
    loads.start_from(seq, jobs.table_path(d, "curated_hits"), jobs.table_path(d, "curated_sessions"))
    want_h, want_s = sequential(spark, seq, hits, sessions)
    fold = warehouse(spark)
    loads.start_from(fold, jobs.table_path(d, "curated_hits"), jobs.table_path(d, "curated_sessions"))
    loads.merge_drop_days(fold, hits, sessions, version=1, base_version=0)
    assert rows_of(fold.read(loads.HITS)) == rows_of(want_h)
    assert rows_of(fold.read(loads.SESSIONS)) == rows_of(want_s)


def test_replay_changes_nothing_and_flags_never_fall(spark, small):
    d, hits, sessions = small
    wh = warehouse(spark)
    loads.start_from(wh, jobs.table_path(d, "curated_hits"), jobs.table_path(d, "curated_sessions"))
    loads.incremental_load(wh, hits, sessions, version=1)
    once_h, once_s = rows_of(wh.read(loads.HITS)), rows_of(wh.read(loads.SESSIONS))
    loads.incremental_load(wh, hits, sessions, version=2)
    assert rows_of(wh.read(loads.HITS)) == once_h
    assert rows_of(wh.read(loads.SESSIONS)) == once_s
    before = jobs.curated_hits(spark, d).select("session_id", F.col("target").alias("t0"))
    after = wh.read(loads.HITS).join(before, "session_id")
    assert after.where((F.col("t0") == 1) & (F.col("target") != 1)).count() == 0


def _split_by_day(spark, files, folder, prefix):
    days = [r.d for r in files.select(F.to_date("arrived_at").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        files.where(F.to_date("arrived_at") == F.lit(day)).coalesce(1).write.parquet(
            os.path.join(folder, f"{prefix}-{day}")
        )
    return days


def test_stream_restart_matches_one_batch_fold(spark, small):
    d, hits, sessions = small
    # One Parquet folder per arrival day, so that a stop can fall between days.
    src = tempfile.mkdtemp(prefix="drops-")
    stage = tempfile.mkdtemp(prefix="staged-")
    all_days = sorted(set(_split_by_day(spark, hits, stage, "hits"))
                      | set(_split_by_day(spark, sessions, stage, "sessions")))
    os.makedirs(os.path.join(src, "hits"))
    os.makedirs(os.path.join(src, "sessions"))
    wh = warehouse(spark)
    loads.start_from(wh, jobs.table_path(d, "curated_hits"), jobs.table_path(d, "curated_sessions"))
    checkpoint = os.path.join(wh.root, "_checkpoints", "curated")

    def run():
        h = spark.readStream.schema(hits.schema).parquet(os.path.join(src, "hits"))
        s = spark.readStream.schema(sessions.schema).parquet(os.path.join(src, "sessions"))
        drop_streams.stream_curated_merge(h, s, wh, checkpoint).awaitTermination()

    def land(kind, day):
        folder = os.path.join(stage, f"{kind}-{day}")
        if not os.path.isdir(folder):
            return
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(src, kind, f"{day}-{f}"))

    half = len(all_days) // 2
    for day in all_days[:half]:
        land("hits", day)
        land("sessions", day)
    run()
    run()  # a restart with nothing new changes nothing
    for day in all_days[half:]:
        land("hits", day)
        land("sessions", day)
    run()
    fold = warehouse(spark)
    loads.start_from(fold, jobs.table_path(d, "curated_hits"), jobs.table_path(d, "curated_sessions"))
    loads.merge_drop_days(fold, hits, sessions, version=1, base_version=0)
    assert rows_of(wh.read(loads.SESSIONS)) == rows_of(fold.read(loads.SESSIONS))
    assert rows_of(wh.read(loads.HITS)) == rows_of(fold.read(loads.HITS))
    # a table version after every arrival day
    assert set(wh.versions(loads.HITS)) == {0} | {loads.day_version(x) for x in all_days}
    # every file's records reached the raw hit table exactly once
    raw = wh.read_raw(loads.RAW_HIT_TABLE)
    assert raw.count() == jobs.ingest_hit_drops_job(spark, d).count()


def test_stream_refolds_when_a_file_arrives_after_its_day(spark, small):
    d, hits, sessions = small
    src = tempfile.mkdtemp(prefix="drops-")
    os.makedirs(os.path.join(src, "hits"))
    os.makedirs(os.path.join(src, "sessions"))
    hit_rows = hits.orderBy("arrived_at").collect()
    late = hit_rows[0]  # the earliest day's hit file lands last

    def land(kind, rows, tag):
        df = spark.createDataFrame(rows, hits.schema)
        df.coalesce(1).write.parquet(os.path.join(src, kind + "_staging", tag))
        folder = os.path.join(src, kind + "_staging", tag)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(src, kind, f"{tag}-{f}"))

    land("hits", hit_rows[1:], "early")
    land("sessions", sessions.collect(), "all")
    wh = warehouse(spark)
    loads.start_from(wh, jobs.table_path(d, "curated_hits"), jobs.table_path(d, "curated_sessions"))
    checkpoint = os.path.join(wh.root, "_checkpoints", "curated")

    def run():
        h = spark.readStream.schema(hits.schema).parquet(os.path.join(src, "hits"))
        s = spark.readStream.schema(sessions.schema).parquet(os.path.join(src, "sessions"))
        drop_streams.stream_curated_merge(h, s, wh, checkpoint).awaitTermination()

    run()
    land("hits", [late], "late")
    run()
    fold = warehouse(spark)
    loads.start_from(fold, jobs.table_path(d, "curated_hits"), jobs.table_path(d, "curated_sessions"))
    loads.merge_drop_days(fold, hits, sessions, version=1, base_version=0)
    assert rows_of(wh.read(loads.HITS)) == rows_of(fold.read(loads.HITS))
    assert rows_of(wh.read(loads.SESSIONS)) == rows_of(fold.read(loads.SESSIONS))
    assert wh.read_raw(loads.RAW_HIT_TABLE).count() == jobs.ingest_hit_drops_job(spark, d).count()


def test_session_history_gives_every_day(spark, small):
    d, hits, sessions = small
    seq = warehouse(spark)
    loads.start_from(seq, jobs.table_path(d, "curated_hits"), jobs.table_path(d, "curated_sessions"))
    sequential(spark, seq, hits, sessions)
    history = jobs.curated_session_history_job(spark, d)
    assert history.count() == history.select("session_id", "version").distinct().count()
    assert history.where("version = 2").count() > 0
    for day in loads.arrival_days(hits, sessions)[::5]:
        want = seq.read(loads.SESSIONS, loads.day_version(day))
        assert rows_of(as_of(history, day).select(*want.columns)) == rows_of(want)


def test_refreshed_report_equals_a_new_one_after_every_batch(spark, small):
    d, hits, sessions = small
    wh = warehouse(spark)
    loads.start_from(wh, jobs.table_path(d, "curated_hits"), jobs.table_path(d, "curated_sessions"))
    days = loads.arrival_days(hits, sessions)
    half = len(days) // 2
    refresh = campaign_reports.refresh(wh)
    # two merges of several days; the second reopens the last day of the first
    for some, base in ((days[:half], None), (days[half - 1 :], days[half - 2])):
        since, until = F.to_date("arrived_at") >= F.lit(some[0]), F.to_date("arrived_at") <= F.lit(some[-1])
        loads.merge_drop_days(wh, hits.where(since & until), sessions.where(since & until), loads.day_version(some[-1]),
                              base_version=loads.day_version(base) if base else 0, publish_each_day=True)
        refresh(base, some)
        for day in (some[0], some[-1]):
            frame = reports.analysis_frame(*[wh.read(t, loads.day_version(day)) for t in (loads.HITS, loads.SESSIONS)])
            got = wh.read(campaign_reports.REPORTS).where(F.col("as_of") == F.lit(day)).drop("as_of")
            assert rows_of(got) == rows_of(reports.campaign_report(frame)), day
