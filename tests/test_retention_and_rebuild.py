"""Deleting visitors, comparing loaded with rebuilt tables, and laws of the
conversion reports."""

import datetime as dt

from pyspark.sql import functions as F

from visitflow import jobs
from visitflow.operators.conversions import actions_before_conversion, landing_page_report
from visitflow.plans import loads, rebuild, retention

from table_checks import data_dir, norm_rows


def test_deleted_visitors_leave_no_trace(spark):
    d = data_dir("odd")
    tables = [jobs.raw_sessions(spark, d), jobs.curated_sessions(spark, d), jobs.raw_hits(spark, d), jobs.curated_hits(spark, d)]
    wh = jobs.new_warehouse(spark)
    report = retention.expire_visitors(wh, *tables).collect()
    left = [wh.read_raw(loads.RAW_SESSION_TABLE), wh.read(loads.SESSIONS), wh.read_raw(loads.RAW_HIT_TABLE), wh.read(loads.HITS)]
    assert report and [t.columns for t in left] == [t.columns for t in tables]
    before, after = [t.count() for t in tables], [t.count() for t in left]
    assert before[0] + before[1] - after[0] - after[1] == sum(r.session_rows for r in report)
    gone = {r.client_id for r in report}
    for t in left[:2]:
        assert not gone & {r.client_id for r in t.select("client_id").distinct().collect()}
    remaining = left[0].select("session_id").unionByName(left[1].select("session_id")).distinct()
    for old, new in zip(tables[2:], left[2:]):
        assert old.join(remaining, "session_id", "left_semi").count() == new.join(remaining, "session_id", "left_semi").count()
    assert retention.expire_visitors(wh, *left, version=2).count() == 0


def test_which_sessions_go_with_a_visitor(spark):
    # made-up visits: a left long ago, b is still there, c has no real date
    raw = spark.createDataFrame([
        ("a", "s1", "2024-01-05"), ("a", "s2", None), ("b", "s2", "2024-05-01"), ("(not set)", "s3", "2024-01-01"), (None, "s4", "2024-01-01"),
        ("a", None, "2024-02-30"), ("c", "s5", "2024-1-1"), ("d", "s6", "2024-03-31"), ("e", "s6", "2024-01-01"), ("a", "s1", "2024-01-05"),
    ], "client_id string, session_id string, visit_date string")
    curated = spark.createDataFrame([("b", "s7", dt.date(2024, 1, 1)), ("e", "s8", dt.date(2024, 4, 1))], "client_id string, session_id string, visit_date date")
    hits = spark.createDataFrame([(s,) for s in ["s1", "s1", "s2", "s3", "s6", None]], "session_id string")
    expired = retention.expired_visitors(retention.SEEN_SINCE, raw, curated)
    assert {tuple(r) for r in expired.report(hits, hits).collect()} == {("a", dt.date(2024, 1, 5), 4, 4), ("d", dt.date(2024, 3, 31), 1, 0)}
    assert sorted(str(r.session_id) for r in expired.without_sessions(hits).collect()) == ["None", "s2", "s3", "s6"]
    assert expired.without_visitors(raw).count() == 5


def test_differences_name_the_changed_columns(spark):
    schema = "session_id string, a int, b string"
    loaded = spark.createDataFrame([("same", 1, None), ("extra", 1, "x"), ("both", 1, "x"), ("null", None, "x")], schema)
    rebuilt = spark.createDataFrame([("same", 1, None), ("missing", 1, "x"), ("both", 2, "X"), ("null", 0, "x")], schema)
    got = {tuple(r) for r in rebuild.row_differences(loaded, rebuilt).collect()}
    assert got == {("extra", "extra", ""), ("missing", "missing", ""), ("both", "changed", "a,b"), ("null", "changed", "a")}


def test_rebuild_without_drop_files_changes_nothing(spark):
    d = data_dir("sf0.001")
    loaded = jobs.initial_load_job(spark, d)
    none = jobs.ingest_session_drops_job(spark, d).limit(0)
    rebuilt = rebuild.rebuilt_sessions(jobs.raw_hits(spark, d), jobs.raw_sessions(spark, d), none)
    assert rebuild.row_differences(loaded, rebuilt).count() == 0


def test_rebuild_differences_against_plain_rows(spark):
    d = data_dir("sf0.001")
    hits = jobs.raw_hits(spark, d).unionByName(jobs.ingest_hit_drops_job(spark, d))
    order = ["row_no", *loads.DROP_ORDER]
    dropped = sorted(jobs.ingest_session_drops_job(spark, d).collect(), key=lambda r: tuple(r[c] for c in loads.DROP_ORDER))
    export = jobs.raw_sessions(spark, d)
    last = export.agg(F.max("row_no")).first()[0]
    values = [c for c in export.columns if c not in order]
    numbered = spark.createDataFrame([tuple(r[c] for c in values) + (last + 1 + i,) for i, r in enumerate(dropped)], export.schema)
    whole = jobs.clean_sessions(export.unionByName(numbered)).join(jobs.clean_hits(hits), "session_id", "left_semi")
    new = {r.session_id: r.asDict() for r in whole.collect()}
    old = {r.session_id: r.asDict() for r in jobs.history_and_increment_load_job(spark, d).collect()}
    want = []
    for key in old.keys() | new.keys():
        if key not in old or key not in new:
            want.append((key, "missing" if key in new else "extra", ""))
        elif old[key] != new[key]:
            want.append((key, "changed", ",".join(c for c in whole.columns if old[key][c] != new[key][c])))
    assert norm_rows(tuple(r) for r in jobs.rebuild_differences_job(spark, d).collect()) == norm_rows(want)


def test_pages_and_actions_of_made_up_sessions(spark):
    rows = [
        ("a", 2, "/x?p=1", "view"), ("a", 1, None, "open"), ("a", 3, "/y", "sub_submit_success"), ("a", 4, "/y", "late"), ("a", 2, "/x?p=1", "view"),
        ("b", 5, "/x", "view"), ("b", 5, "/x", "view"), ("b", None, "/z", "sub_submit_success"), ("c", None, "/x", "view"), (None, 1, "/x", "view"),
        ("e", 1, "?q", None), ("e", 2, "/y", "late"),
    ]
    hits = spark.createDataFrame(rows, "session_id string, hit_number int, hit_page_path string, event_action string")
    assert {tuple(r) for r in landing_page_report(hits).collect()} == {("/x", 2, 2, 1, 1.0), ("", 1, 0, 0, 0.0)}
    assert {tuple(r) for r in actions_before_conversion(hits).collect()} == {("view", 2, 1, 0.5), ("open", 1, 1, 1.0), ("late", 1, 0, 0.0)}
