"""Visitor reach, credited visits, column keys and choice of the session key."""

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from visitflow import jobs
from visitflow.operators import keys, reach
from visitflow.operators.attribution import attribute_conversions
from visitflow.operators.cleaning import clean_sessions, detect_session_key
from visitflow.operators.reports import correlation_matrix
from visitflow.schemas import CURATED_SESSIONS
from visitflow.sources.drops import flatten_drops

from table_checks import data_dir, norm_rows


def test_reach_is_close_to_exact_counts(spark):
    sessions = jobs.curated_sessions(spark, data_dir("sf0.01"))
    got = {r.visit_date: tuple(r)[1:] for r in jobs.visitor_reach_job(spark, data_dir("sf0.01")).collect()}
    visits = {(r.visit_date, r.client_id) for r in sessions.select("visit_date", "client_id").collect()}
    visits = {(d, c) for d, c in visits if d and c and c != "(not set)"}
    assert set(got) == {d for d, _ in visits}
    for day, counts in got.items():
        for n, found in zip((1, 7, 30), counts):
            exact = len({c for d, c in visits if dt.timedelta(0) <= day - d < dt.timedelta(n)})
            assert abs(found - exact) <= max(0.05 * exact, 2), (day, n)
    first = min(got)
    chosen = reach.visitors_between(reach.daily_visitors(sessions), first, first + dt.timedelta(11))
    assert chosen == pytest.approx(len({c for d, c in visits if (d - first).days <= 11}), rel=0.05)


def test_credit_goes_to_the_latest_paid_visit(spark):
    # made-up visits: session, client, date, time, organic flag, whether it converts
    day = lambda n: dt.date(2024, 5, 1) + dt.timedelta(n)
    rows = [
        ("a1", "a", day(0), "10", 0, 0), ("a2", "a", day(3), "09", 1, 1), ("a3", "a", day(3), "10", 0, 0), ("a4", "a", day(3), None, 1, 1),
        ("a5", "a", day(40), "10", 1, 1), ("b1", "b", day(1), "10", None, 1), ("n1", "(not set)", day(0), "10", 0, 0), ("n2", "(not set)", day(1), "10", 1, 1),
        ("n3", None, day(2), "10", 0, 1), ("d1", "a", None, "10", 0, 1), ("a6", "a", day(33), "10", 1, 1),
    ] + [(f"r{i:04}", "r", day(i // 100), "10", int(i > 0), int(i == 2999)) for i in range(3000)]
    blank = {f.name: None for f in CURATED_SESSIONS.fields}
    table = [blank | dict(session_id=s, client_id=c, visit_date=d, visit_time=t, organic_traff=o, utm_campaign=f"of {s}") for s, c, d, t, o, _ in rows]
    sessions = spark.createDataFrame([tuple(r.values()) for r in table], CURATED_SESSIONS)
    af = sessions.join(spark.createDataFrame([(r[0], r[5]) for r in rows], "session_id string, target int"), "session_id")
    got = {r.session_id: (r.credited_session, r.credited_campaign, r.days_before) for r in attribute_conversions(af, sessions).collect()}
    none = (None, None, None)
    assert got == {
        "a2": ("a1", "of a1", 3), "a4": ("a1", "of a1", 3), "a5": none, "a6": ("a3", "of a3", 30), "b1": none, "n2": none,
        "n3": ("n3", "of n3", 0), "d1": ("d1", "of d1", 0), "r2999": ("r0000", "of r0000", 29),
    }


def test_smallest_keys_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(keys, "FIRST_ROWS", 50)
    rows = [(i % 7, i % 11, i % 13, float("nan") if i % 5 == 0 else i % 5 / 2, None if i % 3 else "x") for i in range(700)]
    rows += rows[:40]
    plain = {tuple(None if v != v else v for v in r) for r in rows}
    for size in range(1, 6):
        want = [list(c) for c in combinations(range(5), size) if len({tuple(r[i] for i in c) for r in plain}) == len(plain)]
        if want:
            break
    got = keys.smallest_keys(spark.createDataFrame(rows, "c0 int, c1 int, c2 int, c3 double, c4 string"))
    assert sorted(got) == [[f"c{i}" for i in c] for c in want]
    assert keys.smallest_keys(spark.createDataFrame([], "a int, b int")) == [["a"], ["b"]]


def test_only_rows_that_share_values_are_compared(spark, monkeypatch):
    monkeypatch.setattr(keys, "FIRST_ROWS", 10)
    sizes = []
    compare = keys._agreements
    monkeypatch.setattr(keys, "_agreements", lambda rows, guesses: (sizes.append(rows.count()), compare(rows, guesses))[1])
    # x repeats in one pair of rows, which differ in where the null stands; one row is there twice
    rows = [(i, "a", "b") for i in range(3000)] + [(7000, None, "b"), (7000, "b", None), (5, "a", "b")]
    assert keys.smallest_keys(spark.createDataFrame(rows, "x int, y string, z string")) == [["x", "y"], ["x", "z"]]
    assert max(sizes) <= 10


def test_sessions_by_another_key(spark):
    d = data_dir("sf0.001")
    raw = jobs.raw_sessions(spark, d)
    rows = lambda df: norm_rows(tuple(r) for r in df.collect())
    assert rows(clean_sessions(raw, key="session_id")) == rows(clean_sessions(raw))
    by_client = clean_sessions(raw, key=["client_id"])
    assert by_client.columns == clean_sessions(raw).columns
    assert by_client.count() == by_client.select("client_id").distinct().count() == clean_sessions(raw).select("client_id").distinct().count()
    assert detect_session_key(raw) == "session_id"
    numbered = raw.withColumn("visit_time", F.col("row_no").cast("string"))
    assert detect_session_key(numbered) == "visit_time"


def test_drop_file_with_a_second_document_fails(spark):
    # made-up content that closes the document and goes on
    files = spark.createDataFrame([("f.json", '{"2024-06-01":[]},"x":{"2024-06-02":[]}')], "file_name string, content string")
    with pytest.raises(Exception, match="date-keyed"):
        flatten_drops(files, CURATED_SESSIONS).collect()


def test_an_infinite_value_does_not_correlate(spark):
    af = spark.createDataFrame([("1", 2.0), ("2", 1.0), ("3", 5.0), ("1e999", 3.0)], "client_id string, hit_time double")
    got = {(r.col_x, r.col_y): r["corr"] for r in correlation_matrix(af, ["client_id", "hit_time"]).collect()}
    assert got["client_id", "hit_time"] == pytest.approx(0.7206, abs=1e-3)
