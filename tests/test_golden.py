"""Hand-derived cases for the cleaning, drop-reading, merge and report rules.

Every row here is made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from visitflow.operators.cleaning import clean_hits, clean_sessions
from visitflow.operators.merge import carry_flag, upsert_with_actions
from visitflow.operators.reports import campaign_report, leader_trend
from visitflow.schemas import CURATED_HITS, RAW_HITS, RAW_SESSIONS, ROW_ORDER
from visitflow.sources.drops import flatten_drops
from pyspark.sql import types as T


def hits_frame(spark, rows):
    full = []
    for sid, num, time, cat, action, path in rows:
        full.append((sid, "2024-03-01", time, num, "event", None, path, cat, action, None, None))
    return spark.createDataFrame(full, RAW_HITS)


def test_hit_cleaning(spark):
    df = hits_frame(spark, [
        ("s1", 1, 10.0, "card", "view_card", "/a"),
        ("s1", 2, None, "card", "sub_submit_success", "/a"),
        ("s2", 1, 20.0, "card", "view_card", "/b"),
        ("s2", 2, 60.0, "card", "view_card", None),
        ("s3", 1, None, "quiz", "sub_car_claim_click", "/c"),
        ("s4", 1, 30.0, "card", "x_sub_call_number_click_y", "/d"),
        ("s5", 1, 5.0, None, "view_card", "/e"),
        ("s6", 1, 7.0, "form", "SUB_SUBMIT_SUCCESS", "/f"),
        ("s6", 2, 9.0, "form", "view_card", "/f"),
        ("s7", 1, float("nan"), "card", "view_card", "/g"),
    ])
    got = {r.session_id: r for r in clean_hits(df).collect()}
    assert set(got) == {"s1", "s2", "s4", "s6", "s7"}
    # card times 10, 20, 60, 30 -> median 25 (NaN counts as missing)
    assert (got["s1"].hit_time, got["s1"].target, got["s1"].hit_number) == (25.0, 1, 2)
    assert (got["s2"].target, got["s2"].hit_number) == (0, 1)
    assert got["s4"].target == 1
    assert (got["s6"].target, got["s6"].hit_number) == (0, 1)
    assert got["s7"].hit_time == 25.0
    assert got["s1"].hit_date == dt.date(2024, 3, 1)


def test_session_cleaning(spark):
    cols = [f.name for f in RAW_SESSIONS.fields] + [ROW_ORDER]

    def row(order, sid, cat, brand, os, medium, campaign):
        base = dict.fromkeys(cols, "x")
        base.update(session_id=sid, device_category=cat, device_brand=brand, device_os=os,
                    utm_medium=medium, utm_campaign=campaign, visit_date="2024-03-01",
                    visit_number=1, utm_keyword=None, device_model=None)
        base[ROW_ORDER] = order
        return tuple(base[c] for c in cols)

    schema = T.StructType(RAW_SESSIONS.fields + [T.StructField(ROW_ORDER, T.LongType())])
    df = spark.createDataFrame([
        row(1, "s1", "mobile", "Apple", "(not set)", "organic", "c1"),
        row(2, "s2", "mobile", "Apple", "iOS", "cpc", None),
        row(3, "s4", "mobile", "Apple", "Android", "(none)", "c1"),
        row(4, "s6", "desktop", "", "Windows", "Organic", "c2"),
        row(5, "s7", "tablet", "Acme", None, "referral", "c2"),
        row(6, "s8", "mobile", None, "Android", "cpc", "c2"),
        row(7, "s9", "mobile", "Apple", None, "referral", "c1"),
        row(8, "s1", "mobile", "Apple", "iOS", "cpc", "c9"),
    ], schema)
    got = {r.session_id: r for r in clean_sessions(df).collect()}
    assert set(got) == {"s1", "s4", "s6", "s9"}
    assert (got["s1"].device_os_y, got["s1"].organic_traff, got["s1"].utm_campaign) == ("iOS", 1, "c1")
    assert (got["s4"].device_os_y, got["s4"].organic_traff) == ("iOS", 1)
    assert (got["s6"].device_os_y, got["s6"].organic_traff) == ("Windows", 0)


def _doc_rows(spark, docs):
    return spark.createDataFrame(
        [(name, dt.datetime(2024, 6, 2), json.dumps(d) if not isinstance(d, str) else d) for name, d in docs],
        "file_name string, arrived_at timestamp_ntz, content string",
    )


AB = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])
G3 = ('{"2022-01-03": [{"a": "x", "b": null}, {"a": "y"}, {"a": "z", "b": 1, "c": 2}],'
      ' "2022-01-01": [], "2022-01-02": [{"a": "w", "b": "2"}]}')


def test_envelope_stop_and_skip(spark):
    files = _doc_rows(spark, [("f.json", G3)])
    stop = sorted(r.a for r in flatten_drops(files, AB, "stop").collect())
    skip = {r.a: r for r in flatten_drops(files, AB, "skip").collect()}
    assert stop == ["x", "z"]
    assert sorted(skip) == ["w", "x", "z"]
    assert skip["w"].b == 2 and skip["x"].b is None
    assert (skip["w"].date_pos, skip["w"].record_pos, skip["z"].record_pos) == (2, 0, 2)


@pytest.mark.parametrize("doc", [
    '{"2022-01-03": [{"a": "x", "b": 1}, 7]}',
    '{"2022-01-03": [{"a": "x", "b": 1}, null]}',
    '{"2022-01-03": [{"a": "x", "b": 1}',
])
def test_envelope_rejects_bad_input(spark, doc):
    # Deliberately malformed documents, made up for the test.
    files = _doc_rows(spark, [("f.json", doc)])
    with pytest.raises(Exception):
        flatten_drops(files, AB, "stop").collect()


def test_upsert_truth_table(spark):
    stored_rows = [("k_s0_b0", 0), ("k_s0_b1", 0), ("k_s1_b0", 1), ("k_s1_b1", 1), ("k_null_b1", None),
                   ("k_s0_absent", 0)]
    batch_rows = [("k_new_b0", 0), ("k_new_b1", 1), ("k_s0_b0", 0), ("k_s0_b1", 1), ("k_s1_b0", 0),
                  ("k_s1_b1", 1), ("k_null_b1", 1)]

    def frame(rows, tag):
        return spark.createDataFrame(
            [(k, dt.date(2024, 3, 1), 1.0, 1, tag, "c", "a", f) for k, f in rows], CURATED_HITS
        )

    stored, batch = frame(stored_rows, "stored"), frame(batch_rows, "batch")
    carried = {r.session_id: r.target for r in carry_flag(batch, stored, "target").collect()}
    assert carried == {"k_new_b0": 0, "k_new_b1": 1, "k_s0_b0": 0, "k_s0_b1": 1, "k_s1_b0": 1,
                       "k_s1_b1": 1, "k_null_b1": 1}
    for partitions in (1, 5):
        merged = upsert_with_actions(stored, batch.repartition(partitions), "target").collect()
        got = {r.session_id: (r.hit_page_path, r._action) for r in merged}
        assert got == {
            "k_new_b0": ("batch", "inserted"), "k_new_b1": ("batch", "inserted"),
            "k_s0_b0": ("stored", "unchanged"), "k_s0_b1": ("batch", "updated"),
            "k_s1_b0": ("stored", "unchanged"), "k_s1_b1": ("stored", "unchanged"),
            "k_null_b1": ("stored", "unchanged"), "k_s0_absent": ("stored", "kept"),
        }


def test_campaign_report_one_day(spark):
    spec = {"c1": (50, 23, 10, 4), "c2": (45, 5, 0, 0), "c3": (30, 0, 30, 0), "c4": (20, 3, 5, 1),
            "c5": (15, 1, 0, 0), "c6": (10, 2, 2, 2), "c7": (6, 6, 0, 0)}
    rows = []
    for camp, (n, conv, org, both) in spec.items():
        for i in range(n):
            t = 1 if i < conv else 0
            o = 1 if (i < both or (conv <= i < conv + org - both)) else 0
            rows.append((f"{camp}-{i}", dt.date(2024, 4, 15), t, camp, o))
    af = spark.createDataFrame(rows, "session_id string, hit_date date, target int, utm_campaign string, organic_traff int")
    got = {r.add_compain: r for r in campaign_report(af).collect()}
    assert set(got) == {"c1", "c2", "c3", "c4", "c5", "c6"}
    assert (got["c1"].coff_target, got["c1"].add_on_target) == (0.57, 2.17)
    assert (got["c2"].coff_target, got["c2"].add_on_target) == (0.12, 9.0)
    assert (got["c3"].coff_target, got["c3"].add_on_target) == (0.0, 0.0)
    assert (got["c4"].coff_target, got["c4"].add_on_target) == (0.08, 6.67)
    assert (got["c1"].organic_traff_add, got["c1"].organic_traff_on_target_one) == (10, 4)
    lead = leader_trend(af).collect()
    assert [(r.add_compain, r.top_total, r.above_threshold) for r in lead] == [("c1", 34, False)]
