"""The versioned warehouse: tables published together, raw tables appended to in batches.

Every row here is made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from visitflow import jobs
from visitflow.plans import loads
from visitflow.sources.directory import directory_load
from visitflow.sources.warehouse import Warehouse

from table_checks import data_dir


def test_failed_validation_publishes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), buckets=4)
    d = data_dir("sf0.001")
    hits, sessions = jobs.curated_hits(spark, d), jobs.curated_sessions(spark, d)
    wh.publish({loads.HITS: hits, loads.SESSIONS: sessions}, 0, validate=loads.check_curated_keys)
    doubled = hits.unionByName(hits)
    with pytest.raises(loads.KeyViolation):
        wh.publish({loads.HITS: doubled, loads.SESSIONS: sessions}, 1, validate=loads.check_curated_keys)
    assert set(wh.versions(loads.HITS)) == {0} and set(wh.versions(loads.SESSIONS)) == {0}
    assert wh.read(loads.HITS).count() == hits.count()
    # a fresh object sees the same catalog
    again = Warehouse(spark, wh.root)
    assert set(again.versions(loads.SESSIONS)) == {0}


def test_orphan_session_is_rejected(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    d = data_dir("sf0.001")
    hits = jobs.curated_hits(spark, d)
    one = hits.select("session_id").limit(1)
    with pytest.raises(loads.KeyViolation):
        wh.publish(
            {loads.HITS: hits.join(one, "session_id", "left_anti"), loads.SESSIONS: jobs.curated_sessions(spark, d)},
            0, validate=loads.check_curated_keys,
        )
    assert wh.versions(loads.HITS) == {}


def test_raw_segments_append_once_and_replace_starts_over(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    a = spark.createDataFrame([(1, "x"), (2, None)], "k bigint, v string")
    b = spark.createDataFrame([(3, "y")], "k bigint, v string")
    wh.replace_raw("raw", a)
    assert wh.append_raw("raw", b, "s1") is not None
    assert wh.append_raw("raw", b, "s1") is None
    assert sorted(r.k for r in wh.read_raw("raw").collect()) == [1, 2, 3]
    wh.replace_raw("raw", b)
    assert [r.k for r in wh.read_raw("raw").collect()] == [3]


def test_directory_load_registers_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    d = data_dir("sf0.001")
    out = {r.table_name: r for r in directory_load(spark, d, wh).collect()}
    assert set(out) == {f"table_{x.split('.')[0]}" for x in os.listdir(d)}
    assert out["table_ga_hits"].n_rows == jobs.raw_hits(spark, d).count()
    assert out["table_curated_sessions"].keyed and not out["table_ga_sessions"].keyed
    assert wh.read(loads.SESSIONS).count() == jobs.curated_sessions(spark, d).count()
