"""Drop-file reading against a plain-Python reading of the same documents."""

import json

import pytest

from visitflow import jobs
from visitflow.functions.names import glob_to_java_regex
from visitflow.schemas import HIT_DROP_PATTERN, RAW_HITS, RAW_SESSIONS, SESSION_DROP_PATTERN

from table_checks import data_dir, norm_rows

import fnmatch
import re


def python_reading(files, pattern, keys, on_empty="stop"):
    out = []
    for f in files:
        if not fnmatch.fnmatchcase(f.file_name, pattern):
            continue
        doc = json.loads(f.content)
        for dates in doc.values():
            if len(dates) == 0:
                if on_empty == "stop":
                    break
                continue
            for rec in dates:
                assert isinstance(rec, dict)
                if all(k in rec for k in keys):
                    out.append(rec)
    return out


def _num(v, kind):
    if v is None:
        return None
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    if kind == "int":
        return int(x) if x == int(x) else None
    return x


def typed(rec, schema):
    row = []
    for f in schema.fields:
        v = rec.get(f.name)
        t = f.dataType.simpleString()
        row.append(_num(v, t) if t in ("int", "double") else v)
    return tuple(row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("on_empty", ["stop", "skip"])
def test_hit_drops_match_python(spark, folder, on_empty):
    d = data_dir(folder)
    files = jobs.hit_drops(spark, d).collect()
    want = norm_rows(typed(r, RAW_HITS) for r in python_reading(files, HIT_DROP_PATTERN,
                                                                  [f.name for f in RAW_HITS.fields], on_empty))
    from visitflow.sources.drops import ingest_hit_drops

    got = norm_rows(tuple(r) for r in ingest_hit_drops(jobs.hit_drops(spark, d), on_empty).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_drops_match_python(spark, folder):
    d = data_dir(folder)
    files = jobs.session_drops(spark, d).collect()
    names = [f.name for f in RAW_SESSIONS.fields]
    want = norm_rows(typed(r, RAW_SESSIONS) for r in python_reading(files, SESSION_DROP_PATTERN, names))
    got = norm_rows(tuple(r[n] for n in names) for r in jobs.ingest_session_drops_job(spark, d).collect())
    assert got == want


def test_audit_balances(spark):
    audit = jobs.drop_file_audit_job(spark, data_dir("sf0.01")).collect()
    assert all(r.kept + r.missing_keys + r.after_stop == r.records for r in audit)
    kept = sum(r.kept for r in audit if r.source == "hits" and r.matched)
    assert kept == jobs.ingest_hit_drops_job(spark, data_dir("sf0.01")).count()


def test_glob_regex():
    rx = re.compile(glob_to_java_regex("ga_hits_new*.json").replace("(?s)", ""), re.S)
    assert rx.match("ga_hits_new.json") and rx.match("ga_hits_new_2024.json")
    assert not rx.match("ga_hits_new_2024.json.tmp") and not rx.match("ga_hits_new_2024.JSON")
    assert not rx.match("xga_hits_new.json")


def test_drop_folder_reads_like_the_drop_table(spark, tmp_path):
    from visitflow.sources.drops import ingest_hit_drops, read_drop_folder

    files = jobs.hit_drops(spark, data_dir("sf0.001")).collect()
    for f in files:
        (tmp_path / f.file_name).write_text(f.content, encoding="utf-8")
    (tmp_path / "ga_hits_new_extra.json.tmp").write_text(files[0].content, encoding="utf-8")
    folder = read_drop_folder(spark, str(tmp_path), HIT_DROP_PATTERN)
    assert sorted(r.file_name for r in folder.select("file_name").collect()) == sorted(
        f.file_name for f in files if fnmatch.fnmatchcase(f.file_name, HIT_DROP_PATTERN)
    )
    got = norm_rows(tuple(r) for r in ingest_hit_drops(folder).collect())
    want = norm_rows(tuple(r) for r in ingest_hit_drops(jobs.hit_drops(spark, data_dir("sf0.001"))).collect())
    assert got == want


def test_streamed_json_folder_appends_each_file_once(spark, tmp_path):
    from visitflow.sources.drops import ingest_hit_drops, read_drop_folder
    from visitflow.streaming.drops import stream_raw_append

    files = jobs.hit_drops(spark, data_dir("sf0.001")).orderBy("arrived_at").collect()
    landing = tmp_path / "landing"
    landing.mkdir()
    sink, checkpoint = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    half = len(files) // 2
    for f in files[:half]:
        (landing / f.file_name).write_text(f.content, encoding="utf-8")
    stream_raw_append(read_drop_folder(spark, str(landing), HIT_DROP_PATTERN, stream=True), sink,
                      checkpoint).awaitTermination()
    for f in files[half:]:
        (landing / f.file_name).write_text(f.content, encoding="utf-8")
    for _ in range(2):  # a restart with nothing new appends nothing
        stream_raw_append(read_drop_folder(spark, str(landing), HIT_DROP_PATTERN, stream=True), sink,
                          checkpoint).awaitTermination()
    got = norm_rows(tuple(r) for r in spark.read.parquet(sink).collect())
    want = norm_rows(tuple(r) for r in ingest_hit_drops(jobs.hit_drops(spark, data_dir("sf0.001"))).collect())
    assert got == want
