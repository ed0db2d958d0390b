"""Tables stored as folders, malformed drop documents, correlations over
partitions, file counts of bucketed writes, and the monitoring reports. All rows
are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from table_checks import data_dir, norm_rows

from visitflow import jobs
from visitflow.operators import monitoring, profiling
from visitflow.operators.reports import correlation_matrix
from visitflow.schemas import RAW_HITS
from visitflow.sources.drops import flatten_drops
from visitflow.sources.warehouse import Warehouse

RECORD = {f.name: None for f in RAW_HITS.fields} | {"session_id": "s1", "hit_date": "2024-06-01"}


def drop_rows(spark, *contents):
    at = dt.datetime(2024, 6, 10)
    return spark.createDataFrame([(f"ga_hits_new_{i}.json", at, c) for i, c in enumerate(contents)], "file_name string, arrived_at timestamp_ntz, content string")


@pytest.fixture(scope="module")
def as_folders(spark, tmp_path_factory):
    """The smallest tables, each rewritten as a folder of part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("ga_hits", "ga_sessions", "hit_drops", "session_drops", "curated_hits", "curated_sessions"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [jobs.stream_raw_append_job, jobs.stream_incremental_upsert_job])
def test_streams_read_tables_stored_as_folders(spark, as_folders, job):
    assert norm_rows(job(spark, as_folders).collect()) == norm_rows(job(spark, data_dir("sf0.001")).collect())


def test_directory_load_takes_every_table(spark, as_folders):
    rows = {r.table_name: r.n_rows for r in jobs.directory_load_job(spark, as_folders).collect()}
    files = {r.table_name: r.n_rows for r in jobs.directory_load_job(spark, data_dir("sf0.001")).collect()}
    assert len(rows) == 6 and rows.items() <= files.items()
    assert len(files) == len([x for x in os.listdir(data_dir("sf0.001")) if x[0] not in "._"])


@pytest.mark.parametrize("after", [" trailing", "]", '{"2024-06-02": []}', "}"])
def test_text_after_a_drop_document_fails(spark, after):
    good = json.dumps({"2024-06-01": [RECORD]})
    assert flatten_drops(drop_rows(spark, good + " \n"), RAW_HITS).count() == 1
    with pytest.raises(Exception, match="(?i)malformed|drop file"):
        flatten_drops(drop_rows(spark, good + after), RAW_HITS).collect()


def test_drop_numbers_are_decimal_text(spark):
    record = RECORD | {"hit_time": "12d", "hit_number": "7"}
    row = flatten_drops(drop_rows(spark, json.dumps({"2024-06-01": [record]})), RAW_HITS).first()
    assert (row.hit_time, row.hit_number) == (None, 7)


def test_correlation_of_constants_and_odd_ids(spark):
    rows = [(i, float(i), 0.1, str(i) if i % 7 else ("NaN" if i % 2 else "12d")) for i in range(400)]
    af = spark.createDataFrame(rows, "hit_number int, hit_time double, target double, client_id string").repartition(16)
    got = {(r.col_x, r.col_y): r["corr"] for r in correlation_matrix(af, ["hit_number", "hit_time", "target", "client_id"]).collect()}
    assert got["target", "target"] is None and got["target", "hit_time"] is None and got["client_id", "target"] is None
    assert got["client_id", "hit_number"] == pytest.approx(1.0)


def test_bucketed_write_has_one_file_per_bucket(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), buckets=4)
    path = wh.publish({"t": spark.range(1000).select(F.col("id").cast("string").alias("session_id")).repartition(20)}, 1)["t"]
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 4


def test_empty_table_is_profiled(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert {tuple(r) for r in profiling.column_cardinality(empty, "t").collect()} == {("t", "a", 0), ("t", "b", 0)}
    assert profiling.detect_unique_key(empty, "t").count() == 1


def test_export_goes_where_the_caller_says(spark, tmp_path):
    out = str(tmp_path / "mine")
    jobs.export_curated_csv_job(spark, data_dir("sf0.001"), out)
    assert sorted(os.listdir(out)) == ["curated_hits", "curated_sessions"]


def test_late_records(spark):
    dates = ["2024-06-01", "2024-06-03", "2024-06-12", "2024-02-30", None]
    files = drop_rows(spark, json.dumps({"2024-06-01": [RECORD | {"hit_date": d} for d in dates]}), "{}")
    records = jobs.ingest_hit_drops(files, keep=("file_name", "arrived_at"))
    got = {r.file_name[-6]: tuple(r)[3:] for r in monitoring.late_records(files, records, "hit_date", "hits").collect()}
    assert got == {"0": (5, 1, 2, 9), "1": (0, 0, 0, None)}


def test_resent_files(spark):
    a, b = (json.dumps({"2024-06-01": [RECORD | {"session_id": s}]}) for s in "ab")
    files = drop_rows(spark, a, b, a, "{}", "{}")
    got = monitoring.resent_files(jobs.ingest_hit_drops(files, keep=("file_name",)), files, "hits").collect()
    assert [(r.file_name, r.original_file, r.repeated_records) for r in got] == [("ga_hits_new_2.json", "ga_hits_new_0.json", 1)]


def test_crawler_sessions(spark):
    rows = [(f"s{i}", 60_000.0 * 10) for i in range(9) for _ in range(2)] + [("robot", 60_000.0 * 1000)] * 50 + [("burst", None)] * 3 + [("fast", 1.0)] * 30
    got = {r.session_id: (r.hits, r.high_count, r.high_rate) for r in monitoring.crawler_sessions(spark.createDataFrame(rows, "session_id string, hit_time double")).collect()}
    assert got == {"robot": (50, True, False), "fast": (30, False, True)}
