"""Physical plans: no Python UDFs, no Cartesian products, filters and column
pruning reach the scans, and no window is partitioned over fact rows."""

import pytest

from visitflow import jobs

from table_checks import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

PLANNED = [
    "clean_hits", "clean_sessions", "campaign_report", "campaign_report_for_date", "daily_trend",
    "leader_trend", "correlation_matrix", "busiest_dates", "campaign_totals", "key_violations",
    "column_cardinality", "null_counts", "table_summary", "ingest_hit_drops", "drop_file_audit",
    "device_os_lookup", "approx_category_median", "merged_flags", "carry_hit_flags",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian(spark, name):
    df = getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001"))
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_report_date_filter_reaches_scan(spark):
    df = jobs.campaign_report_for_date_job(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [EqualTo(hit_date,2024-04-15)" in text


def test_cleaning_reads_only_needed_columns(spark):
    text = plan_text(jobs.clean_hits_job(spark, data_dir("sf0.001")))
    assert "hit_referer" not in text and "event_label" not in text


def test_dedup_combines_before_shuffle(spark):
    # The per-session choice aggregates partially on each task before the
    # exchange, so a session with many hits moves as one row per task.
    text = plan_text(jobs.clean_hits_job(spark, data_dir("sf0.001")))
    assert "partial_min" in text


def test_merge_leaves_bucketed_stored_table_in_place(spark, tmp_path):
    from visitflow.operators.merge import upsert_with_actions
    from visitflow.plans.loads import HITS
    from visitflow.sources.warehouse import Warehouse

    d = data_dir("sf0.001")
    wh = Warehouse(spark, str(tmp_path / "wh"), buckets=8)
    wh.publish({HITS: jobs.curated_hits(spark, d)}, 0)
    stored = wh.read(HITS)
    batch = jobs.curated_hits(spark, d).limit(50)
    merged = upsert_with_actions(stored, batch, "target")
    text = plan_text(merged)
    assert "Bucketed: true" in text
    assert text.count("Exchange hashpartitioning(session_id") == 1
