"""Each query against a DuckDB statement of the same result."""

import pytest

from visitflow import jobs
from visitflow.operators import attribution, cleaning, conversions, merge, profiling, rejects, reports
from visitflow.plans import retention

from table_checks import assert_same_rows, data_dir, duck

CASES = {
    "clean_hits": (jobs.clean_hits_job, cleaning.CLEAN_HITS_SQL),
    "clean_sessions": (jobs.clean_sessions_job, cleaning.CLEAN_SESSIONS_SQL),
    "device_os_lookup": (jobs.device_os_lookup_job, cleaning.DEVICE_OS_LOOKUP_SQL),
    "initial_load": (jobs.initial_load_job, cleaning.CURATED_FROM_HISTORY_SQL),
    "key_violations": (jobs.key_violations_job, merge.KEY_VIOLATIONS_SQL),
    "null_counts": (jobs.null_counts_job, profiling.NULL_COUNTS_SQL),
    "null_percent": (jobs.null_percent_job, profiling.NULL_PERCENT_SQL),
    "column_cardinality": (jobs.column_cardinality_job, profiling.COLUMN_CARDINALITY_SQL),
    "category_value_counts": (jobs.category_value_counts_job, profiling.CATEGORY_VALUE_COUNTS_SQL),
    "analysis_frame": (jobs.analysis_frame_job, reports.ANALYSIS_FRAME_SQL),
    "campaign_report": (jobs.campaign_report_job, reports.CAMPAIGN_REPORT_SQL),
    "campaign_report_for_date": (jobs.campaign_report_for_date_job, reports.CAMPAIGN_REPORT_FOR_DATE_SQL),
    "daily_trend": (jobs.daily_trend_job, reports.DAILY_TREND_SQL),
    "leader_trend": (jobs.leader_trend_job, reports.LEADER_TREND_SQL),
    "busiest_dates": (jobs.busiest_dates_job, reports.BUSIEST_DATES_SQL),
    "campaign_totals": (jobs.campaign_totals_job, reports.CAMPAIGN_TOTALS_SQL),
    "group_median": (jobs.group_median_job, cleaning.GROUP_MEDIAN_SQL),
    "impute_group_median": (jobs.impute_group_median_job, cleaning.IMPUTE_GROUP_MEDIAN_SQL),
    "valid_os_combinations": (jobs.valid_os_combinations_job, cleaning.VALID_OS_COMBINATIONS_SQL),
    "campaign_day_counts": (jobs.campaign_day_counts_job, reports.CAMPAIGN_DAY_COUNTS_SQL),
    "date_totals": (jobs.date_totals_job, reports.DATE_TOTALS_SQL),
    "top_campaigns_per_date": (jobs.top_campaigns_per_date_job, reports.TOP_CAMPAIGNS_PER_DATE_SQL),
    "hit_flag_snapshot": (jobs.hit_flag_snapshot_job, jobs.HIT_FLAG_SNAPSHOT_SQL),
    "attribute_conversions": (jobs.attribute_conversions_job, attribution.ATTRIBUTE_CONVERSIONS_SQL),
    "rejected_sessions": (jobs.rejected_sessions_job, rejects.REJECTED_SESSIONS_SQL),
    "landing_page_report": (jobs.landing_page_report_job, conversions.LANDING_PAGE_REPORT_SQL),
    "actions_before_conversion": (jobs.actions_before_conversion_job, conversions.ACTIONS_BEFORE_CONVERSION_SQL),
    "segment_conversion": (jobs.segment_conversion_job, conversions.SEGMENT_CONVERSION_SQL),
    "expire_visitors": (jobs.expire_visitors_job, retention.EXPIRED_VISITORS_SQL),
    "session_flag_snapshot": (jobs.session_flag_snapshot_job, jobs.SESSION_FLAG_SNAPSHOT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)
