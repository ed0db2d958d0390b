"""Table schemas and the constants that define the domain rules."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw hit export: one row per hit, no key.
RAW_HITS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("hit_date", T.StringType()),
    T.StructField("hit_time", T.DoubleType()),
    T.StructField("hit_number", T.IntegerType()),
    T.StructField("hit_type", T.StringType()),
    T.StructField("hit_referer", T.StringType()),
    T.StructField("hit_page_path", T.StringType()),
    T.StructField("event_category", T.StringType()),
    T.StructField("event_action", T.StringType()),
    T.StructField("event_label", T.StringType()),
    T.StructField("event_value", T.StringType()),
])

# Raw session export: one row per visit, no key.
RAW_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("visit_date", T.StringType()),
    T.StructField("visit_time", T.StringType()),
    T.StructField("visit_number", T.IntegerType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("utm_adcontent", T.StringType()),
    T.StructField("utm_keyword", T.StringType()),
    T.StructField("device_category", T.StringType()),
    T.StructField("device_os", T.StringType()),
    T.StructField("device_brand", T.StringType()),
    T.StructField("device_model", T.StringType()),
    T.StructField("device_screen_resolution", T.StringType()),
    T.StructField("device_browser", T.StringType()),
    T.StructField("geo_country", T.StringType()),
    T.StructField("geo_city", T.StringType()),
])

# Export position of a raw session row; defines input order.
ROW_ORDER = "row_no"

# Curated hits: one row per session, primary key session_id.
CURATED_HITS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("hit_date", T.DateType()),
    T.StructField("hit_time", T.DoubleType()),
    T.StructField("hit_number", T.IntegerType()),
    T.StructField("hit_page_path", T.StringType()),
    T.StructField("event_category", T.StringType()),
    T.StructField("event_action", T.StringType()),
    T.StructField("target", T.IntegerType()),
])

# Curated sessions: one row per session, primary key session_id, every
# session_id also present in curated hits.
CURATED_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("visit_date", T.DateType()),
    T.StructField("visit_time", T.StringType()),
    T.StructField("visit_number", T.IntegerType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("utm_adcontent", T.StringType()),
    T.StructField("device_category", T.StringType()),
    T.StructField("device_brand", T.StringType()),
    T.StructField("device_screen_resolution", T.StringType()),
    T.StructField("device_browser", T.StringType()),
    T.StructField("geo_country", T.StringType()),
    T.StructField("geo_city", T.StringType()),
    T.StructField("device_os_y", T.StringType()),
    T.StructField("organic_traff", T.IntegerType()),
])

# Drop files as delivered: one row per file.
DROP_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

KEY = "session_id"
HIT_FLAG = "target"
SESSION_FLAG = "organic_traff"

# Event actions that count as a conversion (matched as case-sensitive substrings).
CONVERSION_ACTIONS = (
    "sub_car_claim_click",
    "sub_car_claim_submit_click",
    "sub_open_dialog_click",
    "sub_custom_question_submit_click",
    "sub_call_number_click",
    "sub_callback_submit_click",
    "sub_submit_success",
    "sub_car_request_submit_click",
)

# utm_medium values that mark organic traffic (exact match).
ORGANIC_MEDIUMS = ("organic", "referral", "(none)")

# device_os placeholder that never counts as a known operating system.
OS_NOT_SET = "(not set)"

# Raw session columns that cleaning drops.
SESSION_COLUMNS_DROPPED = ("utm_keyword", "device_model")

# File name patterns of the daily drop files.
HIT_DROP_PATTERN = "ga_hits_new*.json"
SESSION_DROP_PATTERN = "ga_sessions_new*.json"

# Daily-leader volume threshold of the leader trend.
LEADER_THRESHOLD = 210

# Campaigns reported per date.
TOP_CAMPAIGNS = 6

# Default date of the single-date campaign report.
DEFAULT_REPORT_DATE = "2024-04-15"


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

