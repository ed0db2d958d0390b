"""Jobs whose results are checked by laws, brute force or round trips."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitflow import jobs
from visitflow.operators import cleaning
from visitflow.schemas import HIT_DROP_PATTERN, RAW_HITS, RAW_SESSIONS

from table_checks import assert_same_rows, data_dir, duck, norm_rows

SF = "sf0.01"


@pytest.fixture(scope="module")
def d():
    return data_dir(SF)


def test_approx_median_within_rank_bound(spark, d):
    got = {r.event_category: r for r in jobs.approx_category_median_job(spark, d).collect()}
    pdf = jobs.raw_hits(spark, d).select("event_category", "hit_time").toPandas()
    pdf = pdf[pdf.event_category.notna() & pdf.hit_time.notna()]
    assert set(got) == set(pdf.event_category)
    for cat, grp in pdf.groupby("event_category"):
        vals = np.sort(grp.hit_time.to_numpy())
        n = len(vals)
        est = got[cat].median_estimate
        ranks = [i + 1 for i, v in enumerate(vals) if v == est]
        target = math.ceil(n / 2)
        assert got[cat].n == n
        assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_approx_cardinality_within_error(spark, d):
    got = {(r.table_name, r.column_name): r.n_distinct_estimate
           for r in jobs.approx_column_cardinality_job(spark, d).collect()}
    exact = {(r.table_name, r.column_name): r.n_distinct for r in jobs.column_cardinality_job(spark, d).collect()}
    nulls = {(r.table_name, r.column_name): r.n_null for r in jobs.null_counts_job(spark, d).collect()}
    assert set(got) == set(exact)
    for k, est in got.items():
        true = exact[k] - (1 if nulls[k] else 0)
        assert abs(est - true) <= max(0.05 * true, 2 if true < 40 else 0), (k, est, true)


def test_correlation_matches_numpy(spark, d):
    got = {(r.col_x, r.col_y): r.corr for r in jobs.correlation_matrix_job(spark, d).collect()}
    assert len(got) == 36
    pdf = jobs.analysis_frame_job(spark, d).toPandas()
    pdf["client_id"] = pdf.client_id.apply(lambda v: _to_float(v))
    names = ["hit_time", "hit_number", "target", "client_id", "organic_traff", "visit_number"]
    for x in names:
        for y in names:
            mask = pdf[x].notna() & pdf[y].notna()
            xs, ys = pdf[x][mask].astype(float).to_numpy(), pdf[y][mask].astype(float).to_numpy()
            want = None
            if len(xs) >= 2 and xs.std() > 0 and ys.std() > 0:
                want = float(np.corrcoef(xs, ys)[0, 1])
            g = got[(x, y)]
            if want is None:
                assert g is None
            else:
                assert abs(g - want) < 1e-9
            assert got[(x, y)] == got[(y, x)]


def _to_float(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def test_table_summary_and_unique_key(spark, d):
    con = duck(d)
    rows = {(r.table_name, r.column_name): r for r in jobs.table_summary_job(spark, d).collect()}
    assert len(rows) == len(RAW_HITS.fields) + len(RAW_SESSIONS.fields) + 1
    for t in ("ga_hits", "ga_sessions"):
        n = con.execute(f"SELECT count(*) FROM {t}").fetchall()[0][0]
        for (tt, c), r in rows.items():
            if tt != t:
                continue
            missing = f"{c} IS NULL OR isnan({c})" if r.data_type == "double" else f"{c} IS NULL"
            nn = con.execute(f"SELECT count(*) FILTER (WHERE NOT ({missing})) FROM {t}").fetchall()[0][0]
            assert (r.n_rows, r.n_non_null) == (n, nn)
    assert rows[("ga_sessions", "row_no")].position == 19
    keys = {r.table_name: r.key_column for r in jobs.detect_unique_key_job(spark, d).collect()}
    card = {(r.table_name, r.column_name): r.n_distinct for r in jobs.column_cardinality_job(spark, d).collect()}
    for t, schema in (("ga_hits", RAW_HITS), ("ga_sessions", RAW_SESSIONS)):
        n = con.execute(f"SELECT count(*) FROM {t}").fetchall()[0][0]
        first = next((f.name for f in schema.fields if card[(t, f.name)] == n), None)
        assert keys[t] == first


def test_export_csv_round_trip(spark, d):
    back = jobs.export_curated_csv_job(spark, d)
    assert all(t == "string" for _, t in back.dtypes)
    hits = jobs.curated_hits(spark, d).collect()
    want = {}
    for r in hits:
        want[r.session_id] = tuple(
            None if v is None or v == "" else (v.isoformat() if hasattr(v, "isoformat") else str(v))
            for v in r
        )
    got = {r.session_id: tuple(r) for r in back.collect()}
    assert len(got) == len(want)
    for k, row in want.items():
        g = got[k]
        assert float(g[2]) == float(row[2]) if row[2] is not None else g[2] is None
        assert g[:2] == row[:2] and g[3:] == row[3:]


def test_raw_history_load_round_trip(spark, d):
    raw = jobs.raw_history_load_job(spark, d)
    types = dict(raw.dtypes)
    assert types["hit_number"] == "bigint" and types["hit_time"] == "string"
    src = jobs.raw_hits(spark, d)
    back = raw.select(*[F.col(c).cast(t).alias(c) for c, t in src.dtypes])
    want = src.withColumn("hit_time", F.when(F.isnan("hit_time"), None).otherwise(F.col("hit_time")))
    assert norm_rows(back.collect()) == norm_rows(want.collect())


def test_append_keeps_history_and_every_record(spark, d):
    appended = jobs.append_raw_hits_job(spark, d)
    history = jobs.raw_hits(spark, d)
    drops = jobs.ingest_hit_drops_job(spark, d)
    assert norm_rows(appended.collect()) == norm_rows(history.unionByName(drops).collect())
    assert appended.dtypes == history.dtypes


def test_stream_raw_append_equals_batch_append(spark, d):
    streamed = jobs.stream_raw_append_job(spark, d)
    assert norm_rows(streamed.collect()) == norm_rows(jobs.append_raw_hits_job(spark, d).collect())


def test_change_counts_balance(spark, d):
    counts = {r.table_name: r for r in jobs.upsert_change_counts_job(spark, d).collect()}
    assert set(counts) == {"hits", "sessions"}
    for r in counts.values():
        assert r.inserted + r.updated + r.unchanged == r.batch_rows
    assert counts["hits"].batch_rows == jobs.carry_hit_flags_job(spark, d).count()
    assert counts["sessions"].batch_rows == jobs.remove_orphan_new_sessions_job(spark, d).count()


def test_carried_batch_matches_duckdb(spark, d):
    # Clean the ingested batch in DuckDB with the same statement as the history.
    con = duck(d)
    rows = jobs.ingest_hit_drops_job(spark, d).toPandas()
    con.register("batch_rows", rows)
    con.execute("CREATE OR REPLACE VIEW ga_hits AS SELECT * FROM batch_rows")
    sql = f"""
    WITH b AS ({cleaning.CLEAN_HITS_SQL})
    SELECT b.* REPLACE (CASE WHEN s.target = 1 THEN 1 ELSE b.target END AS target)
    FROM b LEFT JOIN curated_hits s ON s.session_id = b.session_id
    """
    assert_same_rows(jobs.carry_hit_flags_job(spark, d), con, sql)
    merged = f"""
    WITH b AS ({cleaning.CLEAN_HITS_SQL}),
    f AS (SELECT session_id, target FROM curated_hits UNION ALL SELECT session_id, target FROM b)
    SELECT session_id, max(target)::INTEGER AS target FROM f GROUP BY session_id
    """
    assert_same_rows(jobs.merged_flags_job(spark, d), con, merged)


def test_propensity_learns_planted_signal(spark):
    # Sessions made up for the test: one campaign converts far more often.
    import random

    from visitflow.operators.propensity import features, fit, score

    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        camp = rnd.choice(["hot", "cold", "warm", None])
        rate = {"hot": 0.6, "warm": 0.2, "cold": 0.03, None: 0.1}[camp]
        rows.append((f"s{i}", 1 if rnd.random() < rate else 0, camp, rnd.choice(["cpc", "organic", ""]),
                     rnd.choice([1, 2, None]), rnd.choice([0, 1, None])))
    af = spark.createDataFrame(
        rows, "session_id string, target int, utm_campaign string, utm_medium string, visit_number int, organic_traff int"
    )
    for c in ("utm_source", "device_category", "device_brand", "device_os_y", "device_browser", "geo_country"):
        af = af.withColumn(c, F.lit("x"))
    data = features(af)
    train, test = data.randomSplit([0.7, 0.3], seed=5)
    scored = score(fit(train), test).join(test.select("session_id", "label", "utm_campaign"), "session_id").toPandas()
    assert scored.propensity.between(0, 1).all()
    base = train.agg(F.avg("label")).first()[0]
    ll_model = -np.mean(scored.label * np.log(scored.propensity) + (1 - scored.label) * np.log(1 - scored.propensity))
    ll_base = -np.mean(scored.label * np.log(base) + (1 - scored.label) * np.log(1 - base))
    assert ll_model < ll_base - 0.05
    by = scored.groupby("utm_campaign").propensity.mean()
    assert by["hot"] > by["warm"] > by["cold"]


def test_propensity_scores_every_session(spark, d):
    out = jobs.conversion_propensity_job(spark, d)
    assert out.count() == jobs.analysis_frame_job(spark, d).count()
    assert out.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0


def test_csv_typed_read_back(spark, d, tmp_path):
    from visitflow.schemas import CURATED_HITS
    from visitflow.sources.csv_io import export_csv, read_csv

    hits = jobs.curated_hits(spark, d)
    export_csv(hits, str(tmp_path / "h"))
    back = read_csv(spark, str(tmp_path / "h"), schema=CURATED_HITS)
    blank_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in hits.dtypes]
    assert norm_rows(back.collect()) == norm_rows(hits.select(*blank_to_null).collect())
