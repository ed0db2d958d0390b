"""Skewed inputs: one group or one session holding a large share of rows."""

import random

import numpy as np
import pytest

from visitflow.operators.cleaning import clean_hits
from visitflow.operators.medians import exact_group_median
from visitflow.schemas import RAW_HITS


def _python_median(values):
    v = sorted(values)
    n = len(v)
    return (v[(n - 1) // 2] + v[n // 2]) / 2


@pytest.mark.parametrize("one_pass", [0, 10**9])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_with_dominant_group(spark, seed, one_pass):
    rnd = random.Random(seed)
    rows = []
    for _ in range(6000):
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", "d", None])
        r = rnd.random()
        v = None if r < 0.1 else float("nan") if r < 0.12 else float(rnd.randint(0, 400))
        rows.append((g, v))
    rows += [("even", 1.0), ("even", 4.0), ("single", 7.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_group_median(df, "g", "v", max_one_pass=one_pass).collect()}
    want = {}
    for g, v in rows:
        if g is not None and v is not None and not np.isnan(v):
            want.setdefault(g, []).append(v)
    assert set(got) == set(want)
    for g, vals in want.items():
        assert got[g] == (len(vals), _python_median(vals))


def test_crawler_session_dedup(spark):
    # A made-up crawler session holding a third of all hits.
    rows = []
    for i in range(3000):
        sid = "crawler" if i % 3 == 0 else f"s{i % 400}"
        action = "sub_submit_success" if i == 2997 else "view"
        rows.append((sid, "2024-03-01", float(i), i, "event", None, f"/p{i}", "cat", action, None, None))
    got = {r.session_id: r for r in clean_hits(spark.createDataFrame(rows, RAW_HITS)).collect()}
    assert len(got) == 401
    assert (got["crawler"].target, got["crawler"].hit_number) == (1, 2997)
    assert got["s1"].hit_number == 1


@pytest.mark.parametrize("bound", [0, 10**9])
def test_row_number_by_matches_window(spark, bound):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from visitflow.operators.ranking import row_number_by

    rnd = random.Random(9)
    rows = [(rnd.choice(["big"] * 8 + ["a", "b"]), f"v{i}", rnd.randint(0, 30)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, v string, n int")
    order = [F.col("n").desc(), F.col("v").asc()]
    got = row_number_by(df, ["g"], order, max_rows_in_task=bound)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "v", "rank").collect())) == sorted(
        map(tuple, want.select("g", "v", "rank").collect())
    )
    flat = row_number_by(df, [], order, max_rows_in_task=bound)
    assert sorted(r["rank"] for r in flat.collect()) == list(range(1, 4001))
