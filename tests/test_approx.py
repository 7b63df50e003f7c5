"""Sketch-based and sampling jobs, checked against brute-force answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from borderlake.operators import approx, profiling
from borderlake.plans import report_jobs, tables


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_heavy_hitters_against_exact_counts(spark, odd_dir):
    adm = tables.admissions(spark, odd_dir)
    got = {r.airline: r.est_records for r in report_jobs.approx_top_airlines(spark, odd_dir).collect()}
    exact = {r.airline: r["count"] for r in adm.where(F.col("airline").isNotNull()).groupBy("airline").count().collect()}
    rows = sum(exact.values())
    for airline, n in exact.items():
        if n >= 0.01 * rows:
            assert airline in got
        if n < 0.005 * rows:
            assert airline not in got
    for airline, est in got.items():
        assert abs(est - exact[airline]) <= 0.001 * rows


def test_heavy_hitters_with_few_counters_still_bounds_error(spark):
    # Made-up skewed column: value k appears 200 // (k + 1) times, plus many singletons.
    rows = [(f"v{k}",) for k in range(40) for _ in range(200 // (k + 1))] + [(f"u{i}",) for i in range(500)]
    df = spark.createDataFrame(rows, "x string").repartition(4)
    total = len(rows)
    got = {r.x: r.est_records for r in approx.heavy_hitters(df, "x", 0.05, counters=50).collect()}
    for k in range(40):
        true = 200 // (k + 1)
        if true >= 0.05 * total:
            assert f"v{k}" in got and true - total / 51 <= got[f"v{k}"] <= true


def test_stratified_sample_is_repeatable_and_within_bounds(spark, odd_dir):
    adm = tables.admissions(spark, odd_dir)
    first = report_jobs.stratified_sample_by_visa(spark, odd_dir)
    again = report_jobs.stratified_sample_by_visa(spark, odd_dir)
    a, b = sorted(map(str, first.collect())), sorted(map(str, again.collect()))
    assert a == b
    stratum = F.when(F.col("i94visa").isin(1.0, 2.0, 3.0), F.col("i94visa").cast("string")).otherwise("other")
    sizes = {r.s: r["count"] for r in adm.groupBy(stratum.alias("s")).count().collect()}
    kept = {r.s: r["count"] for r in first.groupBy(stratum.alias("s")).count().collect()}
    for s, n in sizes.items():
        sd = math.sqrt(n * 0.01 * 0.99)
        assert abs(kept.get(s, 0) - 0.01 * n) <= 4 * sd + 1
    assert first.subtract(adm).count() == 0


def test_sample_keeps_or_drops_exact_copies_together(spark):
    df = spark.createDataFrame([(float(i % 50), "x") for i in range(5000)], "a double, b string")
    kept = approx.stratified_sample(df, F.lit(1), {}, 0.3, seed=5)
    counts = {r.a: r["count"] for r in kept.groupBy("a").count().collect()}
    assert all(n == 100 for n in counts.values())


def test_approx_distinct_within_bounds(spark, odd_dir):
    adm = tables.admissions(spark, odd_dir)
    est = {r.column_name: r.approx_distinct for r in profiling.approx_distinct_profile(adm).collect()}
    assert len(est) == 28
    exact = {c: adm.select(c).where(F.col(c).isNotNull()).distinct().count() for c in adm.columns}
    for c, n in exact.items():
        if n < 100:
            assert est[c] == n, c
        else:
            assert abs(est[c] - n) <= 0.15 * n, c


def test_approx_stay_quantiles_rank_error(spark, odd_dir):
    from borderlake.operators import analytics

    fact, imm = tables.fact(spark, odd_dir), tables.immigrants(spark, odd_dir)
    q = {r.visa_desc: r for r in analytics.approx_stay_quantiles(fact, imm).collect()}
    stays = analytics.stays(fact, imm).where(F.col("stay").isNotNull())
    for visa, row in q.items():
        values = sorted(r.stay for r in stays.where(F.col("visa_desc") == visa).collect())
        n = len(values)
        for p, got in zip([0.25, 0.5, 0.75, 0.9, 0.99], [row.p25, row.p50, row.p75, row.p90, row.p99]):
            target = p * n
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (visa, p)
