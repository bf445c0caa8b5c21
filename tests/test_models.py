"""Forecast, seasonal baseline and approximate summaries against brute-force versions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiroll import jobs
from epiroll.functions import monday_week_id
from epiroll.plans import analysis, daily
from epiroll.session import input_table


def test_forecast_is_the_trend_of_the_last_weeks(spark):
    monday = dt.date(2020, 3, 2)
    rows = []
    for i in range(12):
        d = monday + dt.timedelta(weeks=i)
        rows.append(("A", int(d.strftime("%Y%W")), 100 + 10 * i + (5 if i % 2 else -5)))
    rows.append(("B", 202020, 40))
    weekly = spark.createDataFrame(rows, "series string, week_id int, weekly_cases long")
    out = {(r.series, r.horizon): r for r in analysis.weekly_case_forecast(weekly).collect()}
    ys = np.array([r[2] for r in rows[4:12]], dtype=float)
    ts = np.array([((monday + dt.timedelta(weeks=i)) - dt.date(2020, 3, 1)).days / 7.0 for i in range(4, 12)])
    slope, intercept = np.polyfit(ts, ys, 1)
    for h in range(1, 5):
        r = out[("A", h)]
        assert math.isclose(r.forecast, max(intercept + slope * (ts[-1] + h), 0.0), rel_tol=1e-9)
        assert r.week_start == monday + dt.timedelta(weeks=11 + h)
        assert r.basis_weeks == 8
    assert all(out[("B", h)].forecast == 40.0 for h in range(1, 5))


def _serfling_numpy(y, t, z=1.645, passes=2):
    w = 2 * math.pi * t / (365.25 / 7.0)
    X = np.column_stack([np.ones_like(t), t, np.cos(w), np.sin(w)])
    keep = np.ones(len(y), dtype=bool)
    for _ in range(passes):
        beta, *_ = np.linalg.lstsq(X[keep], y[keep], rcond=None)
        resid = y[keep] - X[keep] @ beta
        sigma = math.sqrt(float(resid @ resid) / (keep.sum() - 4))
        base = X @ beta
        thr = base + z * sigma
        keep = ~(y > thr)
    return base, thr


def test_seasonal_baseline_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    start = dt.date(2020, 3, 1)
    rows = []
    series = {}
    for key in (1, 2):
        dates = [start + dt.timedelta(weeks=i) for i in range(150)]
        t = np.array([(d - start).days / 7.0 for d in dates])
        y = 500 + key * 50 + 2 * t + 200 * np.cos(2 * math.pi * t / (365.25 / 7.0)) + rng.normal(0, 20, len(t))
        y[40:44] += 600
        y = np.round(y)
        series[key] = (dates, t, y)
        rows += [(key, d, int(d.strftime("%Y%U")), int(v)) for d, v in zip(dates, y)]
    ili = spark.createDataFrame(rows, "region_key int, date date, week_id int, num_ili long")
    got = {(r.region_key, r.date): r for r in analysis.ili_seasonal_baseline(ili).collect()}
    for key, (dates, t, y) in series.items():
        base, thr = _serfling_numpy(y, t)
        for d, b, h, v in zip(dates, base, thr, y):
            r = got[(key, d)]
            assert math.isclose(r.baseline, b, rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(r.threshold, h, rel_tol=1e-6, abs_tol=1e-6)
            assert r.epidemic == bool(v > h)
        assert any(got[(key, dates[i])].epidemic for i in range(40, 44))


def test_approximate_station_counts_are_within_five_percent(spark, mid_dir):
    approx = {r.week_id: r.stations_approx for r in jobs.approx_weekly_stations(spark, mid_dir).collect()}
    days = daily.weather_daily(input_table(spark, mid_dir, "weather_rows")).filter(
        F.col("date").between(F.lit(dt.date(2020, 3, 1)), F.lit(dt.date(2023, 3, 1)))
    )
    exact = {r.week_id: r.n for r in days.groupBy(monday_week_id("date").alias("week_id")).agg(
        F.countDistinct("location").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approximate_quantiles_are_close_in_rank(spark, small_dir):
    out = jobs.approx_temperature_quantiles(spark, small_dir).collect()
    days = daily.weather_daily(input_table(spark, small_dir, "weather_rows")).filter(
        F.col("date").between(F.lit(dt.date(2020, 3, 1)), F.lit(dt.date(2023, 3, 1))) & F.col("tavg").isNotNull()
    )
    values = {}
    for r in days.select(monday_week_id("date").alias("w"), "tavg").collect():
        values.setdefault(r.w, []).append(r.tavg)
    assert {r.week_id for r in out} == set(values)
    for r in out:
        vs = sorted(values[r.week_id])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_epidemic_spells_group_consecutive_flagged_weeks(spark):
    start = dt.date(2020, 3, 1)
    flags = [False, True, True, False, True, False, False, True, True, True]
    counts = [10, 50, 70, 12, 40, 9, 8, 60, 90, 80]
    rows = [(1, start + dt.timedelta(weeks=i), 202010 + i, counts[i], 10.0, 20.0, flags[i]) for i in range(10)]
    rows.append((2, start, 202010, 5, 1.0, 2.0, True))
    baseline = spark.createDataFrame(
        rows, "region_key int, date date, week_id int, num_ili long, baseline double, threshold double, epidemic boolean"
    )
    got = sorted(tuple(r) for r in analysis.ili_epidemic_spells(baseline).collect())
    def wk(i):
        return start + dt.timedelta(weeks=i)

    assert got == [
        (1, wk(1), wk(2), 2, wk(2), 70, 100.0),
        (1, wk(4), wk(4), 1, wk(4), 40, 30.0),
        (1, wk(7), wk(9), 3, wk(8), 90, 200.0),
        (2, start, start, 1, start, 5, 4.0),
    ]


def test_forecast_backtest_matches_refitting_at_every_cut(spark):
    monday = dt.date(2020, 3, 2)
    ys = [100, 120, 90, 150, 160, 140, 200, 210, 190, 250, 240, 300]
    rows = [("A", int((monday + dt.timedelta(weeks=i)).strftime("%Y%W")), y) for i, y in enumerate(ys)]
    weekly = spark.createDataFrame(rows, "series string, week_id int, weekly_cases long")
    got = {r.horizon: r for r in analysis.weekly_case_forecast_backtest(weekly).collect()}
    ts = [((monday + dt.timedelta(weeks=i)) - dt.date(2020, 3, 1)).days / 7.0 for i in range(len(ys))]
    for h in range(1, 5):
        errs = []
        for cut in range(len(ys) - h):
            lo = max(0, cut - 7)
            x, y = np.array(ts[lo:cut + 1]), np.array(ys[lo:cut + 1], dtype=float)
            if len(x) >= 2:
                slope, intercept = np.polyfit(x, y, 1)
                f = max(intercept + slope * (ts[cut] + h), 0.0)
            else:
                f = float(y.mean())
            errs.append(f - ys[cut + h])
        assert got[h].cuts == len(errs)
        assert math.isclose(got[h].mae, float(np.mean(np.abs(errs))), rel_tol=1e-9)
        assert math.isclose(got[h].bias, float(np.mean(errs)), rel_tol=1e-9)


def test_lag_correlation_pairs_cases_with_later_ili(spark):
    start = dt.date(2020, 3, 1)
    rng = np.random.default_rng(3)
    cases = rng.integers(0, 1000, 30).astype(float)
    ili = np.concatenate([rng.integers(0, 50, 2), cases[:-2] * 2 + rng.integers(0, 20, 28)])
    rows = [("mi", start + dt.timedelta(weeks=i), int(ili[i]), int(cases[i])) for i in range(30)]
    rows.append(("mi", start + dt.timedelta(weeks=30), None, 5))
    df = spark.createDataFrame(rows, "region string, date date, num_ili long, new_cases long")
    got = {r.lag_weeks: r for r in analysis.case_ili_lag_correlation(df).collect()}
    for k in range(5):
        x, y = cases[: 30 - k], ili[k:30]
        assert got[k].weeks == 30 - k
        assert math.isclose(got[k].r, float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9)
    assert max(got, key=lambda k: got[k].r) == 2


def test_a_week_cut_off_by_the_last_day_does_not_count(spark):
    days = spark.sql("SELECT 'S' AS series, explode(sequence(DATE'2022-01-03', DATE'2022-03-30')) AS date, 7L AS new_cases")  # ends on a Wednesday
    weekly = spark.sql("SELECT 'S' AS series, 202200 + id AS week_id, if(id = 13, 21L, 49L) AS weekly_cases FROM range(1, 14)")
    forecast = analysis.weekly_case_forecast(analysis.complete_weeks(weekly, days)).collect()
    assert [r.forecast for r in forecast] == pytest.approx([49.0] * 4)
