"""Seasonal decomposition against series whose parts are known exactly."""

from __future__ import annotations

import datetime as dt

import pytest

from topicpulse.plans import seasonal

PATTERN = [3.0, -1.0, 0.5, -2.0, 1.5, -0.5, -1.5]  # sums to zero over the week


def _series(spark, days=70):
    start = dt.date(2021, 1, 4)
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        phase = (d - dt.date(1970, 1, 1)).days % 7
        rows.append(("G", d, 10.0 + 0.25 * i + PATTERN[phase], 10.0 + 0.25 * i, PATTERN[phase]))
    return spark.createDataFrame(rows, "grp string, date date, score double, trend double, seasonal double")


def test_linear_trend_and_weekly_pattern_are_recovered(spark):
    series = _series(spark)
    parts = {r.date: r for r in seasonal.decompose(series.select("grp", "date", "score")).collect()}
    truth = {r.date: r for r in series.collect()}
    interior = sorted(truth)[3:-3]
    for d in interior:
        assert parts[d].trend == pytest.approx(truth[d].trend)
        assert parts[d].seasonal == pytest.approx(truth[d].seasonal)
        assert parts[d].residual == pytest.approx(0.0, abs=1e-9)
    for d in sorted(truth)[:3] + sorted(truth)[-3:]:
        assert parts[d].trend is None and parts[d].residual is None


def test_forecast_continues_level_and_pattern(spark):
    series = _series(spark)
    parts = seasonal.decompose(series.select("grp", "date", "score"))
    got = seasonal.forecast(parts, horizon=7).orderBy("date").collect()
    assert len(got) == 7
    last_full = sorted(r.date for r in series.collect())[-4]
    level = 10.0 + 0.25 * (last_full - dt.date(2021, 1, 4)).days
    for r in got:
        phase = (r.date - dt.date(1970, 1, 1)).days % 7
        assert r.forecast == pytest.approx(level + PATTERN[phase])


def test_even_period(spark):
    series = _series(spark).select("grp", "date", "score")
    parts = seasonal.decompose(series, period=2).collect()
    assert len(parts) == 70
    with pytest.raises(ValueError):
        seasonal.decompose(series, period=1)


def test_backtest_scores_a_perfect_forecast(spark):
    # A flat level plus the weekly pattern is exactly what the forecast continues.
    start = dt.date(2021, 1, 4)
    rows = []
    for i in range(84):
        d = start + dt.timedelta(days=i)
        rows.append(("G", d, 10.0 + PATTERN[(d - dt.date(1970, 1, 1)).days % 7]))
    series = spark.createDataFrame(rows, "grp string, date date, score double")
    got = seasonal.backtest(series, horizon=14).first()
    assert got.n_days == 14
    assert got.mae_forecast == pytest.approx(0.0, abs=1e-9)
    assert got.mae_naive > 1.0


def test_forecast_with_slope_continues_a_linear_trend(spark):
    series = _series(spark)
    parts = seasonal.decompose(series.select("grp", "date", "score"))
    start = dt.date(2021, 1, 4)
    for r in seasonal.forecast(parts, horizon=10, slope=True).collect():
        i = (r.date - start).days
        phase = (r.date - dt.date(1970, 1, 1)).days % 7
        assert r.forecast == pytest.approx(10.0 + 0.25 * i + PATTERN[phase])
