"""Seasonal decomposition of group trend series.

Classical additive decomposition of each group's daily blended score with a
weekly period: trend = centred moving average over a full period, seasonal =
the mean detrended value of the weekday (centred to sum to zero over the
week), residual = observed - trend - seasonal. A simple forecast continues the
last trend value plus the weekday's seasonal term. All steps are window and
group-by operations on the small groups x days table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 7


def decompose(daily: DataFrame, value_col: str = "score", series_col: str = "grp", period: int = PERIOD) -> DataFrame:
    """``(grp, date, observed, trend, seasonal, residual)`` for every day.

    The trend is NULL where the centred window is incomplete (series ends) or
    holds a NULL value; the seasonal term is defined on every day.
    """
    if period < 2:
        raise ValueError("period must be at least 2")
    half = period // 2
    by_date = Window.partitionBy(series_col).orderBy("date")
    obs = daily.select(series_col, "date", F.col(value_col).alias("observed"))
    frame = by_date.rowsBetween(-half, half)
    if period % 2 == 0:
        # Even period: 2 x period moving average (half weights at both ends).
        wide = by_date.rowsBetween(-half, half)
        total = F.sum("observed").over(wide) - 0.5 * (F.first("observed").over(wide) + F.last("observed").over(wide))
        count = F.count("observed").over(wide)
        trend = F.when(count == period + 1, total / period)
    else:
        count = F.count("observed").over(frame)
        trend = F.when(count == period, F.avg("observed").over(frame))
    with_trend = obs.withColumn("trend", trend).withColumn(
        "phase", F.pmod(F.datediff("date", F.lit("1970-01-01")), F.lit(period))
    )
    phase_means = with_trend.groupBy(series_col, "phase").agg(F.avg(F.col("observed") - F.col("trend")).alias("raw"))
    centred = phase_means.withColumn(
        "seasonal", F.col("raw") - F.avg("raw").over(Window.partitionBy(series_col))
    ).select(series_col, "phase", "seasonal")
    out = with_trend.join(centred, [series_col, "phase"], "left")
    return out.select(
        series_col, "date", "observed", "trend", "seasonal",
        (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("residual"),
    )


def forecast(parts: DataFrame, horizon: int = 28, series_col: str = "grp", period: int = PERIOD,
             slope: bool = False) -> DataFrame:
    """``(grp, date, forecast)`` for ``horizon`` days after each series' last date:
    the last defined trend value plus the weekday's seasonal term. With
    ``slope`` the trend continues at its rate of change over the last period
    (last trend value minus the one ``period`` days earlier, per day)."""
    trended = parts.where(F.col("trend").isNotNull())
    by_date = Window.partitionBy(series_col).orderBy("date")
    rate = (F.col("trend") - F.lag("trend", period).over(by_date)) / F.lit(float(period))
    last = trended.withColumn("rate", rate).groupBy(series_col).agg(
        F.max_by("trend", "date").alias("level"), F.max("date").alias("trend_end"),
        F.max_by("rate", "date").alias("rate"),
    )
    end = parts.groupBy(series_col).agg(F.max("date").alias("end"))
    season = parts.select(series_col, F.pmod(F.datediff("date", F.lit("1970-01-01")), F.lit(period)).alias("phase"),
                          "seasonal").distinct()
    steps = end.join(last, series_col).select(
        series_col, "level", "rate", "trend_end",
        F.explode(F.sequence(F.date_add("end", 1), F.date_add("end", horizon))).alias("date"),
    )
    growth = F.coalesce(F.col("rate"), F.lit(0.0)) * F.datediff("date", "trend_end") if slope else F.lit(0.0)
    return (
        steps.withColumn("phase", F.pmod(F.datediff("date", F.lit("1970-01-01")), F.lit(period)))
        .join(season, [series_col, "phase"], "left")
        .select(series_col, "date", (F.col("level") + growth + F.coalesce("seasonal", F.lit(0.0))).alias("forecast"))
    )


def backtest(daily: DataFrame, horizon: int = 28, value_col: str = "score", series_col: str = "grp",
             period: int = PERIOD) -> DataFrame:
    """Held-out accuracy of ``forecast``: ``(grp, n_days, mae_forecast, mae_naive)``.

    The last ``horizon`` days of the calendar are held out; the decomposition is
    fitted on the earlier days, its forecast is compared with the held-out
    values (NULL days skipped), and so is a naive forecast repeating each
    series' last observed training value.
    """
    cutoff = daily.agg(F.date_sub(F.max("date"), horizon).alias("cutoff"))
    marked = daily.crossJoin(F.broadcast(cutoff))
    train = marked.where(F.col("date") <= F.col("cutoff")).drop("cutoff")
    held = marked.where((F.col("date") > F.col("cutoff")) & F.col(value_col).isNotNull()).select(
        series_col, "date", F.col(value_col).alias("actual"))
    predicted = forecast(decompose(train, value_col, series_col, period), horizon, series_col, period)
    naive = train.where(F.col(value_col).isNotNull()).groupBy(series_col).agg(
        F.max_by(value_col, "date").alias("naive"))
    errors = held.join(predicted, [series_col, "date"], "left").join(naive, series_col, "left")
    return errors.groupBy(series_col).agg(
        F.count("actual").alias("n_days"),
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("mae_naive"),
    )
