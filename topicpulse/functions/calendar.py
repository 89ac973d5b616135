"""Day and month calendars derived from the fact tables.

A calendar has one row per day between two dates, and dates reach from year 1 to
9999, so it never has more than 3.7 million rows; joins may always broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_calendar(page_facts: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest fact date (any metric, NULL values
    included), with ``day_index`` from 0. An empty fact table gives no rows."""
    bounds = page_facts.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    return calendar_between(bounds, "first", "last")


def fact_calendar(page_facts: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """``day_calendar``, built from its two bounding dates and clipped to ``start`` and ``end``.

    Only the first and last date come back from the cluster (one aggregate);
    the days are then generated by ``spark.range``, so later plans need no scan
    of the facts to rebuild the calendar.
    """
    first, last = page_facts.agg(F.min("date"), F.max("date")).first()
    if first is not None:
        first, last = max(first, start or first), min(last, end or last)
    return days_between(page_facts.sparkSession, first, last)


def days_between(spark, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Inclusive days from ``first`` to ``last`` (none if either is None or
    ``first`` is later), generated with ``spark.range``."""
    n_days = 0 if first is None or last is None else max((last - first).days + 1, 0)
    start = first.isoformat() if n_days else None
    return spark.range(n_days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date"),
        F.col("id").cast("int").alias("day_index"),
    )


def calendar_between(bounds: DataFrame, first: str, last: str) -> DataFrame:
    """Explode a one-row frame of two date columns into an inclusive day calendar.

    NULL bounds or a reversed range give no rows (``sequence`` would count down).
    """
    days = F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 1 DAY"))
    return (
        bounds.where(F.col(first).isNotNull() & (F.col(first) <= F.col(last)))
        .select(F.posexplode(days).alias("day_index", "date"))
        .select("date", F.col("day_index").cast("int").alias("day_index"))
    )


def fixed_calendar(spark, start: str, end: str) -> DataFrame:
    """Inclusive calendar between two ISO dates."""
    bounds = spark.range(1).select(F.to_date(F.lit(start)).alias("first"), F.to_date(F.lit(end)).alias("last"))
    return calendar_between(bounds, "first", "last")


def month_calendar(days: DataFrame, extra: bool = False) -> DataFrame:
    """Distinct first days of the months a day calendar touches; with ``extra``
    the month after the last one is added too."""
    months = days.select(F.trunc("date", "month").alias("month")).distinct()
    if extra:
        following = months.agg(F.add_months(F.max("month"), 1).alias("month")).where(F.col("month").isNotNull())
        months = months.union(following)
    return months


def trailing_calendar(spark, days_back: int, end: str | None = None) -> DataFrame:
    """The ``days_back + 1`` days ending at ``end`` (default: today), inclusive."""
    last = F.current_date() if end is None else F.to_date(F.lit(end))
    bounds = spark.range(1).select(F.date_sub(last, int(days_back)).alias("first"), last.alias("last"))
    return calendar_between(bounds, "first", "last")


def with_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumn("month", F.trunc(F.col(date_col), "month"))
