"""Newest-wins reads of the long-form fact tables.

A fact's logical key is (page or query, metric, date); its ``seq`` doubles as a
version and the largest wins, even when its value is NULL. ``max_by`` gives the
newest value with a partial (map-side) and a final aggregate around a single
shuffle on the key, so no self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ("page_id", "metric", "date")
QUERY_KEY = ("query", "metric", "date")

# Metrics of each report feed; 'st' facts are stored by query, the others by page.
FEED_METRICS: dict[str, tuple[str, ...]] = {
    "pv": ("sessions", "pageviews", "uniquePageviews", "avgSessionDuration", "entrances", "bounceRate", "exitRate"),
    "ev": ("scroll_events",),
    "sp": ("clicks", "ctr", "impressions", "position"),
    "st": ("clicks", "ctr", "impressions", "position"),
}


def newest(facts: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per key with the value of its largest-seq row (NULL kept)."""
    return facts.groupBy(*key).agg(F.max_by("value", "seq").alias("value"))


def latest_metrics(page_facts: DataFrame, metric: str = "pageviews", pages: DataFrame | None = None) -> DataFrame:
    """``(page_id, date, value)``: newest value of one metric per page and day,
    over all pages or over the ``page_id`` values of ``pages`` (a semi-join
    applied before the aggregation)."""
    rows = page_facts.where(F.col("metric") == metric).select("page_id", "date", "seq", "value")
    if pages is not None:
        rows = rows.join(pages.select("page_id").distinct(), "page_id", "left_semi")
    return newest(rows, ("page_id", "date"))


def page_series(page_facts: DataFrame, page_id: int, metric: str = "pageviews") -> DataFrame:
    """One page's newest values of one metric, in date order, without gap filling."""
    rows = page_facts.where((F.col("page_id") == page_id) & (F.col("metric") == metric)).select("date", "seq", "value")
    return newest(rows, ("date",)).orderBy("date")


def fact_catalog(page_facts: DataFrame) -> DataFrame:
    """First and last date, inclusive day count and sorted distinct metric names.

    An empty table gives no row.
    """
    stats = page_facts.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.array_sort(F.collect_set("metric")).alias("metrics"),
    )
    return stats.where(F.col("first_date").isNotNull()).select(
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("n_days"),
        "metrics",
    )


def net_metric(page_facts: DataFrame, base: str = "pageviews", minus: str | None = "scroll_events") -> DataFrame:
    """``(page_id, date, net)``: newest ``base`` minus newest ``minus`` per page and day.

    A row exists for every (page, day) with a row of either metric. A missing or
    NULL subtrahend counts as 0, a missing or NULL base gives NULL, and negative
    results are kept. With ``minus=None`` the base is returned as is.
    """
    metrics = [base] if minus is None else [base, minus]
    rows = page_facts.where(F.col("metric").isin(metrics)).select("page_id", "date", "metric", "seq", "value")

    def newest_of(m: str) -> F.Column:
        hit = F.col("metric") == m
        return F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("seq")))

    if minus is None:
        return rows.groupBy("page_id", "date").agg(newest_of(base).alias("net"))
    both = rows.groupBy("page_id", "date").agg(newest_of(base).alias("b"), newest_of(minus).alias("m"))
    return both.select("page_id", "date", (F.col("b") - F.coalesce(F.col("m"), F.lit(0.0))).alias("net"))


def newest_rows(facts: DataFrame, key: tuple[str, ...] | list[str], order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The complete newest row of every key, all columns kept; newest means the
    largest ``order`` value (``seq`` by default, compared field by field).

    Written as an aggregate rather than a ranking window, so a key with many
    restatements is reduced map-side before the shuffle.
    """
    rest = [c for c in facts.columns if c not in key]
    rank = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])
    latest = facts.groupBy(*key).agg(F.max_by(F.struct(*rest), rank).alias("_row"))
    return latest.select(*key, "_row.*").select(*facts.columns)
