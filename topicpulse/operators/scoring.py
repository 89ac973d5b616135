"""Group totals, shares, the page/search blend and monthly roll-ups.

Page-level data is reduced to one row per (group, day) by a single shuffle;
everything after that works on the small groups x days table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.calendar import with_month

MONTHLY_AGGREGATES = ("median", "mean", "sum")


def group_day_grid(groups: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every group on every calendar day; both sides are bounded by the scheme and the date range."""
    return groups.crossJoin(F.broadcast(calendar.select("date")))


def group_totals(groups: DataFrame, calendar: DataFrame, weights: DataFrame, values: DataFrame,
                 value_col: str = "filtered") -> DataFrame:
    """``(grp, master, leaf, date, total)``: sum of weight x value over each group's
    members, 0 when no member has a value; every group on every calendar day."""
    sums = (
        weights.select("grp", "page_id", "weight")
        .join(values.select("page_id", "date", F.col(value_col).alias("v")), "page_id")
        .groupBy("grp", "date")
        .agg(F.sum(F.col("weight") * F.col("v")).alias("total"))
    )
    grid = group_day_grid(groups.select("grp", "master", "leaf"), calendar)
    return grid.join(sums, ["grp", "date"], "left").select(
        "grp", "master", "leaf", "date", F.coalesce("total", F.lit(0.0)).alias("total")
    )


def with_shares(totals: DataFrame, total_col: str = "total", score: str = "score", subscore: str = "subscore") -> DataFrame:
    """Add ``score`` = 100 T / (sum of T over leaf groups that day) and ``subscore``
    = 100 T / (sum over leaves of the same master) for leaves, raw T for top-level
    groups. A zero denominator gives NULL."""
    leaf_t = F.when(F.col("leaf"), F.col(total_col))
    all_leaves = F.sum(leaf_t).over(Window.partitionBy("date"))
    master_leaves = F.sum(leaf_t).over(Window.partitionBy("master", "date"))
    t100 = F.lit(100.0) * F.col(total_col)
    return totals.withColumn(score, F.try_divide(t100, all_leaves)).withColumn(
        subscore, F.when(F.col("leaf"), F.try_divide(t100, master_leaves)).otherwise(F.col(total_col))
    )


def blend_scores(page_totals: DataFrame, search_totals: DataFrame, search_weight: float = 0.5) -> DataFrame:
    """``(grp, master, date, score, subscore)`` mixing page and search shares.

    A date whose search totals are all 0 or absent keeps the page shares; other
    dates take (1 - w) x page + w x search for both measures, so a NULL part
    gives NULL. The fallback is decided per date, not per row.
    """
    page = with_shares(page_totals)
    search = with_shares(
        search_totals.select("grp", "date", F.col("total").alias("s_total"))
        .join(F.broadcast(page_totals.select("grp", "master", "leaf").distinct()), "grp"),
        "s_total", "s_score", "s_subscore",
    )
    has_search = search.groupBy("date").agg(F.bool_or(F.col("s_total") != 0).alias("has_search"))
    w = F.lit(float(search_weight))
    one_w = F.lit(1.0 - float(search_weight))
    joined = page.join(search.select("grp", "date", "s_score", "s_subscore"), ["grp", "date"], "left").join(
        F.broadcast(has_search), "date", "left"
    )
    searched = F.coalesce(F.col("has_search"), F.lit(False))
    return joined.select(
        "grp", "master", "date",
        F.when(searched, one_w * F.col("score") + w * F.col("s_score")).otherwise(F.col("score")).alias("score"),
        F.when(searched, one_w * F.col("subscore") + w * F.col("s_subscore")).otherwise(F.col("subscore")).alias("subscore"),
    )


def _aggregate(how: str, c: str) -> F.Column:
    if how == "median":
        return F.median(c)
    if how == "mean":
        return F.avg(c)
    if how == "sum":
        return F.coalesce(F.sum(c), F.lit(0.0))
    raise ValueError(f"unknown monthly aggregate {how!r}; use one of {MONTHLY_AGGREGATES}")


def monthly(daily: DataFrame, keys: list[str], measures: list[str], how: str = "median") -> DataFrame:
    """Aggregate daily measures per key and calendar month, skipping NULL days.

    ``median`` and ``mean`` of an all-NULL month are NULL; ``sum`` is 0.
    Partial months count.
    """
    return (
        with_month(daily)
        .groupBy(*keys, "month")
        .agg(*[_aggregate(how, m).alias(m) for m in measures])
    )
