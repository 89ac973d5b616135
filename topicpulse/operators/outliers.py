"""De-spiking of page traffic.

A point is flagged when it is extreme for its page, dominates its group's day
and exceeds a hard floor. Page statistics are one aggregate per page; group
day totals are only computed on days that hold a candidate, so the expensive
page-to-group join touches a handful of days instead of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.joins import broadcast_if_small


def flag_outliers(
    values: DataFrame,
    membership: DataFrame,
    groups: DataFrame,
    calendar: DataFrame,
    cutoff: float = 0.5,
    sigcut: float = 10.0,
    hardcut: float = 5000.0,
) -> DataFrame:
    """``(page_id, date, value, substitute, grp)`` for every flagged page-day.

    ``values`` are ``(page_id, date, net)`` non-NULL net values of member pages.
    With N the calendar length, per page mu = (sum v - max v) / N and
    var = (sum v^2 - (max v)^2) / N - mu^2 (one copy of the maximum removed).
    D(g, d) is the sum of v over g's members on day d. A point is flagged by a
    group containing the page if v > mu + sigcut * sqrt(var), v > cutoff * D and
    v > hardcut, all strict; a negative variance never flags. The substitute is
    cutoff * D of the flagging group with the largest ordinal.
    """
    v = values.select("page_id", "date", F.col("net").alias("v"))
    n_days = calendar.agg(F.count("date").cast("double").alias("n"))
    stats = (
        v.groupBy("page_id")
        .agg(F.sum("v").alias("s1"), F.sum(F.col("v") * F.col("v")).alias("s2"), F.max("v").alias("vmax"))
        .crossJoin(F.broadcast(n_days))
        .withColumn("mu", (F.col("s1") - F.col("vmax")) / F.col("n"))
        .withColumn("var", (F.col("s2") - F.col("vmax") * F.col("vmax")) / F.col("n") - F.col("mu") * F.col("mu"))
        .where(F.col("var") >= 0)
        .select("page_id", (F.col("mu") + F.lit(sigcut) * F.sqrt("var")).alias("threshold"))
    )
    candidates = (
        v.where(F.col("v") > hardcut)
        .join(stats, "page_id")
        .where(F.col("v") > F.col("threshold"))
        .select("page_id", "date", "v")
    )
    member_of = membership.select("grp", "page_id")
    cand_groups = candidates.join(member_of, "page_id")
    # Candidate days are a subset of the calendar, so they are bounded by its length.
    cand_days = candidates.select("date").distinct()
    day_totals = (
        v.join(F.broadcast(cand_days), "date", "left_semi")
        .join(member_of, "page_id")
        .groupBy("grp", "date")
        .agg(F.sum("v").alias("day_total"))
    )
    flagged = (
        cand_groups.join(day_totals, ["grp", "date"])
        .where(F.col("v") > F.lit(cutoff) * F.col("day_total"))
        .join(groups.select("grp", "ordinal"), "grp")
    )
    pick = F.max_by(F.struct((F.lit(cutoff) * F.col("day_total")).alias("substitute"), F.col("grp")), "ordinal")
    return flagged.groupBy("page_id", "date", "v").agg(pick.alias("p")).select(
        "page_id", "date", F.col("v").alias("value"), "p.substitute", "p.grp"
    )


def replace_outliers(values: DataFrame, flags: DataFrame, floor: float = 0.01) -> DataFrame:
    """``(page_id, date, net, filtered)``: the flag's substitute where it exceeds ``floor``, else the net value.

    Flags are broadcast when there are few of them (the usual case), so the
    page values are not shuffled for this join.
    """
    subs = broadcast_if_small(flags.select("page_id", "date", "substitute"))
    return values.join(subs, ["page_id", "date"], "left").select(
        "page_id", "date", "net",
        F.when(F.col("substitute") > floor, F.col("substitute")).otherwise(F.col("net")).alias("filtered"),
    )


def outlier_report(filtered: DataFrame, flags: DataFrame, page_labels: DataFrame, min_substitute: float = 0.1) -> DataFrame:
    """Whole net history of pages with a flagged point whose substitute exceeds
    ``min_substitute``: ``(page_id, label, date, value, substitute)``; the
    substitute is NULL on unflagged days and the label ``Unknown`` if none."""
    pages = flags.where(F.col("substitute") > min_substitute).select("page_id").distinct()
    history = filtered.join(pages, "page_id", "left_semi")
    labels = page_labels.select(F.col("id").alias("page_id"), "label")
    return (
        history.join(flags.select("page_id", "date", "substitute"), ["page_id", "date"], "left")
        .join(labels, "page_id", "left")
        .select("page_id", F.coalesce("label", F.lit("Unknown")).alias("label"), "date",
                F.col("net").alias("value"), "substitute")
    )
