"""Page weights for pages that belong to several groups.

Pages and terms stay sparse: a page's 0/1 vector over tracked terms is its set
of tracked edges, and every dot product is a join on ``term_id`` followed by a
sum. Profiles have one row per (group, term), so they are bounded by the scheme.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.operators.taxonomy import tracked_edges

SITE_PROFILE = "*"
# Affinities are clipped to this range before weighting.
MIN_AFFINITY = 0.05
MAX_AFFINITY = 1.0


def _unit(counts: DataFrame, by: list[str]) -> DataFrame:
    """Scale ``cnt`` to Euclidean length 1 within each ``by`` partition."""
    norm = F.sqrt(F.sum(F.col("cnt") * F.col("cnt")).over(Window.partitionBy(*by)))
    return counts.withColumn("weight", F.col("cnt") / norm)


def site_profile(edges: DataFrame) -> DataFrame:
    """``(term_id, weight)``: unit vector of tracked-term counts over all pages
    with a tracked term, in a group or not."""
    counts = edges.groupBy("term_id").agg(F.count("page_id").cast("double").alias("cnt"))
    total = counts.agg(F.sqrt(F.sum(F.col("cnt") * F.col("cnt"))).alias("norm"))
    return counts.crossJoin(F.broadcast(total)).select("term_id", (F.col("cnt") / F.col("norm")).alias("weight"))


def group_profiles(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """``(grp, term_id, weight)``: unit vector of tracked-term counts over each
    group's members."""
    counts = (
        membership.select("grp", "page_id")
        .join(edges, "page_id")
        .groupBy("grp", "term_id")
        .agg(F.count("page_id").cast("double").alias("cnt"))
    )
    return _unit(counts, ["grp"]).select("grp", "term_id", "weight")


def term_profiles(scheme: DataFrame, links: DataFrame, membership: DataFrame) -> DataFrame:
    """Site profile (``profile = '*'``) and group profiles as ``(profile, term_id, weight)``."""
    edges = tracked_edges(scheme, links)
    site = site_profile(edges).select(F.lit(SITE_PROFILE).alias("profile"), "term_id", "weight")
    groups = group_profiles(edges, membership).select(F.col("grp").alias("profile"), "term_id", "weight")
    return site.unionByName(groups)


def cosine_affinity(scheme: DataFrame, links: DataFrame, membership: DataFrame) -> DataFrame:
    """``(grp, page_id, affinity)`` = clip(c_g . unit(x_p) - c_g . a, 0.05, 1) for each member."""
    edges = tracked_edges(scheme, links)
    site = site_profile(edges).withColumnRenamed("weight", "a")
    groups = group_profiles(edges, membership).withColumnRenamed("weight", "c")
    site_dot = groups.join(F.broadcast(site), "term_id").groupBy("grp").agg(F.sum(F.col("c") * F.col("a")).alias("ca"))
    n_terms = edges.groupBy("page_id").agg(F.count("term_id").alias("n_terms"))
    page_dot = (
        membership.select("grp", "page_id")
        .join(edges, "page_id")
        .join(groups, ["grp", "term_id"])
        .groupBy("grp", "page_id")
        .agg(F.sum("c").alias("c_sum"))
    )
    raw = page_dot.join(n_terms, "page_id").join(F.broadcast(site_dot), "grp", "left").select(
        "grp", "page_id", (F.col("c_sum") / F.sqrt("n_terms") - F.coalesce("ca", F.lit(0.0))).alias("raw")
    )
    return raw.select(
        "grp", "page_id", F.least(F.greatest("raw", F.lit(MIN_AFFINITY)), F.lit(MAX_AFFINITY)).alias("affinity")
    )


def inverse_weights(membership: DataFrame) -> DataFrame:
    """Weight 1 in pinned groups, else 1 / (number of unpinned groups holding the page)."""
    unpinned = F.count_if(~F.col("pinned")).over(Window.partitionBy("page_id"))
    return membership.select(
        "grp", "page_id",
        F.when(F.col("pinned"), F.lit(1.0)).otherwise(F.lit(1.0) / unpinned).alias("weight"),
    )


def cosine_weights(membership: DataFrame, affinity: DataFrame) -> DataFrame:
    """Weight 1 in pinned groups, else the page's affinity share among its unpinned groups."""
    rows = membership.select("grp", "page_id", "pinned").join(affinity, ["grp", "page_id"])
    total = F.sum(F.when(~F.col("pinned"), F.col("affinity"))).over(Window.partitionBy("page_id"))
    return rows.select(
        "grp", "page_id",
        F.when(F.col("pinned"), F.lit(1.0)).otherwise(F.try_divide(F.col("affinity"), total)).alias("weight"),
    )
