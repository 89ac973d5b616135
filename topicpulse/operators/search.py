"""Attribution of search interest to topic groups.

Queries match a group when they contain every word of the group's name. Set
containment is written as an equi-join on tokens: explode each distinct query's
tokens, join them to the (small, broadcast) group tokens, and keep the pairs
whose matched-token count equals the group's token count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.text import word_tokens


def match_queries(queries: DataFrame, groups: DataFrame) -> DataFrame:
    """``(query, grp)`` for every distinct non-NULL query and every group whose
    name words all occur among the query's words (case-insensitive, any order)."""
    q_tokens = (
        queries.where(F.col("query").isNotNull())
        .select("query").distinct()
        .select("query", F.explode(F.array_distinct(word_tokens("query"))).alias("token"))
    )
    g_tokens = (
        groups.select("grp").distinct()
        .select("grp", F.array_distinct(word_tokens("grp")).alias("tokens"))
        .where(F.size("tokens") > 0)
        .select("grp", F.size("tokens").alias("n_tokens"), F.explode("tokens").alias("token"))
    )
    return (
        q_tokens.join(g_tokens, "token")
        .groupBy("query", "grp", "n_tokens")
        .agg(F.count("token").alias("hits"))
        .where(F.col("hits") == F.col("n_tokens"))
        .select("query", "grp")
    )


def query_values(query_facts: DataFrame, metric: str = "impressions") -> DataFrame:
    """Newest-wins ``(query, date, value)`` of one metric, NULL queries and NULL values skipped."""
    rows = query_facts.where((F.col("metric") == metric) & F.col("query").isNotNull()).select(
        "query", "date", "seq", "value"
    )
    return rows.groupBy("query", "date").agg(F.max_by("value", "seq").alias("value")).where(
        F.col("value").isNotNull()
    )


def search_attribution(query_facts: DataFrame, groups: DataFrame, calendar: DataFrame,
                       metric: str = "impressions") -> DataFrame:
    """``(grp, date, total)``: each query's daily value split equally among its
    matching groups and summed per group and day.

    Dates are those of any query-fact row inside the calendar; every group gets a
    row on each of them, 0 when nothing matched. Values are not de-spiked or
    weighted.
    """
    matches = match_queries(query_facts.select("query"), groups)
    n_hits = matches.withColumn("n_hits", F.count("grp").over(Window.partitionBy("query")))
    shares = (
        query_values(query_facts, metric)
        .join(n_hits, "query")
        .groupBy("grp", "date")
        .agg(F.sum(F.col("value") / F.col("n_hits")).alias("total"))
    )
    dates = query_facts.select("date").distinct().join(F.broadcast(calendar.select("date")), "date", "left_semi")
    grid = groups.select("grp").distinct().crossJoin(F.broadcast(dates))
    return grid.join(shares, ["grp", "date"], "left").select(
        "grp", "date", F.coalesce("total", F.lit(0.0)).alias("total")
    )


def top_queries(query_facts: DataFrame, groups: DataFrame, calendar: DataFrame, k: int = 10,
                metric: str = "impressions", salt_buckets: int = 32) -> DataFrame:
    """``(grp, month, query, value, rank)``: each group's ``k`` matching queries
    with the largest monthly total of ``metric`` (ties broken by query text).

    The ranking runs in two stages so a group holding a large share of all
    queries never lands in one task: first within (group, month, salt bucket)
    partitions, keeping ``k`` per bucket, then over the at most
    ``k * salt_buckets`` survivors of each (group, month).
    """
    matches = match_queries(query_facts.select("query"), groups)
    monthly = (
        query_values(query_facts, metric)
        .join(F.broadcast(calendar.select("date")), "date", "left_semi")
        .withColumn("month", F.trunc("date", "month"))
        .groupBy("query", "month")
        .agg(F.sum("value").alias("value"))
    )
    scored = monthly.join(matches, "query").withColumn("bucket", F.pmod(F.xxhash64("query"), F.lit(salt_buckets)))
    order = [F.col("value").desc(), F.col("query")]
    first = scored.withColumn("r", F.row_number().over(Window.partitionBy("grp", "month", "bucket").orderBy(*order)))
    kept = first.where(F.col("r") <= k).drop("r", "bucket")
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("grp", "month").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("grp", "month", "query", "value", F.col("rank").cast("int"))
