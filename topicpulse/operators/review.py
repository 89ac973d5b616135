"""Reports that help an editor review topics, pages and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.text import word_tokens
from topicpulse.operators.panels import newest_frames
from topicpulse.operators.search import match_queries
from topicpulse.operators.taxonomy import page_term_edges, post_slugs, term_labels
from topicpulse.session import stored


def page_labels(rows: DataFrame, posts: DataFrame, label: str) -> DataFrame:
    """Add each page's slug as ``label``, 'Unknown' for pages without one."""
    slugs = post_slugs(posts).withColumnsRenamed({"post_id": "page_id", "slug": "_slug"})
    return rows.join(slugs, "page_id", "left").withColumn(label, F.coalesce("_slug", F.lit("Unknown"))).drop("_slug")


def page_affinity_report(affinity: DataFrame, posts: DataFrame) -> DataFrame:
    """``(grp, page_id, slug, affinity, rank)``: each group's pages ranked by affinity.

    Affinities that agree to 6 decimals share a rank, and the next rank skips. Pages
    are counted per distinct affinity first, so a group is never sorted page by page.
    """
    rows = affinity.withColumn("_step", F.round("affinity", 6))
    higher = Window.partitionBy("grp").orderBy(F.desc("_step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = rows.groupBy("grp", "_step").agg(F.count("*").alias("_n"))
    ranks = steps.select("grp", "_step", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank"))
    return page_labels(rows.join(ranks, ["grp", "_step"]), posts, "slug").select("grp", "page_id", "slug", "affinity", "rank")


def missed_search_clicks(page_facts: DataFrame, posts: DataFrame) -> DataFrame:
    """``(page_id, month, label, clicks, impressions, expected_clicks)``: the clicks of
    each page beside those that pages at the same positions usually get.

    The usual rate of a place in the search results (the position rounded down)
    is all clicks by all impressions there. Days that lack one of the three
    newest values, or have no impressions, are left out.
    """
    days = newest_frames(page_facts, ("clicks", "impressions", "position")).dropna().where("impressions > 0")
    places = stored(
        days.groupBy("page_id", F.trunc("date", "month").alias("month"), F.floor("position").alias("place"))
        .agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")), "search-places")
    usual = places.groupBy("place").agg((F.sum("clicks") / F.sum("impressions")).alias("rate"))
    months = places.join(usual, "place").groupBy("page_id", "month").agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
        F.sum(F.col("impressions") * F.col("rate")).alias("expected_clicks"))
    return page_labels(months, posts, "label").select("page_id", "month", "label", "clicks", "impressions", "expected_clicks")


def uncovered_search_demand(query_facts: DataFrame, groups: DataFrame) -> DataFrame:
    """``(word, month, queries, impressions, clicks)``: the words of queries that match no group.

    A query counts fully for each of its words, once. Only newest values count; a
    NULL one adds nothing.
    """
    def total(metric: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("metric") == metric, F.col("value"))), F.lit(0.0)).alias(metric)

    newest = (query_facts.where(F.col("metric").isin("impressions", "clicks") & F.col("query").isNotNull())
              .groupBy("query", "metric", "date").agg(F.max_by("value", "seq").alias("value")))
    months = stored(newest.groupBy("query", F.trunc("date", "month").alias("month")).agg(total("impressions"), total("clicks")),
                    "query-months")
    uncovered = months.join(match_queries(months, groups).select("query").distinct(), "query", "left_anti")
    return uncovered.withColumn("word", F.explode(F.array_distinct(word_tokens("query")))).groupBy("word", "month").agg(
        F.count("*").alias("queries"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))


def candidate_topic_terms(scheme: DataFrame, links: DataFrame, membership: DataFrame, term_taxonomy: DataFrame,
                          term_names: DataFrame) -> DataFrame:
    """``(grp, term_id, term, in_group, in_site, lift)``: terms on a group's pages that the group neither
    includes nor excludes. ``lift`` is above 1 where a term is more common in the group than on the site."""
    edges = page_term_edges(links)
    site = edges.groupBy("term_id").agg(F.count("*").alias("in_site"))
    sizes = membership.groupBy("grp").agg(F.count("*").alias("members"))
    used = scheme.select("grp", F.abs("signed_term").alias("term_id")).distinct()
    found = (membership.select("grp", "page_id").join(edges, "page_id").groupBy("grp", "term_id")
             .agg(F.count("*").alias("in_group")).join(used, ["grp", "term_id"], "left_anti"))
    everywhere = links.agg(F.count_distinct("object_id").alias("pages"))
    lift = (F.col("in_group") / F.col("members")) / (F.col("in_site") / F.col("pages"))
    labels = term_labels(term_taxonomy, term_names).select("term_id", "term")
    return (found.join(site, "term_id").join(sizes, "grp").crossJoin(F.broadcast(everywhere)).join(labels, "term_id", "left")
            .select("grp", "term_id", "term", "in_group", "in_site", lift.alias("lift")))
