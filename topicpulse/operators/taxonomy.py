"""Topic groups over the CMS page-term graph.

The page-term graph stays a sparse edge table ``(page_id, term_id)``; groups are
resolved by equi-joins of that table with the small parsed scheme.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.joins import broadcast_if_small
from topicpulse.functions.text import slug_of
from topicpulse.sources.scheme import TOP_LEVEL


def page_term_edges(links: DataFrame) -> DataFrame:
    """Distinct ``(page_id, term_id)`` pairs of the CMS links (``term_id`` is the
    term-taxonomy id that schemes use)."""
    return links.select(
        F.col("object_id").alias("page_id"), F.col("term_taxonomy_id").alias("term_id")
    ).distinct()


def page_term_lists(links: DataFrame) -> DataFrame:
    """Each page's distinct term ids, ascending, joined by ',' with their count."""
    terms = F.sort_array(F.collect_set("term_taxonomy_id"))
    return (
        links.groupBy(F.col("object_id").alias("page_id"))
        .agg(terms.alias("ids"))
        .select(
            "page_id",
            F.array_join(F.transform("ids", lambda t: t.cast("string")), ",").alias("terms"),
            F.size("ids").cast("int").alias("n_terms"),
        )
    )


def scheme_groups(scheme: DataFrame) -> DataFrame:
    """One row per group: ``grp, master, ordinal, leaf``."""
    return (
        scheme.select("grp", "master", "ordinal")
        .distinct()
        .withColumn("leaf", F.col("master") != F.lit(TOP_LEVEL))
    )


def _includes(scheme: DataFrame) -> DataFrame:
    return scheme.where(F.col("signed_term") > 0).select("grp", "master", F.col("signed_term").alias("term_id")).distinct()


def _excludes(scheme: DataFrame) -> DataFrame:
    return scheme.where(F.col("signed_term") < 0).select("grp", (-F.col("signed_term")).alias("term_id")).distinct()


def tracked_terms(scheme: DataFrame) -> DataFrame:
    """Terms that some group includes."""
    return _includes(scheme).select("term_id").distinct()


def pinned_groups(scheme: DataFrame) -> DataFrame:
    """``(grp, pinned)`` for every group: pinned if it includes a term that a
    top-level group includes (so every top-level group with terms is pinned)."""
    inc = _includes(scheme)
    top_terms = inc.where(F.col("master") == TOP_LEVEL).select("term_id").distinct()
    pinned = inc.join(top_terms, "term_id", "left_semi").select("grp").distinct()
    return (
        scheme.select("grp")
        .distinct()
        .join(pinned.withColumn("pinned", F.lit(True)), "grp", "left")
        .select("grp", F.coalesce("pinned", F.lit(False)).alias("pinned"))
    )


def master_term_groups(scheme: DataFrame) -> DataFrame:
    """For each master M and term t included by one of M's groups, every group of
    the whole scheme that includes t, with its pinned flag."""
    inc = _includes(scheme)
    by_master = inc.select("master", "term_id").distinct()
    includers = inc.select("term_id", "grp")
    return (
        by_master.join(includers, "term_id")
        .join(pinned_groups(scheme), "grp")
        .select("master", "term_id", "grp", "pinned")
        .distinct()
    )


def tracked_edges(scheme: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct ``(term_id, page_id)`` edges whose term some group includes."""
    edges = links.select(F.col("term_taxonomy_id").alias("term_id"), F.col("object_id").alias("page_id"))
    return edges.join(tracked_terms(scheme), "term_id", "left_semi").distinct()


def group_membership(scheme: DataFrame, links: DataFrame, exclude_untracked: bool = False) -> DataFrame:
    """Member pages of every group.

    Members of g are the pages carrying any term g includes, minus the pages
    carrying a term g excludes. By default an excluded term only has an effect
    if some group includes it (it must be a tracked term); with
    ``exclude_untracked`` every exclusion applies. Rows carry the group's
    master, ``leaf`` (master is not ``MASTER``) and ``pinned``; the two flags are
    independent.
    """
    edges = tracked_edges(scheme, links)
    inc_pages = edges.join(_includes(scheme).select("term_id", "grp"), "term_id").select("grp", "page_id")
    if exclude_untracked:
        all_edges = links.select(F.col("term_taxonomy_id").alias("term_id"), F.col("object_id").alias("page_id"))
        exc_pages = all_edges.join(_excludes(scheme), "term_id").select("grp", "page_id")
    else:
        exc_pages = edges.join(_excludes(scheme), "term_id").select("grp", "page_id")
    members = inc_pages.distinct().join(exc_pages, ["grp", "page_id"], "left_anti")
    info = scheme_groups(scheme).join(pinned_groups(scheme), "grp").select("grp", "master", "leaf", "pinned")
    return members.join(info, "grp").select("grp", "page_id", "master", "leaf", "pinned")


def tracked_pages(membership: DataFrame) -> DataFrame:
    """Distinct pages that belong to at least one group."""
    return membership.select("page_id").distinct()


def self_membership(scheme: DataFrame) -> DataFrame:
    """Each group as its own only member, weight 1, so group-level series can
    reuse the page-level totals and shares."""
    return scheme_groups(scheme).select(
        "grp", F.col("grp").alias("series"), "master", F.lit(1.0).alias("weight")
    )


def scheme_summary(scheme: DataFrame, membership: DataFrame, page_labels: DataFrame | None = None) -> DataFrame:
    """Per group: master, ordinal, member count and the number of groups sharing
    its master. With ``page_labels (id, label)`` each group also lists its
    members' labels, sorted (a list per group, as long as the group)."""
    groups = scheme_groups(scheme)
    sizes = membership.groupBy("grp").agg(F.count("page_id").alias("n_pages"))
    siblings = groups.groupBy("master").agg(F.count("grp").alias("n_groups"))
    out = (
        groups.join(sizes, "grp", "left")
        .join(siblings, "master")
        .select("grp", "master", "ordinal", F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
                F.col("n_groups").cast("bigint"))
    )
    if page_labels is None:
        return out
    labelled = (
        membership.select("grp", "page_id")
        .join(page_labels.select(F.col("id").alias("page_id"), "label"), "page_id", "left")
        .groupBy("grp")
        .agg(F.array_sort(F.collect_list(F.coalesce("label", F.lit("Unknown")))).alias("pages"))
    )
    return out.join(labelled, "grp", "left")


def term_labels(term_taxonomy: DataFrame, term_names: DataFrame) -> DataFrame:
    """``(term_id, term, taxonomy)`` keyed by term-taxonomy id, names reached
    through the taxonomy row's ``term_id``."""
    return term_taxonomy.join(term_names, "term_id", "left").select(
        F.col("term_taxonomy_id").alias("term_id"), F.col("name").alias("term"), "taxonomy"
    )


def post_slugs(posts: DataFrame) -> DataFrame:
    """``(post_id, slug)`` of every post; the slug may be NULL."""
    return posts.select("post_id", slug_of("permalink").alias("slug"))


def label_pages_terms(posts: DataFrame, links: DataFrame, term_taxonomy: DataFrame, term_names: DataFrame) -> DataFrame:
    """Labels for output: pages get their slug (``Unknown`` if none), terms their
    name and taxonomy."""
    page_ids = posts.select(F.col("post_id").alias("id")).union(links.select(F.col("object_id").alias("id"))).distinct()
    pages = page_ids.join(post_slugs(posts).withColumnRenamed("post_id", "id"), "id", "left").select(
        F.lit("page").alias("kind"), "id", F.coalesce("slug", F.lit("Unknown")).alias("label"),
        F.lit(None).cast("string").alias("taxonomy"),
    )
    term_ids = (
        term_taxonomy.select(F.col("term_taxonomy_id").alias("id"))
        .union(links.select(F.col("term_taxonomy_id").alias("id")))
        .distinct()
    )
    labels = term_labels(term_taxonomy, term_names).withColumnRenamed("term_id", "id")
    terms = term_ids.join(broadcast_if_small(labels), "id", "left").select(
        F.lit("term").alias("kind"), "id", F.col("term").alias("label"), "taxonomy"
    )
    return pages.unionByName(terms)


def pages_for_terms(links: DataFrame, wanted_terms: DataFrame) -> DataFrame:
    """Distinct ``(term_id, page_id)`` for the term-taxonomy ids in ``wanted_terms.term_id``."""
    edges = links.select(F.col("term_taxonomy_id").alias("term_id"), F.col("object_id").alias("page_id"))
    return edges.join(wanted_terms.select("term_id").distinct(), "term_id", "left_semi").distinct()


def terms_named(term_taxonomy: DataFrame, term_names: DataFrame, name: str, taxonomy: str | None = None) -> DataFrame:
    """Term-taxonomy ids whose term name equals ``name`` exactly (and taxonomy, if given)."""
    labels = term_labels(term_taxonomy, term_names).where(F.col("term") == name)
    if taxonomy is not None:
        labels = labels.where(F.col("taxonomy") == taxonomy)
    return labels.select("term_id")


def terms_for_pages(links: DataFrame, term_taxonomy: DataFrame, term_names: DataFrame, page_ids: list[int]) -> DataFrame:
    """The distinct terms on the given pages, with their names and taxonomies."""
    edges = links.where(F.col("object_id").isin(page_ids)).select(
        F.col("object_id").alias("page_id"), F.col("term_taxonomy_id").alias("term_id")
    ).distinct()
    return edges.join(term_labels(term_taxonomy, term_names), "term_id", "left").select(
        "page_id", "term_id", "term", "taxonomy"
    )
