"""Turn landed report rows into long-form facts.

Page-level rows are keyed to pages through post slugs with an equi-join; the
slug dimension has one row per slug. Landed rows get fact versions (``seq``)
that rise with (landed_at, file_id, row_no), from the row counts of the landed files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.operators.facts import FEED_METRICS
from topicpulse.operators.taxonomy import post_slugs
from topicpulse.session import stored
from topicpulse.sources import reports

# Longest stored query text, in characters.
MAX_QUERY_CHARS = 250
# Order in which landed rows receive rising versions.
LANDING_ORDER = ("landed_at", "file_id", "row_no")
METRICS = tuple(dict.fromkeys(m for metrics in FEED_METRICS.values() for m in metrics))


def slug_dimension(posts: DataFrame) -> DataFrame:
    """``(slug, page_id)``: one row per non-NULL slug; a shared slug maps to the largest post id."""
    return (
        post_slugs(posts)
        .where(F.col("slug").isNotNull())
        .groupBy("slug")
        .agg(F.max("post_id").alias("page_id"))
    )


def resolve_page_ids(rows: DataFrame, posts: DataFrame, slug_col: str = "slug") -> DataFrame:
    """Add ``page_id`` by exact, case-sensitive slug match; rows with a NULL slug,
    no match or a page id <= 0 are dropped.

    The slugs are saved first, so the planner knows their size: small ones are broadcast,
    otherwise the join shuffles on the slug and adaptive execution splits hot slugs.
    """
    return _with_page_ids(rows, _page_slugs(posts), slug_col)


def _page_slugs(posts: DataFrame) -> DataFrame:
    return stored(slug_dimension(posts).where(F.col("page_id") > 0), "page-slugs")


def _with_page_ids(rows: DataFrame, pages: DataFrame, slug_col: str = "slug") -> DataFrame:
    # No page has an empty slug. A key that can't be NULL keeps Spark from working out slugs a second time to filter the scan.
    return rows.withColumn(slug_col, F.coalesce(slug_col, F.lit(""))).join(pages.withColumnRenamed("slug", slug_col), slug_col)


def _by_metric(rows: DataFrame, feed: str, name: str, offsets: DataFrame | None) -> DataFrame:
    """One row per metric of ``feed``. With ``offsets``, a landed row meets them once, before it becomes several."""
    ids = ["feed", "file_id", "row_no", "landed_at", name, "date"]
    if offsets is not None:
        rows, ids = rows.join(offsets, ["landed_at", "file_id"]), [*ids, "offset"]
    return rows.unpivot(ids, list(FEED_METRICS[feed]), "metric", "value").select(*ids[:5], "metric", "date", "value", *ids[6:])


def landed_page_rows(traffic: DataFrame, search: DataFrame | None, posts: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """``(feed, file_id, row_no, landed_at, page_id, metric, date, value)`` of all
    landed page-level values of resolved pages: seven pageview metrics, scroll
    events and the four page-level search metrics (without ``search``: none of these).
    With ``offsets`` from ``landing_offsets`` there is an ``offset`` too, for ``assign_seq``."""
    pages = _page_slugs(posts)

    def metrics_of(rows: DataFrame, feed: str, slug: str = "slug") -> DataFrame:
        # Pages are looked up once per landed row, before it becomes a row per metric.
        return _by_metric(_with_page_ids(rows, pages, slug).withColumn("feed", F.lit(feed)), feed, "page_id", offsets)

    found = (metrics_of(reports.load_pageviews(traffic, keep_landing=True), "pv")
             .unionByName(metrics_of(reports.load_scroll_events(traffic, keep_landing=True), "ev")))
    if search is None:
        return found
    return found.unionByName(metrics_of(reports.load_search_reports(search, keep_landing=True).where(F.col("feed") == "sp"), "sp", "key_slug"))


def landed_query_rows(search: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """``(feed, file_id, row_no, landed_at, query, metric, date, value)`` of query-level
    search rows that pass the volume rule; queries are slugged and cut to 250
    characters (empty becomes NULL). ``offsets`` as in ``landed_page_rows``."""
    st = reports.load_search_reports(search, keep_landing=True).where(
        (F.col("feed") == "st") & reports.volume_ok()
    )
    query = F.nullif(F.substring(F.col("key_slug"), 1, MAX_QUERY_CHARS), F.lit(""))
    return _by_metric(st.withColumn("query", query), "st", "query", offsets)


def landing_offsets(*landed: DataFrame) -> DataFrame:
    """``(landed_at, file_id, offset)``: the versions taken up by all files that landed before.

    Files are counted by day first, so what is summed in one task has a row per day.
    """
    rows = reduce(DataFrame.unionByName, [df.select("landed_at", "file_id", "row_no") for df in landed])
    files = rows.groupBy("landed_at", "file_id").agg(((F.max("row_no") + 1) * len(METRICS)).cast("long").alias("size")).withColumn("day", F.to_date("landed_at"))
    in_day = Window.partitionBy("day").orderBy("landed_at", "file_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = files.groupBy("day").agg(F.sum("size").alias("day_size")).withColumn("before", F.coalesce(F.sum("day_size").over(earlier), F.lit(0)))
    placed = files.withColumn("upto", F.sum("size").over(in_day)).join(days, "day")
    return stored(placed.select("landed_at", "file_id", (F.col("before") + F.col("upto") - F.col("size")).alias("offset")), "landing-offsets")


def assign_seq(rows: DataFrame, offsets: DataFrame, base: int) -> DataFrame:
    """Add ``seq`` values above ``base`` that rise with (landed_at, file_id, row_no), without sorting the rows.

    ``offsets`` come from ``landing_offsets`` of all the landed reports behind ``rows``. Values are
    unique but for copies of a landed row, and not dense.
    """
    metric = F.array_position(F.array(*map(F.lit, METRICS)), F.col("metric"))
    placed = rows if "offset" in rows.columns else rows.join(offsets, ["landed_at", "file_id"])
    return placed.withColumn("seq", F.lit(base) + F.col("offset") + F.col("row_no") * len(METRICS) + metric).drop("offset")


def winning_rows(rows: DataFrame, key: list[str], order: tuple[str, ...] = LANDING_ORDER) -> DataFrame:
    """The landed row that wins each key: latest landed_at, then largest file_id, then row_no."""
    rank = F.struct(*[F.col(c) for c in order])
    rest = [c for c in rows.columns if c not in key]
    picked = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), rank).alias("_row"))
    return picked.select(*key, "_row.*")


def drop_landed_copies(rows: DataFrame) -> DataFrame:
    """Keep one copy of rows landed twice: rows equal in (file_id, row_no) are copies."""
    return rows.dropDuplicates(["file_id", "row_no"])

