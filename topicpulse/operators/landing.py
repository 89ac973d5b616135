"""What became of every landed report row on its way to the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.joins import broadcast_if_small
from topicpulse.functions.text import slug_of
from topicpulse.operators.ingest import MAX_QUERY_CHARS, slug_dimension
from topicpulse.session import stored
from topicpulse.sources import reports


def _landed(traffic: DataFrame, search: DataFrame) -> DataFrame:
    """The few values of each landed row that decide its fate, one row per (file_id, row_no)
    with the number of its copies."""
    row = ["feed", "report_date", "landed_at", "file_id", "row_no"]
    event = F.col("feed") == "ev"
    label = reports.value_by_name(F.col("dimension_names"), F.col("dimensions"), reports.EVENT_LABEL)
    visits = traffic.select(
        *row, (F.col("country") == reports.TRAFFIC_COUNTRY).alias("home"),
        (~event | label.startswith(reports.SCROLL_PREFIX)).alias("event_ok"), F.lit(True).alias("volume_ok"),
        slug_of(F.when(event, label).otherwise(F.try_element_at("dimensions", F.lit(1)))).alias("slug"))
    searches = search.select(
        *row, (F.col("country") == reports.SEARCH_COUNTRY).alias("home"), F.lit(True).alias("event_ok"),
        reports.volume_ok().alias("volume_ok"), slug_of(F.try_element_at("keys", F.lit(1))).alias("slug"))

    def once(rows: DataFrame) -> DataFrame:
        values = F.struct(*[c for c in rows.columns if c not in ("file_id", "row_no")])
        return rows.groupBy("file_id", "row_no").agg((F.count("*") - 1).alias("copies"), F.any_value(values).alias("_row")).select(
            "file_id", "row_no", "copies", "_row.*")

    return once(visits).unionByName(once(searches))


def landing_audit(traffic: DataFrame, search: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts ``(feed, report_date, fate, n)`` of all landed rows, and the saved rows that found no page.

    Fates, the first that fits: ``copy`` (landed before), ``country``, ``event`` (no second-screen
    scroll), ``volume`` (too few clicks or impressions), ``no_slug``, ``no_page``, ``superseded`` (a later row
    has the same feed, day and page or query) and ``stored``.
    """
    query_row = F.col("feed") == "st"
    early = (F.when(~F.coalesce("home", F.lit(False)), "country").when(~F.coalesce("event_ok", F.lit(False)), "event")
             .when(~F.coalesce("volume_ok", F.lit(False)), "volume").when(~query_row & F.col("slug").isNull(), "no_slug"))
    landed = stored(_landed(traffic, search).withColumn("fate", early), "landed-rows")
    day = ["feed", "report_date"]

    going = landed.where(F.col("fate").isNull())
    pages = slug_dimension(posts).where(F.col("page_id") > 0)
    placed = going.where(~query_row).join(broadcast_if_small(pages), "slug", "left")
    lost = placed.where(F.col("page_id").isNull()).withColumn("fate", F.lit("no_page"))
    columns = [*day, "landed_at", "file_id", "row_no", "slug", "fate"]
    quarantine = stored(landed.where("fate = 'no_slug'").select(columns).unionByName(lost.select(columns)), "quarantine")

    # Of the rows with one key exactly one is stored, so counting them is enough.
    per_page = placed.where(F.col("page_id").isNotNull()).groupBy(*day, "page_id").count()
    query = F.nullif(F.substring("slug", 1, MAX_QUERY_CHARS), F.lit(""))
    per_query = going.where(query_row).groupBy(*day, query.alias("query")).count()
    keys = per_page.select(*day, "count").unionByName(per_query.select(*day, "count"))

    def counted(rows: DataFrame, fate: str, n: F.Column) -> DataFrame:
        return rows.groupBy(*day).agg(F.sum(n).alias("n")).select(*day, F.lit(fate).alias("fate"), "n")

    parts = [
        counted(landed, "copy", F.col("copies")),
        landed.where("fate != 'no_slug'").groupBy(*day, "fate").agg(F.count("*").alias("n")),
        quarantine.groupBy(*day, "fate").agg(F.count("*").alias("n")),
        counted(keys, "superseded", F.col("count") - 1),
        counted(keys, "stored", F.lit(1)),
    ]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return counts.where("n > 0"), quarantine
