"""Keep the fact tables complete: find missing days, load them from landed
reports, append them as facts and compact.

The gap scan is one distinct (metric, date) aggregate per fact table, anti-joined
against calendar x feed metrics; both sides are bounded by days x metrics, so the
pairs to load are broadcast into a semi-join with the landed rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicpulse.functions.calendar import days_between
from topicpulse.operators.facts import FEED_METRICS, PAGE_KEY, QUERY_KEY, newest_rows
from topicpulse.operators.ingest import assign_seq, drop_landed_copies, landed_page_rows, landed_query_rows, landing_offsets
from topicpulse.session import checkpointed, stored
from topicpulse.sources.fact_table import FactTable, months_of
from topicpulse.sources.responses import land_responses
from topicpulse.sources.tables import PAGE_FACTS, QUERY_FACTS

MODES = ("SYNC", "PULL")
# Gaps older than this many days are not reloaded in SYNC mode (None: any age).
RETENTION_DAYS: dict[str, int | None] = {"pv": None, "ev": 800, "sp": 540, "st": 540}
QUERY_FEEDS = ("st",)


def feed_metrics(spark: SparkSession) -> DataFrame:
    """``(feed, table, metric)`` for the four report feeds."""
    rows = [(feed, "query" if feed in QUERY_FEEDS else "page", m) for feed, ms in FEED_METRICS.items() for m in ms]
    return spark.createDataFrame(rows, "feed string, table string, metric string")


def missing_dates(page_facts: DataFrame, query_facts: DataFrame, as_of: dt.date | str, mode: str = "SYNC",
                  start: dt.date | int | None = None) -> DataFrame:
    """``(feed, date)`` pairs a sync must load.

    Candidate days run from ``start`` to ``as_of``. ``start`` is a date or a number
    of days before ``as_of``; by default it is the earliest page-fact date, so a
    first load into empty tables has to name one. In SYNC
    mode a pair is missing if some metric of the feed has no row on that day
    (one row of any page or query, NULL value included, makes it present), and
    gaps at or beyond the feed's retention age are skipped. PULL loads every day.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; use one of {MODES}")
    spark = page_facts.sparkSession
    as_of_col = F.to_date(F.lit(str(as_of)))
    last = dt.date.fromisoformat(str(as_of))
    if start is None:
        first = page_facts.agg(F.min("date")).first()[0]
    else:
        first = last - dt.timedelta(days=start) if isinstance(start, int) else start
    days = days_between(spark, first, last).select("date")
    wanted = F.broadcast(feed_metrics(spark)).crossJoin(F.broadcast(days))
    if mode == "PULL":
        pairs = wanted.select("feed", "date").distinct()
    else:
        present = (
            page_facts.select(F.lit("page").alias("table"), "metric", "date").distinct()
            .unionByName(query_facts.select(F.lit("query").alias("table"), "metric", "date").distinct())
        )
        pairs = wanted.join(present, ["table", "metric", "date"], "left_anti").select("feed", "date").distinct()
        age = F.datediff(as_of_col, F.col("date"))
        keep = F.lit(False)
        for feed, limit in RETENTION_DAYS.items():
            keep = keep | ((F.col("feed") == feed) & (F.lit(True) if limit is None else age < limit))
        pairs = pairs.where(keep)
    return pairs


def _table(spark: SparkSession, path: str, schema: T.StructType, key: tuple[str, ...], first_rows: DataFrame | None) -> FactTable:
    table = FactTable(spark, path, schema, key)
    # Adding nothing makes a new table exist and leaves an old one as it is.
    table.append(spark.createDataFrame([], schema) if first_rows is None else first_rows)
    return table


def page_table(spark: SparkSession, root: str, first_rows: DataFrame | None = None) -> FactTable:
    """The page facts under ``root``; ``first_rows`` are added to them, as when an older table moves in."""
    return _table(spark, f"{root.rstrip('/')}/page_facts", PAGE_FACTS, PAGE_KEY, first_rows)


def query_table(spark: SparkSession, root: str, first_rows: DataFrame | None = None) -> FactTable:
    """The query facts under ``root``, like ``page_table``."""
    return _table(spark, f"{root.rstrip('/')}/query_facts", QUERY_FACTS, QUERY_KEY, first_rows)


def append_landed(pages: FactTable | None, queries: FactTable | None, traffic: DataFrame | None, search: DataFrame, posts: DataFrame | None) -> dict[str, int]:
    """Append landed rows to one or both fact tables, above every stored version; returns the numbers of rows appended."""
    offsets = landing_offsets(*(landed for landed in (traffic, search) if landed is not None))
    added = {}
    if pages is not None:
        added["pages_added"] = pages.append(assign_seq(landed_page_rows(traffic, search, posts, offsets), offsets, pages.max_seq()))
    if queries is not None:
        added["queries_added"] = queries.append(assign_seq(landed_query_rows(search, offsets), offsets, queries.max_seq()))
    return added


def merge_landed(pages: FactTable, queries: FactTable, traffic: DataFrame, search: DataFrame, posts: DataFrame, months: list[dt.date]) -> dict[str, int]:
    """Load landed rows of ``months`` above every stored version and leave one row per key there; returns the numbers of facts loaded.

    Copies of a landed row get the same version, so they need not be removed before.
    """
    if not months:
        return {"pages_added": 0, "queries_added": 0}
    offsets = landing_offsets(traffic, search)
    tops = pages.max_seq(), queries.max_seq()
    return {
        "pages_added": pages.merge(assign_seq(landed_page_rows(traffic, search, posts, offsets), offsets, tops[0]), months, tops[0]),
        "queries_added": queries.merge(assign_seq(landed_query_rows(search, offsets), offsets, tops[1]), months, tops[1]),
    }


def rows_of_days(landed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Landed rows of the given (feed, date) pairs.

    The first and last date also go into a plain filter, which reaches the
    Parquet scan, so a sync of a few days reads and shuffles only those.
    """
    first, last = pairs.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return landed.where(F.lit(False))
    near = landed.where(F.col("report_date").between(F.lit(first.isoformat()).cast("date"), F.lit(last.isoformat()).cast("date")))
    return near.join(F.broadcast(pairs.withColumnRenamed("date", "report_date")), ["feed", "report_date"], "left_semi")


def sync_facts(pages: FactTable, queries: FactTable, traffic: DataFrame, search: DataFrame, posts: DataFrame,
               as_of: dt.date | str, mode: str = "SYNC", start: dt.date | int | None = None) -> dict[str, int]:
    """Fill the missing (feed, date) pairs from landed rows, leaving one row per key in the months they lie in.

    Landed rows for days already present are ignored; exact copies of landed
    files count once. Reruns, and runs restarted after a stop between two steps,
    load nothing more: the gap scan reads the tables as they are.
    Returns the numbers of facts loaded.
    """
    # The gap list is bounded by days x feeds; saving it fixes the pairs that both tables load.
    missing = checkpointed(missing_dates(pages.rows(), queries.rows(), as_of, mode, start))
    traffic, search = (rows_of_days(rows, missing) for rows in (traffic, search))
    return merge_landed(pages, queries, traffic, search, posts, months_of(missing))


def load_responses(pages: FactTable, queries: FactTable, folder: str, posts: DataFrame) -> DataFrame:
    """Load the facts in a folder of raw responses, leaving one row per key in their months; returns the saved list of faulty responses."""
    traffic, search, faulty = land_responses(pages.spark, folder)
    merge_landed(pages, queries, traffic, search, posts,
                 months_of(traffic.select("report_date").unionByName(search.select("report_date")), "report_date"))
    return faulty


def reload_days(pages: FactTable, queries: FactTable, traffic: DataFrame, search: DataFrame, posts: DataFrame,
                first: dt.date, last: dt.date) -> DataFrame:
    """Load all landed rows of the days from ``first`` to ``last`` again, over whatever is stored.

    Returns one row per key loaded: ``(table_name, page_id, query, metric, date, old_value, new_value, change)``,
    where ``change`` is 'added', 'same' or 'restated'. Facts of other days stay as they are.
    """
    traffic, search = (stored(drop_landed_copies(rows.where(F.col("report_date").between(F.lit(first), F.lit(last)))), "landed-once") for rows in (traffic, search))
    months = sorted({(first + dt.timedelta(days=i)).replace(day=1) for i in range((last - first).days + 1)})
    days = F.col("date").between(F.lit(first), F.lit(last))

    def of_days(table: FactTable) -> DataFrame:
        """The newest facts of the days with their versions, saved before the table changes again."""
        return stored(newest_rows(table.rows(months).where(days), table.key), "reloaded-days")

    tables = {"page_facts": pages, "query_facts": queries}
    before, tops = {name: of_days(table) for name, table in tables.items()}, {name: table.max_seq() for name, table in tables.items()}
    append_landed(pages, queries, traffic, search, posts)

    def changes(name: str, table: FactTable) -> DataFrame:
        table.compact(months, (first, last))
        after = of_days(table).where(F.col("seq") > tops[name]).withColumnRenamed("value", "new_value")
        old = before[name].select(*[F.col(k).alias(f"_{k}") for k in table.key], F.col("value").alias("old_value"), F.lit(True).alias("known"))
        # A NULL query is a key like any other.
        compared = after.join(old, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in table.key], "left")
        change = F.when(F.col("known").isNull(), "added").when(F.col("old_value").eqNullSafe(F.col("new_value")), "same").otherwise("restated")
        page_id, query = (F.col(k) if k in table.key else F.lit(None).cast(kind) for k, kind in (("page_id", "bigint"), ("query", "string")))
        return compared.select(F.lit(name).alias("table_name"), page_id.alias("page_id"), query.alias("query"), "metric", "date",
                               "old_value", "new_value", change.alias("change"))

    return changes("page_facts", pages).unionByName(changes("query_facts", queries))


def dedup_report(spark: SparkSession, tables: dict[str, FactTable]) -> DataFrame:
    """Compact each table and report ``(table_name, rows_before, rows_after, removed)``."""
    rows = []
    for name, table in tables.items():
        before = table.rows().count()
        table.compact()
        after = table.rows().count()
        rows.append((name, before, after, before - after))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, removed long")
