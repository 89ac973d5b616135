"""Ingest landed traffic report rows continuously as files arrive.

The landing folder is read as a file stream with a declared schema. Each
micro-batch turns pageview and scroll rows into page facts, keeps the winning
landed row per fact key within the batch (latest landed_at, then file_id, then
row_no) and appends them to a fact table whose newest row per key is decided
by that same landing order. The stream's checkpoint records which files are
done, so nothing is lost; a batch replayed after a restart appends identical
rows again, which newest-wins reads and the next compaction absorb, so
nothing is doubled either.

Every few batches, and when an ``availableNow`` run ends, the months touched since
are compacted to one row per key. Late rows for old dates are accepted at any age.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from topicpulse.operators.ingest import LANDING_ORDER, landed_page_rows, winning_rows
from topicpulse.sources.fact_table import FactTable, months_of
from topicpulse.sources.tables import TRAFFIC_REPORTS

STREAM_FACTS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("metric", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("value", T.DoubleType()),
    T.StructField("landed_at", T.TimestampNTZType()), T.StructField("file_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
])
FACT_KEY = ["page_id", "metric", "date"]
# Compact the fact store after this many micro-batches.
COMPACT_EVERY = 20


def fact_table(spark: SparkSession, facts_dir: str) -> FactTable:
    """The streamed page facts: newest per key by landing order."""
    return FactTable(spark, facts_dir, STREAM_FACTS, tuple(FACT_KEY), LANDING_ORDER)


def traffic_facts(rows: DataFrame, posts: DataFrame) -> DataFrame:
    """Page facts of landed traffic rows with their landing order columns:
    pageview rows give seven metrics, second-screen scroll rows ``scroll_events``."""
    return landed_page_rows(rows, None, posts).select(*STREAM_FACTS.fieldNames())


def run_report_stream(spark: SparkSession, landing: str, posts: DataFrame, facts_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      compact_every: int = COMPACT_EVERY):
    """Start (or resume) the ingest stream from ``landing`` into ``facts_dir``.

    ``landing`` is a folder or a glob of landed Parquet files (a single file
    must be given as a glob). With ``available_now`` the query processes every
    file present, compacts and stops; otherwise it keeps running and the handle
    is returned for the caller to manage.
    """
    reader = spark.readStream.schema(TRAFFIC_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    landed = reader.parquet(landing)
    table = fact_table(spark, facts_dir)
    touched: set[dt.date] = set()

    def compact() -> None:
        table.compact(sorted(touched))
        touched.clear()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.append(winning_rows(traffic_facts(batch, posts), FACT_KEY, LANDING_ORDER))
        touched.update(months_of(batch, "report_date"))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact()

    writer = landed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        compact()
    return query


def stream_facts(spark: SparkSession, facts_dir: str) -> DataFrame:
    """``(page_id, metric, date, value)``: the winning landed value of every key so far."""
    return fact_table(spark, facts_dir).newest().select(*FACT_KEY, "value")
