"""Raw report responses, as the report services return them: one JSON text per file.

The folder is partitioned by what is known of each response besides its text:
``feed=pv/report_date=2023-11-01/landed_at=2023-11-02 19:52:21/file_id=1/<any name>``. Analytics
responses nest their rows under ``reports``, with positional headers; search responses hold
``rows`` directly. Readable responses become landed report rows like any others, and broken ones are
told apart by their whole text, so no row before a break slips through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.session import stored
from topicpulse.sources.reports import SEARCH_COUNTRY, TRAFFIC_COUNTRY
from topicpulse.sources.tables import SEARCH_REPORTS, TRAFFIC_REPORTS

LANDED = "value string, feed string, report_date date, landed_at timestamp_ntz, file_id long"
ANALYTICS_RESPONSE = """reports array<struct<
    columnHeader: struct<dimensions: array<string>, metricHeader: struct<metricHeaderEntries: array<struct<name: string>>>>,
    data: struct<rows: array<struct<dimensions: array<string>, metrics: array<struct<values: array<string>>>>>>>>"""
SEARCH_RESPONSE = "rows array<struct<keys: array<string>, clicks: double, ctr: double, impressions: double, position: double>>"
_LANDING = ("file_id", "feed", "report_date", "landed_at")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """``(value, feed, report_date, landed_at, file_id)``: the text of every file and where it belongs."""
    return spark.read.schema(LANDED).text(folder, wholetext=True)


def _parsed(responses: DataFrame, schema: str) -> DataFrame:
    """Responses with their content as ``body``; ``body.broken`` is the text of those that aren't whole JSON."""
    return responses.withColumn("body", F.from_json("value", f"{schema}, broken string", {"columnNameOfCorruptRecord": "broken"}))


def _with_fault(parsed: DataFrame, rows: Column) -> DataFrame:
    unreadable = F.col("body").isNull() | F.col("body.broken").isNotNull()
    fault = F.when(unreadable, "unreadable").when(F.coalesce(F.size(rows), F.lit(0)) <= 0, "no_rows")
    return parsed.select(*_LANDING, rows.alias("rows"), fault.alias("fault"))


def report_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Landed traffic rows, landed search rows, and the responses that gave none.

    The first two have the columns of the tables of landed reports; ``row_no`` is the position in
    the response. The last is ``(file_id, feed, report_date, landed_at, fault)``, where the fault is
    ``unreadable`` (no whole JSON text) or ``no_rows``. The services select the country, so all rows
    are of the tracked one.
    """
    search_feed = F.col("feed").isin("sp", "st")
    per_report = F.transform("body.reports", lambda r: F.transform(r["data"]["rows"], lambda row: F.struct(
        r["columnHeader"]["dimensions"].alias("dimension_names"), row["dimensions"].alias("dimensions"),
        r["columnHeader"]["metricHeader"]["metricHeaderEntries"]["name"].alias("metric_names"), row["metrics"]["values"].alias("metric_values"))))
    # A report without rows doesn't take away those of the others.
    analytics = _with_fault(_parsed(responses.where(~search_feed), ANALYTICS_RESPONSE), F.flatten(F.filter(per_report, lambda rows: rows.isNotNull())))
    search = _with_fault(_parsed(responses.where(search_feed), SEARCH_RESPONSE), F.col("body.rows"))
    # Saved here, every text is read and parsed once for its rows and its fault.
    analytics, search = stored(analytics, "analytics-responses"), stored(search, "search-responses")

    def landed(found: DataFrame, country: str, columns: list[str]) -> DataFrame:
        rows = found.where("fault is null").select(*_LANDING, F.posexplode("rows").alias("row_no", "row"))
        return rows.select(*_LANDING, "row_no", "row.*", F.lit(country).alias("country")).select(*columns)

    faults = [found.where("fault is not null").select(*_LANDING, "fault") for found in (analytics, search)]
    return landed(analytics, TRAFFIC_COUNTRY, TRAFFIC_REPORTS.names), landed(search, SEARCH_COUNTRY, SEARCH_REPORTS.names), faults[0].unionByName(faults[1])


def land_responses(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``report_rows`` of a folder: traffic rows, search rows and the quarantine of faulty responses, which is saved as a table of its own."""
    traffic, search, faulty = report_rows(read_responses(spark, folder))
    return traffic, search, stored(faulty, "faulty-responses")
