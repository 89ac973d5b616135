"""Fact tables kept as Parquet, one folder per calendar month.

New facts are appended to their months, so a fact may have several rows; the newest one
counts. Compaction replaces chosen months by their newest rows with Spark's dynamic
partition overwrite, and other months are neither read nor written. Spark replaces a month only after all
rows are written elsewhere, so it may be read by the same job. One job writes at a time.

Spark moves finished files into place one by one. If a job is stopped in just that moment,
load the days again with the sync's PULL mode; months being replaced are then still complete in the
table's hidden staging folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicpulse.operators.facts import newest_rows


def month_of(date: str | Column) -> Column:
    return F.trunc(date, "month")


def months_of(rows: DataFrame, date: str = "date") -> list[dt.date]:
    """The months that rows belong to, one value for each month of the data."""
    return sorted(r[0] for r in rows.select(month_of(date)).distinct().collect() if r[0])


class FactTable:
    """A long-form table ``(<order columns>, <key columns>, value)``; the row with the largest order counts."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: tuple[str, ...], order: tuple[str, ...] = ("seq",)):
        self.spark, self.path, self.schema, self.key, self.order = spark, path, schema, tuple(key), tuple(order)

    def rows(self, months: list[dt.date] | None = None) -> DataFrame:
        """All stored rows, or those of some months, which are then the only folders read."""
        try:
            found = self.spark.read.schema(T.StructType([*self.schema, T.StructField("month", T.DateType())])).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)
        return (found if months is None else found.where(F.col("month").isin(months))).drop("month")

    def newest(self) -> DataFrame:
        """One row per key with its newest value (NULL included), without the order columns."""
        return self._newest(self.rows()).drop(*self.order)

    def _newest(self, rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
        """The newest row of every key. ``within`` names columns that follow from the key and by which rows are dealt out already."""
        if len(self.order) > 1:
            return newest_rows(rows, (*within, *self.key), self.order)
        # Plain numbers are combined in a hash table, without a sort.
        order = self.order[0]
        return rows.groupBy(*within, *self.key).agg(F.max(order).alias(order), F.max_by("value", order).alias("value")).select(*within, *self.schema.names)

    def max_seq(self) -> int:
        """The largest stored ``seq``, or 0; reads that column only."""
        return self.rows().agg(F.max("seq")).first()[0] or 0

    def _write(self, by_month: DataFrame, mode: str, counted: Column) -> int:
        written = Observation()
        (by_month.observe(written, F.count_if(counted).alias("rows")).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(self.path))
        return written.get["rows"]

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rows with whole months brought together, and large ones split again by their size."""
        return rows.select(*self.schema.names, month_of("date").alias("month")).hint("rebalance", F.col("month"))

    def append(self, rows: DataFrame) -> int:
        """Add rows to their months; returns how many. The count is taken while they are written."""
        return self._write(self._gathered(rows), "append", F.lit(True))

    def compact(self, months: list[dt.date] | None = None, days: tuple[dt.date, dt.date] | None = None) -> None:
        """Leave the newest row of every key in ``months`` (default: all), or there on the days from first to last only."""
        rows = self.rows(months)
        if days is None:
            self._write(self._newest_by_month(rows), "overwrite", F.lit(True))
            return
        inside = F.col("date").between(*map(F.lit, days))
        self._write(self._gathered(self._newest(rows.where(inside)).unionByName(rows.where(~inside))), "overwrite", F.lit(True))

    def merge(self, rows: DataFrame, months: list[dt.date], above: int) -> int:
        """Leave the newest row of every key among ``rows`` and the stored rows of ``months``, in which all ``rows`` lie.

        Returns how many of the rows left have a ``seq`` larger than ``above``. The result is that of
        ``append`` and ``compact``, but the rows are shuffled and written once.
        """
        both = self.rows(months).unionByName(rows.select(*self.schema.names))
        return self._write(self._newest_by_month(both), "overwrite", F.col("seq") > above)

    def _newest_by_month(self, rows: DataFrame) -> DataFrame:
        """The newest row of every key with its ``month``, after one shuffle that serves both the keys and the folders.

        Each month is dealt out in shares of its keys, so many that a year keeps all partitions busy.
        """
        shares = -(-int(self.spark.conf.get("spark.sql.shuffle.partitions")) // 12)
        dealt = rows.select(*self.schema.names, month_of("date").alias("month"), F.pmod(F.xxhash64(*self.key), F.lit(shares)).alias("share"))
        return self._newest(dealt.repartition("month", "share"), ("month", "share")).select(*self.schema.names, "month")
