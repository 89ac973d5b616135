"""Chart-ready JSON export of monthly trend scores.

Per master (other than ``MASTER``) and month there is one object: ``MONTH``
(``Jan-2022``) and one key per leaf group, title-cased, with chosen words in
capitals; a missing score is written 0.0. Each master's objects form one JSON
array, in month order, written as one text file per master.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import chart_label
from topicpulse.sources.scheme import TOP_LEVEL

# Words written in capitals in chart keys (compared lower-cased).
CAPITAL_WORDS = ("ipa",)


def chart_rows(monthly: DataFrame, measure: str = "score", capitals: tuple[str, ...] = CAPITAL_WORDS) -> DataFrame:
    """``(master, month, month_label, label, value)``: one row per leaf group and month."""
    leaves = monthly.where(F.col("master") != TOP_LEVEL)
    return leaves.select(
        "master", "month",
        F.date_format("month", "MMM-yyyy").alias("month_label"),
        chart_label("grp", capitals).alias("label"),
        F.coalesce(F.col(measure), F.lit(0.0)).alias("value"),
    )


def chart_table(rows: DataFrame, master: str) -> DataFrame:
    """One master's chart rows as a wide table: a row per month (in order) with
    ``MONTH`` and one column per group label."""
    wide = rows.where(F.col("master") == master).groupBy("month", "month_label").pivot("label").agg(F.first("value"))
    return wide.orderBy("month").drop("month").withColumnRenamed("month_label", "MONTH")


def _json_text(c: Column) -> Column:
    """JSON literal of a scalar column (string quoted and escaped, numbers as is)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def chart_documents(rows: DataFrame) -> DataFrame:
    """``(master, json)``: each master's month objects as one JSON array text.

    A master's array holds one object per month, so it is bounded by the
    number of months.
    """
    entries = rows.select(
        "master", "month", "month_label", F.concat(_json_text(F.col("label")), F.lit(":"), _json_text(F.col("value"))).alias("kv")
    )
    objects = entries.groupBy("master", "month", "month_label").agg(
        F.concat(
            F.lit('{"MONTH":'), _json_text(F.col("month_label")), F.lit(","),
            F.array_join(F.array_sort(F.collect_list("kv")), ","), F.lit("}"),
        ).alias("obj")
    )
    docs = objects.groupBy("master").agg(F.array_sort(F.collect_list(F.struct("month", "obj"))).alias("objs"))
    return docs.select("master", F.concat(F.lit("["), F.array_join(F.transform("objs", lambda o: o.getField("obj")), ","), F.lit("]")).alias("json"))


def write_chart_json(rows: DataFrame, out_dir: str) -> None:
    """Write one ``master=<name>`` folder per master, holding its JSON array as text.

    ``out_dir`` must not exist yet; nothing already there is replaced.
    """
    chart_documents(rows).repartition("master").write.mode("errorifexists").partitionBy("master").text(out_dir)
