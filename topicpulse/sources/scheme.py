"""Parse the topic scheme: a ragged CSV of group, optional master and signed term ids.

The scheme is a small configuration table. Its parsed form,
``(grp, master, ordinal, signed_term)``, is what every membership, weighting and
scoring operator takes as its definition of topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.functions.text import parse_integer, strip_space
from topicpulse.session import stored

# Master value that marks a top-level group.
TOP_LEVEL = "MASTER"
# Master value of every group when the header names no master column.
NO_MASTER = "NONE"


def load_scheme(scheme_lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines ``(line_no, line)`` into scheme rows.

    The first line (smallest ``line_no``) is the header. Cells are split on every
    comma, without quoting. If any header cell, trimmed, is ``MASTER`` in any
    case, cell 2 of each line is the master; otherwise all masters are ``NONE``.
    Names and masters are trimmed and upper-cased, and lines with an empty name
    are skipped. The other cells, trimmed, that are non-zero integers are terms:
    positive includes, negative excludes. A name on several lines keeps only its
    last line; ``ordinal`` ranks the kept lines by ``line_no`` from 1. A group
    without terms keeps one row with a NULL ``signed_term``.
    """
    lines = scheme_lines.select(
        "line_no", F.split(F.coalesce(F.col("line"), F.lit("")), ",", -1).alias("cells")
    )
    header = lines.agg(
        F.min("line_no").alias("header_no"),
        F.exists(F.min_by("cells", "line_no"), lambda c: F.upper(strip_space(c)) == TOP_LEVEL).alias("has_master"),
    )
    body = lines.crossJoin(F.broadcast(header)).where(F.col("line_no") > F.col("header_no"))
    first_term = F.when(F.col("has_master"), F.lit(3)).otherwise(F.lit(2))
    term_cells = F.slice("cells", first_term, F.greatest(F.size("cells"), F.lit(1)))
    terms = F.array_distinct(
        F.filter(F.transform(term_cells, lambda c: parse_integer(strip_space(c))), lambda t: t.isNotNull() & (t != 0))
    ).cast("array<bigint>")
    parsed = body.select(
        "line_no",
        F.upper(strip_space(F.col("cells")[0])).alias("grp"),
        F.when(
            F.col("has_master"), F.upper(strip_space(F.coalesce(F.try_element_at("cells", F.lit(2)), F.lit(""))))
        ).otherwise(F.lit(NO_MASTER)).alias("master"),
        terms.alias("terms"),
    ).where(F.col("grp") != "")
    last_line = Window.partitionBy("grp").orderBy(F.col("line_no").desc())
    kept = parsed.withColumn("_rank", F.row_number().over(last_line)).where("_rank = 1")
    # The scheme is a configuration file of bounded size, so ranking all its kept
    # lines in one window partition is cheap.
    ordered = kept.withColumn("ordinal", F.row_number().over(Window.orderBy("line_no")).cast("int"))
    return ordered.select("grp", "master", "ordinal", F.explode_outer("terms").alias("signed_term"))


def saved_scheme(scheme_lines: DataFrame) -> DataFrame:
    """``load_scheme``, materialised once; every operator then reads the saved rows."""
    return stored(load_scheme(scheme_lines), "scheme")


def scheme_lines_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines of a raw scheme CSV file, keeping file order.

    The file is read whole so line order survives; a scheme file is small.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
