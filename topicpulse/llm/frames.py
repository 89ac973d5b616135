"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.session import new_workspace

#: A run of ASCII white space that is not already one single space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

#: Bits in one row of a bit table, as ``bitmap_construct_agg`` lays them out.
_ROW_BITS = 32768


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the
    real size of the rows.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def single_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def word_count(text: Column) -> Column:
    """Number of words, that is, of runs free of ASCII white space; 0 for NULL."""
    words = F.btrim(single_spaced(text), F.lit(" "))
    spaces = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))
    return spaces.cast("long") + (words != "").cast("long")


def salts_for(rows: int, share: int = 16) -> int:
    """Buckets to split a group into, so that both their number and their size
    grow with the square root of the rows."""
    return max(1, round(rows**0.5 / share))


def numbered(rows: DataFrame, within: list[str], bucket: str, order: list[Column], starts: DataFrame,
             position: str) -> DataFrame:
    """Number the rows of each group from 0, in the order of ``bucket`` and then ``order``.

    A group may hold most rows, so it is never sorted in one task: each bucket
    is numbered on its own and starts where the smaller buckets of its group
    end. ``starts`` comes from ``bucket_starts``; its other columns are joined on.
    Keys must not be NULL: so numbering and join need the rows to be moved just once.
    """
    keys = [*within, bucket]
    renamed = starts.withColumnsRenamed({k: f"__of_{i}" for i, k in enumerate(keys)})
    in_bucket = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    same = [F.col(k) == F.col(f"__of_{i}") for i, k in enumerate(keys)]
    return (rows.withColumn("__in_bucket", in_bucket).join(renamed, same)
            .withColumn(position, F.col("__start") + F.col("__in_bucket"))
            .drop("__start", "__in_bucket", *(f"__of_{i}" for i in range(len(keys)))))


def bucket_starts(counts: DataFrame, within: list[str], bucket: str, count: str) -> DataFrame:
    """For each (group, bucket) row with its number of rows: the rows of the group in smaller buckets."""
    ordered = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("__start", F.sum(count).over(ordered) - F.col(count))


def likely_members(rows: DataFrame, key: str, members: DataFrame, max_table_bytes: int = 64 << 20) -> DataFrame:
    """The rows whose ``key`` is in the one column of ``members``, and a few others.

    Members are marked in a broadcast bit table of bounded size, so rows are dropped where
    they lie. Join the rest exactly; a fuller table lets more rows through and loses none.
    """
    bits = min(8 * max_table_bytes, max(_ROW_BITS, 16 * members.count()))

    def slot(value: Column) -> Column:
        return F.pmod(F.xxhash64(value.cast(rows.schema[key].dataType)), F.lit(bits)) + 1

    marks = (members.select(slot(F.col(members.columns[0])).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("__bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__marks")))
    position = F.bitmap_bit_position("__slot")
    byte = F.conv(F.hex(F.substring(F.col("__marks"), (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("__slot", slot(F.col(key))).join(F.broadcast(marks), F.bitmap_bucket_number("__slot") == F.col("__bucket"))
            .where(F.getbit(byte, (position % 8).cast("int")) == 1).drop("__slot", "__bucket", "__marks"))
