"""Declared schemas of the input tables and a lazy reader for a folder of them.

Tables are read with an explicit schema, so a job never depends on schema
inference, and Parquet column pruning and filter pushdown reach every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STR = T.StringType()
_LONG = T.LongType()
_INT = T.IntegerType()
_DBL = T.DoubleType()
_DATE = T.DateType()
_STR_LIST = T.ArrayType(_STR)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed analytics report rows (feeds 'pv' and 'ev').
TRAFFIC_REPORTS = _schema(
    ("file_id", _LONG), ("feed", _STR), ("report_date", _DATE), ("row_no", _INT),
    ("dimension_names", _STR_LIST), ("dimensions", _STR_LIST), ("metric_names", _STR_LIST),
    ("metric_values", T.ArrayType(_STR_LIST)), ("country", _STR), ("landed_at", T.TimestampNTZType()),
)
# Landed search report rows (feeds 'st' by query and 'sp' by page).
SEARCH_REPORTS = _schema(
    ("file_id", _LONG), ("feed", _STR), ("report_date", _DATE), ("row_no", _INT), ("keys", _STR_LIST),
    ("clicks", _DBL), ("ctr", _DBL), ("impressions", _DBL), ("position", _DBL), ("country", _STR),
    ("landed_at", T.TimestampNTZType()),
)
# Stored facts in long form; the largest seq of a logical key is its current value.
PAGE_FACTS = _schema(("seq", _LONG), ("page_id", _LONG), ("metric", _STR), ("date", _DATE), ("value", _DBL))
QUERY_FACTS = _schema(("seq", _LONG), ("query", _STR), ("metric", _STR), ("date", _DATE), ("value", _DBL))
# CMS tables.
POSTS = _schema(("post_id", _LONG), ("permalink", _STR))
POST_TERM_LINKS = _schema(("object_id", _LONG), ("term_taxonomy_id", _LONG), ("term_order", _INT))
TERM_TAXONOMY = _schema(("term_taxonomy_id", _LONG), ("term_id", _LONG), ("taxonomy", _STR))
TERM_NAMES = _schema(("term_id", _LONG), ("name", _STR))
# The topic scheme as numbered raw CSV lines.
TOPIC_SCHEME = _schema(("line_no", _INT), ("line", _STR))

SCHEMAS: dict[str, T.StructType] = {
    "traffic_reports": TRAFFIC_REPORTS,
    "search_reports": SEARCH_REPORTS,
    "page_facts": PAGE_FACTS,
    "query_facts": QUERY_FACTS,
    "posts": POSTS,
    "post_term_links": POST_TERM_LINKS,
    "term_taxonomy": TERM_TAXONOMY,
    "term_names": TERM_NAMES,
    "topic_scheme": TOPIC_SCHEME,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class TableSet:
    """Lazily read input tables of one folder: ``TableSet(spark, d).page_facts``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
