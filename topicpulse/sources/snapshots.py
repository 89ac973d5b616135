"""Named panel snapshots with a small metadata record.

Each save writes the panel to a new folder and then appends one log row
naming it, with JSON metadata (calendar, frame, largest fact version, ...).
Loading reads the newest logged folder with a declared schema; a name never
saved loads as an empty panel with the same columns. Names are stripped and
lower-cased, so ' Daily_PV ' and 'DAILY_PV' are the same snapshot.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("meta", T.StringType()),
])


def snapshot_name(name: str) -> str:
    return name.strip().lower()


class SnapshotStore:
    """Panels saved under names in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{snapshot_name(name)}/_log"

    def _latest(self, name: str):
        try:
            rows = self.spark.read.schema(_LOG).parquet(self._log_path(name)).collect()
        except AnalysisException:
            return None
        return max(rows, key=lambda r: r.version) if rows else None

    def save(self, name: str, panel: DataFrame, meta: dict | None = None) -> str:
        """Write ``panel`` as the newest version of ``name``; returns its folder."""
        latest = self._latest(name)
        version = (latest.version if latest else 0) + 1
        path = f"{self.root}/{snapshot_name(name)}/v{version}-{uuid.uuid4().hex[:8]}"
        panel.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(version, path, json.dumps(meta or {}, sort_keys=True))], _LOG)
        entry.coalesce(1).write.mode("append").parquet(self._log_path(name))
        return path

    def load(self, name: str, schema: T.StructType) -> tuple[DataFrame, dict | None]:
        """The newest saved panel and its metadata, or an empty panel and None."""
        latest = self._latest(name)
        if latest is None:
            return self.spark.createDataFrame([], schema), None
        return self.spark.read.schema(schema).parquet(latest.path), json.loads(latest.meta)
