"""Where jobs keep the tables they write.

Jobs that write (fact stores, snapshots, exports, stream progress) work under
the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
Each run takes a fresh sub-folder, so concurrent runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` is read first, then the SparkContext's checkpoint
    folder. If neither is set on a local session (as in tests), a private
    folder is created and registered with the SparkContext; on a cluster a
    missing setting is an error, because a machine-local folder is not visible
    to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception as exc:  # a remote session exposes no SparkContext
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write") from exc
    root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="topicpulse-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small or heavily reused intermediates (the parsed scheme, the
    calendar, group membership): later plans read the saved rows instead of
    re-deriving them, and a lost executor does not force a recomputation
    from the source tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Like ``checkpointed`` this cuts the lineage, and the planner also learns the
    size of the rows, so it broadcasts them into joins exactly when they are small.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/topicpulse/{job}-{uuid.uuid4().hex[:12]}"


# Target bytes per shuffle partition and per file split.
PARTITION_BYTES = 128 * 1024 * 1024


def scale_settings(input_bytes: int | None = None, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Session settings for large inputs: adaptive execution with partition
    coalescing and skew-join splitting, file splits and shuffle partitions
    sized so a partition holds about ``partition_bytes``."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }
    if input_bytes:
        settings["spark.sql.shuffle.partitions"] = str(max(200, -(-int(input_bytes) // partition_bytes)))
    return settings


def configure_for_scale(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Apply ``scale_settings`` to a running session."""
    for key, value in scale_settings(input_bytes).items():
        spark.conf.set(key, value)
