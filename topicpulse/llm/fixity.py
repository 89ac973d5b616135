"""Fixity audit of replicated web archives with hash trees.

Pages are laid out in archives as WARC resource records. A replica's records
are hashed, and their positions are cut into ranges of offsets: the hash of a
range covers its records in order, the hash of a wider range covers the ranges
in it, up to one root. Two replicas are compared from the root down, and only
the ranges below a difference are looked at, which leads to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.frames import saved

#: Bytes of the narrowest range, and ranges that the next wider one joins.
_RANGE_BYTES, _FAN_OUT = 1 << 16, 16
#: Positions set apart for one archive, so that a position is one number over all archives.
_ARCHIVE_SPAN = 1 << 40
_RECORDS_PER_ARCHIVE = 4096


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Lay pages out as records of archives: ``(archive, offset, length, page_id, record)``, saved.

    NULL addresses and contents count as empty. Repeated pages are records of
    their own. Pages are spread over archives by row, so each archive holds about
    as many, whatever the ids and hosts.
    """
    content = F.coalesce(F.col(html), F.lit(""))
    address = F.coalesce(F.col(url), F.lit(""))
    own_id = F.regexp_replace(F.md5(F.concat_ws("\n", F.monotonically_increasing_id().cast("string"), address, content)),
                              "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-4$3-8$4-$5")
    lines = ["WARC/1.1", "WARC-Type: resource", F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), own_id, F.lit(">")), f"WARC-Date: {date}",
             F.concat(F.lit("WARC-Target-URI: "), address),
             "Content-Type: text/html", F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")), "", content, "", ""]
    record = F.concat_ws("\r\n", *(F.lit(x) if isinstance(x, str) else x for x in lines)).cast("binary")
    archives = pages.count() // _RECORDS_PER_ARCHIVE + 1
    rows = pages.select(F.col(page_id).alias("page_id"), record.alias("record"), F.monotonically_increasing_id().alias("__row"))
    rows = rows.withColumns({"archive": F.pmod(F.xxhash64("__row"), F.lit(archives)), "length": F.octet_length("record").cast("long")})
    up_to = Window.partitionBy("archive").orderBy("__row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return saved(rows.select("archive", (F.sum("length").over(up_to) - F.col("length")).alias("offset"), "length", "page_id", "record"), "archives")


def _tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """Hashes ``(node, hash)`` of the records, then of ever wider ranges."""
    position = F.col("archive") * _ARCHIVE_SPAN + F.col("offset")
    tree = [saved(records.select(position.alias("node"), F.sha2("record", 256).alias("hash")), "record-hashes")]
    for level in range(levels):
        width = _FAN_OUT if level else _RANGE_BYTES
        # A range holds few nodes: records are longer than their headers, and wider ranges join a fixed number.
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))
        joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"])), "\n")
        above = tree[-1].groupBy(F.floor(F.col("node") / width).alias("node")).agg(F.sha2(joined, 256).alias("hash"))
        tree.append(saved(above, "range-hashes"))
    return tree


def _different(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Nodes whose hashes differ or that one side lacks: ``(node, hash, replica_hash)``."""
    theirs = theirs.select(F.col("node").alias("__node"), F.col("hash").alias("replica_hash"))
    return (ours.join(theirs, ours.node == F.col("__node"), "full").where(~F.col("hash").eqNullSafe(F.col("replica_hash")))
            .select(F.coalesce("node", "__node").alias("node"), "hash", "replica_hash"))


def audit_replica(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Damaged records of a replica: ``(archive, offset, status, sha256, replica_sha256)``.

    Both tables have ``archive``, ``offset`` and ``record``; other columns are ignored.
    ``status`` is ``changed``, ``missing`` (only the primary has the record) or ``extra``.
    Equal replicas, empty ones included, give no rows. NULL records count as missing.
    """
    sides = [side.where("record is not null") for side in (primary, replica)]
    last = max(side.agg(F.max("archive")).first()[0] or 0 for side in sides)
    levels, top = 1, (last + 1) * _ARCHIVE_SPAN // _RANGE_BYTES
    while top:
        levels, top = levels + 1, top // _FAN_OUT
    ours, theirs = (_tree(side, levels) for side in sides)
    found = saved(_different(ours[-1], theirs[-1]), "differences")
    for level in range(levels - 1, -1, -1):
        parent = F.floor(F.col("node") / (_FAN_OUT if level else _RANGE_BYTES))
        above = found.select(F.col("node").alias("__parent"))
        below = [tree[level].join(above, parent == F.col("__parent"), "left_semi") for tree in (ours, theirs)]
        found = saved(_different(*below), "differences")
    status = F.when(F.col("hash").isNull(), "extra").when(F.col("replica_hash").isNull(), "missing").otherwise("changed")
    return found.select(F.floor(F.col("node") / _ARCHIVE_SPAN).alias("archive"), (F.col("node") % _ARCHIVE_SPAN).alias("offset"),
                        status.alias("status"), F.col("hash").alias("sha256"), F.col("replica_hash").alias("replica_sha256"))
