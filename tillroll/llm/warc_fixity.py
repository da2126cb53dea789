"""Fixity audit of web archive replicas by Merkle trees.

Every record is hashed where it lies. The digests of the records in one range of
offsets make up the digest of the range, a fixed number of neighbouring ranges
make up the next level, and so on up to one root per archive file. Two replicas
are compared from the roots down, and only below differing nodes, which leads to
the damaged, missing or surplus records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import cut_lineage

RANGE_BYTES = 1 << 20
FAN_OUT = 16


def archive_records(pages: DataFrame, pages_per_file: int = 500) -> DataFrame:
    """WARC response records of ``pages`` (``page_id``, ``url``, ``html``): file, offset, content.

    Records are laid end to end in page order within each file. NULL urls and
    bodies are written as empty.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    header = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
                      F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                      F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    records = pages.select("page_id", F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / pages_per_file))
                           .alias("file"),
                           F.concat(F.encode(header, "utf-8"), body, F.encode(F.lit("\r\n\r\n"), "utf-8")).alias("content"))
    before = Window.partitionBy("file").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length("content").cast("long")
    return records.select("file", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("offset"), "content")


def record_digests(records: DataFrame) -> DataFrame:
    """file, node (the record's offset) and SHA-256 digest of every record (``file``, ``offset``, ``content``).

    So that they can be compared, names of files are put after a ``=``, a NULL name is
    empty and a NULL offset -1. A NULL content is hashed as empty. Repeated rows of one offset have their
    digests joined, so that one copy more or less is a difference.
    """
    digest = F.sha2(F.coalesce("content", F.lit(b"")), 256)
    file, node = F.coalesce(F.concat(F.lit("="), "file"), F.lit("")), F.coalesce("offset", F.lit(-1)).cast("long")
    return (records.select(file.alias("file"), node.alias("node"), digest.alias("digest"))
            .groupBy("file", "node").agg(F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest")))


def parent_level(nodes: DataFrame, width: int) -> DataFrame:
    """Digests of groups of ``width`` neighbouring node numbers of each file."""
    children = F.array_sort(F.collect_list(F.struct("node", "digest")))
    return (nodes.groupBy("file", F.floor(F.col("node") / width).alias("parent"))
            .agg(F.sha2(F.to_json(children), 256).alias("digest")).withColumnRenamed("parent", "node"))


def merkle_levels(digests: DataFrame, last_offset: int) -> list[DataFrame]:
    """All levels of the trees, from the records to one root per file."""
    levels = [digests, cut_lineage(parent_level(digests, RANGE_BYTES))]
    ranges = last_offset // RANGE_BYTES + 1
    while ranges > 1:
        levels.append(parent_level(levels[-1], FAN_OUT))
        ranges = -(-ranges // FAN_OUT)
    return levels


def differing_records(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas (``file``, ``offset``, ``content``) differ.

    Returns file, offset, status (``damaged``, ``missing`` from the replica or
    ``surplus`` in it), digest and replica_digest. Equal replicas, also empty ones,
    give no rows; a file that only one side has is reported record by record. Records
    without a file name or offset are compared like those of one more file or range.
    """
    sides = [cut_lineage(record_digests(side)) for side in (primary, replica)]
    last = max(side.agg(F.coalesce(F.max("node"), F.lit(0))).first()[0] for side in sides)
    trees = [merkle_levels(side, last) for side in sides]
    suspects = None
    for depth in range(len(trees[0]) - 1, -1, -1):
        ours, theirs = (tree[depth] for tree in trees)
        if suspects is not None:
            width = RANGE_BYTES if depth == 0 else FAN_OUT
            parents = suspects.select("file", F.col("node").alias("parent"))
            ours, theirs = (side.withColumn("parent", F.floor(F.col("node") / width))
                            .join(parents, ["file", "parent"], "left_semi").drop("parent") for side in (ours, theirs))
        suspects = (ours.join(theirs.withColumnRenamed("digest", "replica_digest"), ["file", "node"], "full")
                    .where(~F.col("digest").eqNullSafe(F.col("replica_digest"))))
    status = (F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "surplus")
              .otherwise("damaged"))
    file, offset = F.when(F.col("file") != "", F.expr("substring(file, 2)")), F.when(F.col("node") >= 0, F.col("node"))
    return suspects.select(file.alias("file"), offset.alias("offset"), status.alias("status"), "digest", "replica_digest")
