"""Fixity audit of WARC replicas with Merkle trees over records and offset ranges.

The lowest level of a tree has a digest for every record. Each level above has one for every range of offsets, made from
the digests inside it in order of offset, up to one root for a file. Two replicas are compared from the
roots down, and only ranges that differ are looked into, so an intact file costs one comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.session import run_folder

#: Bytes of the smallest ranges.
RANGE = 1 << 20
#: Ranges that one range of the next level holds.
FAN_OUT = 16
#: Levels above the records: the highest range holds 1 TiB, so every file has one root.
LEVELS = 6


def warc_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                 pages_per_file: int = 1000, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """``(file, key, identity, record binary)``: pages as WARC/1.1 resource records.

    A file holds the pages of ``pages_per_file`` consecutive keys, in order; pages without a key are dealt out
    by their URL. Null URLs and bodies are empty.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    target = F.coalesce(F.col(url), F.lit(""))
    number = F.col(key).cast("bigint")
    identity = F.sha2(F.concat_ws(" ", number.cast("string"), target), 256)
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha256:"), identity, F.lit(">\r\nWARC-Date: "), F.lit(date),
        F.lit("\r\nWARC-Target-URI: "), target, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    file = F.coalesce(F.format_string("pages-%08d.warc", F.floor(number / pages_per_file)),
                      F.format_string("unnumbered-%04d.warc", F.pmod(F.xxhash64(target, body), F.lit(1000))))
    return pages.select(file.alias("file"), number.alias("key"), identity.alias("identity"),
                        F.concat(header.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"))


def record_index(records: DataFrame) -> DataFrame:
    """``(file, offset, key, length, digest)`` of records that follow each other in their files by key.

    Only lengths and digests are sorted; records stay where they are. A null record has no length and a digest of its own.
    """
    small = records.select("file", "key", "identity", F.coalesce(F.octet_length("record"), F.lit(0)).cast("bigint").alias("length"),
                           F.coalesce(F.sha2("record", 256), F.lit("null")).alias("digest"))
    before = Window.partitionBy("file").orderBy("key", "identity", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return small.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "key", "length", "digest")


def merkle_tree(index: DataFrame) -> DataFrame:
    """``(file, start, key, digest, level)`` for ``index(file, offset, key, digest)``.

    Level 0 has a row for each record, with its offset as ``start``; a row of a higher level stands for
    the range that begins at ``start``. Records at one offset are told apart by ``key``.
    The tree is written once below the shared checkpoint folder, each level by itself, so that an audit reads only the levels it comes to.
    """
    leaves = index.select("file", F.col("offset").alias("start"), "key", "digest", F.lit(0).alias("level")).checkpoint()
    levels = [leaves]
    for level in range(1, LEVELS + 1):
        inside = F.array_sort(F.collect_list(F.struct("start", "key", "digest")))
        above = levels[-1].groupBy("file", _range_start("start", level).alias("start")).agg(F.sha2(F.to_json(inside), 256).alias("digest"))
        above = above.select("file", "start", F.lit(None).cast("bigint").alias("key"), "digest", F.lit(level).alias("level"))
        levels.append(above.checkpoint() if level == 1 else above)
    tree, folder = reduce(DataFrame.unionByName, levels), run_folder(index.sparkSession, "merkle_tree")
    tree.write.partitionBy("level").parquet(folder)
    return index.sparkSession.read.schema(tree.schema).parquet(folder)


def _range_start(offset: str, level: int) -> Column:
    width = RANGE * FAN_OUT ** (level - 1)
    return F.floor(F.col(offset) / width) * F.lit(width)


def differing_records(kept: DataFrame, replica: DataFrame) -> DataFrame:
    """``(file, offset, key, problem)`` where a replica's tree differs from the kept one.

    ``problem`` is ``changed``, ``missing`` (only in the kept tree) or ``extra`` (only in the replica's).
    """
    none = F.lit(None).cast("string")
    # With both trees in one table, each level builds on the one above once, and no null-safe outer join is needed.
    both = kept.select("file", "level", "start", "key", F.col("digest").alias("ours"), none.alias("theirs")).unionByName(
        replica.select("file", "level", "start", "key", none.alias("ours"), F.col("digest").alias("theirs")))
    differing = None
    for level in range(LEVELS, -1, -1):
        differing = _inside(both.where(F.col("level") == level), differing, level).groupBy("file", "start", "key").agg(
            F.array_sort(F.collect_list("ours")).alias("ours"), F.array_sort(F.collect_list("theirs")).alias("theirs")).where("ours != theirs")
    problem = F.when(F.size("theirs") == 0, "missing").when(F.size("ours") == 0, "extra").otherwise("changed")
    return differing.select("file", F.col("start").alias("offset"), "key", problem.alias("problem"))


def _inside(nodes: DataFrame, ranges: DataFrame | None, level: int) -> DataFrame:
    """Nodes of a level that lie in the differing ranges of the level above."""
    if ranges is None:
        return nodes
    above = ranges.select("file", F.col("start").alias("above"))
    return nodes.withColumn("above", _range_start("start", level + 1)).join(above, ["file", "above"], "left_semi")
