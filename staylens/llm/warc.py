"""WARC records of web pages, and a Merkle audit of archive replicas.

Each record's bytes are hashed, and the hashes of the records in a range of offsets
are hashed again, sixteen ranges at a time, up to one root per file. Replicas whose
roots agree are equal. Where they differ, only the ranges that differ are followed
down to the records. Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.joins import broadcast_if_small
from staylens.session import materialize

# Records in a file on average, bytes in the lowest range, ranges in the next higher one.
FILE_RECORDS = 1_000
RANGE_BITS = 16
FAN_BITS = 4
LEVELS = 5
# When records are said to have been captured.
DATE = "2025-01-01T00:00:00Z"


def warc_record(url: Column, body: Column, date: str) -> Column:
    """A WARC 1.1 resource record for a page. A null url or body is written as empty."""
    body, url = F.coalesce(body.cast("string"), F.lit("")), F.coalesce(url.cast("string"), F.lit(""))
    digest = F.md5(F.concat(url, F.lit("\n"), body).cast("binary"))
    name = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), name, F.lit(">\r\nWARC-Date: " + date + "\r\nWARC-Target-URI: "),
                    F.regexp_replace(url, r"\s", "%20"), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def record_digest(url: Column, body: Column, date: str = DATE) -> Column:
    """SHA-256 of a page's record."""
    return F.sha2(warc_record(url, body, date).cast("binary"), 256)


def hash_records(pages: DataFrame, *also: Column, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 date: str = DATE) -> DataFrame:
    """``id_column``, ``length`` and ``digest`` of each page's record, and the columns ``also``,
    worked out where the page is read, so that no record travels. Rows that repeat id
    and content are one."""
    url, html = F.col(url_column), F.col(html_column)
    length = F.octet_length(warc_record(url, html, date)).cast("long")
    return (pages.select(F.col(id_column), length.alias("length"), record_digest(url, html, date).alias("digest"), *also)
            .dropDuplicates([id_column, "digest"]))


def lay_out_archive(records: DataFrame, id_column: str = "page_id", files: int | None = None) -> DataFrame:
    """``records`` (id, ``length``, ``digest`` and any others) with the ``file`` and ``offset``
    at which each lies. Records are dealt to files by a hash and lie in the order of their ids."""
    files = files or records.count() // FILE_RECORDS + 1
    before = Window.partitionBy("file").orderBy(id_column, "digest").rowsBetween(Window.unboundedPreceding, -1)
    return (records.withColumn("file", F.pmod(F.xxhash64(id_column, "digest"), F.lit(files)))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))))


def _ranges(leaves: DataFrame) -> list[DataFrame]:
    """Range hashes of both replicas per level, lowest first; the last level has one range, the root."""
    levels, below = [], leaves
    for level in range(LEVELS + 1):
        bits = RANGE_BITS if level == 0 else FAN_BITS
        part = F.shiftright("place", bits) if level < LEVELS else F.lit(0).cast("long")
        joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))),
                                          lambda x: F.concat_ws(":", x["place"], x["digest"])), ";")
        below = materialize(below.groupBy("replica", "file", part.alias("range")).agg(F.sha2(joined.cast("binary"), 256).alias("digest"))
                            .withColumnRenamed("range", "place"))
        levels.append(below)
    return levels


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas differ: ``file``, ``offset`` and ``damage``, which is
    ``altered``, ``missing`` (only in ``original``) or ``extra`` (only in ``replica``).

    Both tables have ``file``, ``offset`` and ``digest``; a null digest stands for a record
    that cannot be read and differs from every readable one. Other columns are
    ignored. Equal and empty archives give no rows.
    """
    sides = [side.select(F.lit(number).alias("replica"), "file", F.col("offset").alias("place"), F.coalesce("digest", F.lit("unreadable")).alias("digest"))
             for number, side in enumerate((original, replica))]
    leaves = materialize(sides[0].unionByName(sides[1]))
    levels, suspect = _ranges(leaves), None
    for level in range(LEVELS, -1, -1):
        up = F.shiftright("place", FAN_BITS) if level + 1 < LEVELS else F.lit(0).cast("long")
        suspect = materialize(_different(_within(levels[level], up, suspect)).select("file", F.col("place").alias("up")))
    return _different(_within(leaves, F.shiftright("place", RANGE_BITS), suspect)).withColumnRenamed("place", "offset")


def _within(ranges: DataFrame, up: Column, suspect: DataFrame | None) -> DataFrame:
    """Those of ``ranges`` that lie in a suspect range one level up; at the root, all."""
    if suspect is None:
        return ranges
    return ranges.withColumn("up", up).join(broadcast_if_small(suspect), ["file", "up"], "left_semi").drop("up")


def _different(ranges: DataFrame) -> DataFrame:
    a, b = (F.max(F.when(F.col("replica") == number, F.col("digest"))) for number in (0, 1))
    pair = ranges.groupBy("file", "place").agg(a.alias("a"), b.alias("b"))
    damage = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("altered")
    return pair.where(~F.col("a").eqNullSafe(F.col("b"))).select("file", "place", damage.alias("damage"))
