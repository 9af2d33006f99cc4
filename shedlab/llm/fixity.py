"""Fixity audit of WARC archives with Merkle trees.

Every record is hashed where it is stored.  Ranges of offsets in a file are
hashed over their records in order, wider ranges over narrower ones, then
files, up to one root for the archive.  Two replicas whose roots agree are
equal; otherwise only branches that differ are followed down to the records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shedlab.session import written_table

FILE_RECORDS = 1024
#: A leaf covers 2^RANGE_BITS bytes of a file; each level above covers 2^FAN_BITS times as much.
RANGE_BITS, FAN_BITS = 16, 4


def file_count(pages: DataFrame) -> int:
    return pages.count() // FILE_RECORDS + 1


def archive_index(pages: DataFrame, files: int) -> DataFrame:
    """Where each page's record lies in an archive of ``files`` WARC files, and
    its hash: (file, offset, length, page_id, copy, sha256).

    A record is a WARC/1.0 response with its header.  Pages are dealt to files
    by a hash of their id and lie there by id.  Only sizes and hashes are
    moved, not the pages.  Null columns count as empty; of rows that share an
    id, ``copy`` counts from 1.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    sizes = pages.select(F.pmod(F.xxhash64("page_id"), F.lit(files)).alias("file"), "page_id", F.octet_length(record).cast("bigint").alias("length"), F.sha2(record, 256).alias("sha256"))
    order = Window.partitionBy("file").orderBy("page_id", "sha256")
    before = F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    copy = F.row_number().over(Window.partitionBy("file", "page_id").orderBy("sha256"))
    return sizes.select("file", before.alias("offset"), "length", "page_id", copy.alias("copy"), "sha256")


def _node(rows: DataFrame, *parts: str) -> DataFrame:
    """One hash for all rows of a (file, range), in order."""
    ordered = F.sort_array(F.collect_list(F.struct(*parts)))
    text = F.array_join(F.transform(ordered, lambda x: F.concat_ws(" ", *(x[p].cast("string") for p in parts))), "\n")
    return rows.groupBy("file", "range").agg(F.sha2(text.cast("binary"), 256).alias("hash"))


def merkle_tree(index: DataFrame, file_levels: int, archive_levels: int) -> list[DataFrame]:
    """Levels of the tree, from the offset ranges to the root: (file, range, hash)."""
    leaves = index.withColumn("range", F.shiftright("offset", RANGE_BITS))
    levels = [written_table(_node(leaves, "offset", "length", "sha256"), "tree")]
    for level in range(file_levels + archive_levels):
        wider = "range" if level < file_levels else "file"
        below = levels[-1].withColumn("part", F.col(wider)).withColumn(wider, F.shiftright(wider, FAN_BITS))
        levels.append(written_table(_node(below, "part", "hash"), "tree"))
    return levels


def _levels(size: int) -> int:
    """How often ``size`` ranges must be joined until one is left."""
    return -(-max(0, size - 1).bit_length() // FAN_BITS)


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two archive indexes differ, with ``fault``:

    ``damaged`` (another content), ``missing`` or ``added`` in the replica.
    Records after one of another length lie elsewhere in their file.  All that
    moved by the same ``shift`` of bytes, up to the next change, are one row
    with the fault ``moved``, of ``records`` from the one given.  Positions are
    those of the original, and of the replica for added records.  Equal or
    empty archives give no rows.
    """
    sides = [written_table(x, "archive-index") for x in (original, replica)]
    ends = [x.agg(F.max("offset"), F.max("file")).first() for x in sides]
    offset, file = (max((e[i] or 0) for e in ends) for i in (0, 1))
    file_levels, archive_levels = _levels((offset >> RANGE_BITS) + 1), _levels(file + 1)
    trees = [merkle_tree(x, file_levels, archive_levels) for x in sides]
    suspects = None
    for level in reversed(range(file_levels + archive_levels + 1)):
        nodes = [tree[level] for tree in trees]
        if suspects is not None:
            split = "range" if level < file_levels else "file"
            above = suspects.select(*(F.col(c).alias(f"_{c}") for c in ("file", "range")))
            parent = [(F.shiftright(c, FAN_BITS) if c == split else F.col(c)) == F.col(f"_{c}") for c in ("file", "range")]
            nodes = [n.join(above, reduce(lambda a, b: a & b, parent), "left_semi") for n in nodes]
        one, two = nodes[0], nodes[1].withColumnRenamed("hash", "other")
        differ = one.join(two, ["file", "range"], "full").filter(~F.col("hash").eqNullSafe(F.col("other")))
        suspects = written_table(differ.select("file", "range"), "suspects")
        if not suspects.head(1):
            break
    # A record that moved may have left its range, but not its file's differing ranges.
    places = suspects.select(F.col("file").alias("_file"), F.col("range").alias("_range"))
    inside = (F.col("file") == F.col("_file")) & (F.shiftright("offset", RANGE_BITS) == F.col("_range"))
    one, two = (x.join(places, inside, "left_semi").withColumn("id", F.coalesce("page_id", F.lit(-1))) for x in sides)
    pairs = one.alias("one").join(two.alias("two"), ["file", "id", "copy"], "full")
    fault = (
        F.when(F.col("two.sha256").isNull(), "missing").when(F.col("one.sha256").isNull(), "added")
        .when(F.col("one.sha256") != F.col("two.sha256"), "damaged").when(F.col("one.offset") != F.col("two.offset"), "moved")
    )
    either = [F.coalesce(f"one.{c}", f"two.{c}").alias(c) for c in ("offset", "length", "page_id")]
    shift = F.when(fault == "moved", F.col("two.offset") - F.col("one.offset"))
    faults = pairs.select("file", *either, "copy", fault.alias("fault"), shift.alias("shift")).filter("fault IS NOT NULL")
    moved = faults.filter("fault = 'moved'")
    in_file = Window.partitionBy("file").orderBy("offset", "page_id", "copy")
    begins = (~F.lag("shift").over(in_file).eqNullSafe(F.col("shift"))).cast("int")
    runs = moved.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_file)).groupBy("file", "run", "fault", "shift")
    first = F.min(F.struct("offset", "page_id", "copy"))
    ranges = runs.agg(first.alias("first"), F.sum("length").alias("length"), F.count("*").alias("records"))
    columns = ["file", "offset", "length", "page_id", "copy", "fault", "shift", "records"]
    single = faults.filter("fault != 'moved'").withColumn("records", F.lit(1).cast("bigint"))
    return single.select(*columns).unionByName(ranges.select("*", "first.*").select(*columns))
