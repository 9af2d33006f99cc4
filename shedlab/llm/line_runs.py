"""Removing repeated runs of lines with a suffix array over line ids.

The corpus is read as one sequence of line ids for each document.  Prefix
doubling ranks the suffixes by their first 1, 2, 4, ... lines.  A suffix whose
beginning occurs nowhere else can't start a repeated run, so it leaves the
array at once and only repeated text is ever sorted again.  Suffixes of equal
rank form an interval of the suffix array whose longest common prefix is at
least that many lines: the first of them is the original, the others are copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shedlab.session import written_table

#: Order in the corpus; ``version`` tells apart different texts under one id.
PLACE = ["doc_id", "version", "at"]
TAIL_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def text_lines(texts: Sequence[str | None], min_words: int) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """The lines of ``texts`` that have a word: the number of each one's text,
    at, h1, h2, need, first_line and last_line, and tails, as in :func:`corpus_lines`."""
    lines, row, number, size = [], [], [], []
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            if words := len(line.split()):
                lines.append(xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass")))
                row.append(i)
                number.append(n)
                size.append(words)
    row, number, size = (np.array(c, np.int64) for c in (row, number, size))
    ids = np.frombuffer(b"".join(lines), "<i8").reshape(-1, 2)
    place, first, after = np.arange(len(row)), np.searchsorted(row, row), np.searchsorted(row, row, side="right")
    upto = np.cumsum(size)
    end = np.searchsorted(upto, upto - size + min_words)
    need = np.where(end < after, end - place + 1, 0)
    # A block may go on until it holds the one that begins a line later.
    more = np.where(need > 0, np.minimum(np.append(end[1:], len(row)), after - 1) - end, 0).clip(0)
    offsets = np.concatenate([[0], np.cumsum(more)])
    tails, until = np.zeros((offsets[-1], 2), np.uint64), np.zeros(offsets[-1], np.int64)
    for n in range(more.max(initial=0)):
        longer = np.flatnonzero(more > n)
        at = offsets[longer] + n
        until[at] = end[longer] + n + 1
        mixed = ((tails[at - 1] if n else np.uint64(0)) + ids[until[at]].view(np.uint64)) * TAIL_FACTOR
        tails[at] = mixed ^ mixed >> np.uint64(32)
    parts = [pa.array(c) for c in (*tails.view(np.int64).T, number[until])]
    longer = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(parts, names=["t1", "t2", "last_line"]))
    columns = np.stack([place - first, ids[:, 0], ids[:, 1], need, number, number[np.minimum(end, after - 1)]])
    return pa.array(row), columns, longer


def corpus_lines(docs: DataFrame, min_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each line that has a word.

    ``at`` counts these lines in their document from 0, and ``h1`` and ``h2``
    identify the line's text.  ``need`` is the number of lines from here on
    that together have ``min_words`` words, 0 if the document ends before;
    ``first_line`` to ``last_line`` is where they stand among all lines.
    ``tails`` are the lines by which this block is made longer, as they or an
    empty line before them may be in no other block of a repeated run: a
    checksum of those up to each (``t1``, ``t2``), and its ``last_line``.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows, columns, tails = text_lines(part.column(2).to_pylist(), min_words)
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(1).take(rows), *map(pa.array, columns), tails], names=[*names, "tails"])

    names = ["doc_id", "version", "at", "h1", "h2", "need", "first_line", "last_line"]
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:]) + ", tails array<struct<t1: bigint, t2: bigint, last_line: bigint>>"
    return docs.select(doc_id, F.xxhash64(text).alias("version"), text).mapInArrow(split, schema)


def _ahead(lines: Column) -> Column:
    """Whether suffix ``later`` begins so many lines after suffix ``here``."""
    return (
        F.col("later.doc_id").eqNullSafe(F.col("here.doc_id"))
        & (F.col("later.version") == F.col("here.version"))
        & (F.col("later.at") == F.col("here.at") + lines)
    )


def _intervals(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Ranks the values of ``by`` that several suffixes share.

    They are counted before the shuffle and then range-sorted, so a text that
    fills half of the corpus is one row here."""
    shared = suffixes.groupBy(*by).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    in_order = shared.repartitionByRange(*by).sortWithinPartitions(*by)
    return written_table(in_order.withColumn("rank", F.monotonically_increasing_id()), "intervals")


def repeated_blocks(lines: DataFrame) -> DataFrame:
    """Blocks of ``need`` lines that occur earlier in the corpus, also with
    each of their ``tails``: their place, ``first_line``, ``last_line`` and
    ``origin``, the place of the first copy.  Together they cover all of every
    repeated run: a line too near its end to begin a block ends a tail.

    ``need`` depends on the text only, so copies need equally many lines.  A
    block of m lines is known by the ranks of its first and its last 2^k lines.
    """
    ids = ["h1", "h2"]
    kept = [*PLACE, "need", "first_line", "last_line", "tails"]
    ends = F.explode(F.concat(F.array(F.struct(F.lit(0).cast("bigint").alias("t1"), F.lit(0).cast("bigint").alias("t2"), F.col("here.last_line").alias("last_line"))), "here.tails")).alias("end")
    suffixes = written_table(lines.join(_intervals(lines, ids), ids).select(*kept, "rank").dropDuplicates(PLACE), "suffixes")
    span, found = 1, []
    while True:
        here, later = suffixes.alias("here"), suffixes.select(*PLACE, "rank").alias("later")
        whole = here.filter(f"need >= {span} AND need < {2 * span}").join(later, _ahead(F.col("here.need") - span))
        whole = whole.select(*(f"here.{c}" for c in (*PLACE, "need", "first_line", "rank")), F.col("later.rank").alias("rank2"), ends)
        blocks, same = written_table(whole.select("*", "end.*").drop("end"), "blocks"), ["need", "rank", "rank2", "t1", "t2"]
        copies = blocks.groupBy(*same).agg(F.min(F.struct(*PLACE, "first_line")).alias("origin"), F.count("*").alias("n")).filter("n > 1")
        found.append(blocks.join(copies.drop("n"), same).filter(F.struct(*PLACE, "first_line") > F.col("origin")).select(*PLACE, "first_line", "last_line", "origin"))
        if not suffixes.filter(f"need >= {2 * span}").head(1):
            break
        both = here.join(later, _ahead(F.lit(span))).select(*(f"here.{c}" for c in kept), F.col("here.rank").alias("rank1"), F.col("later.rank").alias("rank2"))
        pairs, by = written_table(both, "pairs"), ["rank1", "rank2"]
        suffixes, span = written_table(pairs.join(_intervals(pairs, by), by).drop(*by), "suffixes"), 2 * span
    blocks = found[0]
    for more in found[1:]:
        blocks = blocks.unionByName(more)
    return blocks


def repeated_runs(docs: DataFrame, min_words: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The maximal runs of lines to delete: (doc_id, version, runs).

    A run of whole lines goes if it has ``min_words`` words or more and all of
    it is covered by blocks that occur earlier in the corpus, in the order of
    ``doc_id``.  ``runs`` is sorted; each has its ``first_line`` and
    ``last_line`` from 0 and where its beginning stood first, ``origin_id`` and
    ``origin_line``.  Equal rows are one document; null or empty texts and an
    empty table have no runs.
    """
    blocks = repeated_blocks(written_table(corpus_lines(docs, min_words, doc_id, text), "lines"))
    in_doc = Window.partitionBy("doc_id", "version").orderBy("at")
    reached = F.max("last_line").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    begins = blocks.withColumn("begins", F.when(F.col("first_line") > F.coalesce(reached + 1, F.lit(-1)), 1).otherwise(0))
    runs = begins.withColumn("run", F.sum("begins").over(in_doc)).groupBy("doc_id", "version", "run").agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"), F.min_by("origin", F.struct("at", "last_line")).alias("origin")
    )
    run = F.struct("first_line", "last_line", F.col("origin.doc_id").alias("origin_id"), F.col("origin.first_line").alias("origin_line"))
    return runs.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(run)).alias("runs"))


def drop_repeated_runs(docs: DataFrame, min_words: int = 10, doc_id: str = "doc_id", text: str = "text", removed: str = "removed_runs") -> DataFrame:
    """``docs`` without the lines of :func:`repeated_runs`, and these runs in
    the column ``removed``, null where nothing was removed.

    All rows stay, and texts without repeated runs stay as they are.  Further
    columns can have any name but that of ``removed``.
    """
    if removed in docs.columns:
        raise ValueError(f"choose another name for the removed runs: there is a column {removed}")
    runs = repeated_runs(docs, min_words, doc_id, text).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("runs").alias(removed))
    joined = docs.join(runs, docs[doc_id].eqNullSafe(runs["_id"]) & (F.xxhash64(docs[text]) == runs["_version"]), "left")
    stays = lambda line, i: ~F.exists(removed, lambda r: (i >= r["first_line"]) & (i <= r["last_line"]))
    shorter = F.array_join(F.filter(F.split(text, "\n"), stays), "\n")
    return joined.withColumn(text, F.when(F.col(removed).isNull(), F.col(text)).otherwise(shorter)).select(*docs.columns, removed)
