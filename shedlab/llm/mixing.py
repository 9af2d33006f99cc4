"""Mixing document sources to target weights.

Every source gets a budget of words.  Its documents are put in random order by
a hash, a distributed running sum of their sizes finds where the budget ends,
and the mix is cut exactly there, after as many whole passes over the source
as the budget asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shedlab.operators.ordered import running_sum
from shedlab.session import written_table

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
SEED = 17
#: Documents that one step of the running sum should hold.
BUCKET_ROWS = 4096


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def budgets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3) -> DataFrame:
    """Adds ``weight`` and ``target`` to (source, source_size), one row per source.

    Sources take the ``weights`` in turn, ordered by code point with null last,
    and share the sum of all sizes in proportion.  A target stops at
    ``max_epochs`` times its source's size, and what is left is shared among
    the others by weight.  The sources that stop are those with the smallest
    size for their weight, so a running sum in that order finds them all.
    """
    # ORDER BY compares UTF-8 bytes, which is code point order.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.lit(float(max_epochs)) * F.col("source_size")
    # Words for each unit of weight if exactly the sources before this one stop at their limit.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    leveled = weighted.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("weight") < limit)
    shared = F.min(F.when(F.col("_open"), F.struct(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source", F.col("_level").alias("level")))).over(everything)
    return leveled.withColumn("target", F.coalesce(F.least(limit, shared["level"] * F.col("weight")), limit)).drop("_level", "_open")


def numbered(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a key of its own for each row, ``_row``, and a checksum of its text, ``_version``.

    Ids may be null or shared, so only these tell rows apart.  A row read from
    stored files is known by its file and number there.  Other rows are
    written first, as they could come in another order if they were computed again.
    """
    checked = docs.withColumn("_version", F.xxhash64(text))
    # Only a plain scan has one row for each stored one.
    if docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation" and docs.inputFiles():
        return checked.withColumn("_row", F.concat_ws("#", "_metadata.file_path", "_metadata.row_index"))
    return written_table(checked.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = SEED,
        doc_id: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` holds ids, sources and sizes; the result adds ``source_size``,
    ``target`` and ``taken`` to (doc_id, source, size).  ``taken`` counts
    repeats: 2.5 times the size means two whole copies and half of a third.
    The sum over a source is its target, rounded down.  The order depends on
    ids, sizes and the seed only, so reruns agree; rows equal in all of these
    are interchangeable.  Documents from :func:`numbered` are told apart by
    their texts too, and keep their ``_row`` for :func:`take`.  A null size
    counts as 0; a null source is a source.
    """
    version, row = ([c] if c in docs.columns else [] for c in ("_version", "_row"))
    slim = written_table(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size"), *version, *row), "sizes")
    totals = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    steps = slim.count() // BUCKET_ROWS + 1
    # Joins and groups need a key that is never null.
    named = lambda df: df.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    keyed = named(slim).withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "size", *version))
    summed = running_sum(keyed, ["_source"], ["_key", "doc_id", "size", *version, *row], "size", F.floor((F.col("_key") / 2.0**64 + 0.5) * steps), "_upto")
    planned = named(budgets(totals, weights, max_epochs)).drop("source", "weight")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.floor("target") - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("_upto") - F.col("size"))))
    return summed.join(planned, "_source").select(
        "doc_id", "source", "size", "source_size", "target", (whole * F.col("size") + part).cast("bigint").alias("taken"), *row
    )


def take(docs: DataFrame, taken: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` as the mix takes them: a row for each whole copy,
    and one with the first words of the text for a part.

    Documents without a word take no room, so each stays once.  ``key`` must
    tell all rows apart, as ``_row`` of :func:`numbered` does; two rows of
    ``taken`` under one key are an error.
    """
    only = lambda c: F.when(F.count("*") == 1, F.first(c)).otherwise(F.raise_error(F.lit(f"{key} doesn't tell all rows apart")))
    plan = taken.groupBy(F.col(key).alias("_key")).agg(only("size").alias("_size"), only("taken").alias("_taken"))
    joined = docs.join(plan, docs[key].eqNullSafe(plan["_key"])).drop("_key")
    copies = F.when(F.col("_size") == 0, F.lit(1)).otherwise(F.ceil(F.col("_taken") / F.col("_size"))).cast("int")
    words = F.col("_taken") - F.col("_copy") * F.col("_size")
    beginning = F.array_join(F.slice(F.split(text, WORD_END), F.lit(1), F.greatest(words, F.lit(0)).cast("int")), "")
    return (
        joined.filter(copies > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
        .withColumn(text, F.when(words < F.col("_size"), beginning).otherwise(F.col(text)))
        .select(*docs.columns)
    )
