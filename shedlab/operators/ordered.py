"""Order-dependent steps without single-task windows.

A window partitioned by a key puts every row of that key into one task, and
a window with no partition puts the whole table there.  The helpers below
split each ordered partition into buckets of the ordering value, compute
the step inside each (key, bucket) and stitch buckets together through a
small per-bucket summary table whose window runs over one row per bucket.
A hot key therefore spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shedlab.session import written_table

BUCKET = "_bucket"


def _cols(xs) -> list:
    return [xs] if isinstance(xs, (str, Column)) else list(xs)


def running_sum(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Inclusive running sum of ``value`` within ``part`` in ``order``."""
    part, order = _cols(part), _cols(order)
    b = df.withColumn(BUCKET, bucket)
    local = b.withColumn(
        "__local",
        F.sum(value).over(Window.partitionBy(*part, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)),
    )
    totals = b.groupBy(*part, BUCKET).agg(F.sum(value).alias("__bucket_total"))
    offsets = totals.select(
        *part, BUCKET,
        F.coalesce(
            F.sum("__bucket_total").over(Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    return local.join(offsets, [*part, BUCKET]).withColumn(out, F.col("__local") + F.col("__offset")).drop(
        "__local", "__offset", BUCKET
    )


def carry_last(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """The last non-null ``value`` at (or strictly before) each row within
    ``part`` in ``order``; null when there is none."""
    part, order = _cols(part), _cols(order)
    b = df.withColumn(BUCKET, bucket)
    end = 0 if inclusive else -1
    local = b.withColumn(
        "__local",
        F.last(value, ignorenulls=True).over(
            Window.partitionBy(*part, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        ),
    )
    # Last non-null value of each bucket: max of (order, value) over rows with a value.
    lasts = b.groupBy(*part, BUCKET).agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(value).alias("_v")))).alias("__m")
    )
    prev = lasts.select(
        *part, BUCKET,
        F.last(F.col("__m._v"), ignorenulls=True).over(
            Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("__prev"),
    )
    return local.join(prev, [*part, BUCKET]).withColumn(out, F.coalesce("__local", "__prev")).drop(
        "__local", "__prev", BUCKET
    )


def dense_number(df: DataFrame, order: Sequence[str], bucket: Column | None, out: str,
                 start: Column | int = 1) -> DataFrame:
    """Number all rows ``start, start + 1, ...`` without gaps in ``order``.

    ``bucket`` must be non-decreasing in ``order`` (for example the leading
    key divided by a constant).  Rows are counted per bucket, the counts are
    summed over the small bucket table, and ``row_number`` runs inside each
    bucket, so no task ever holds more than one bucket.  With no natural
    bucket (``None``), rows are range-partitioned on ``order`` (boundaries
    from a sample, so partitions are balanced when ``order`` is unique) and
    the partition is the bucket.
    They are written once, as a second sample could cut them elsewhere.
    """
    order = _cols(order)
    if bucket is None:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        b = written_table(df.repartitionByRange(n, *order).withColumn(BUCKET, F.spark_partition_id()), "ranges")
    else:
        b = df.withColumn(BUCKET, bucket)
    local = b.withColumn("__rn", F.row_number().over(Window.partitionBy(BUCKET).orderBy(*order)))
    counts = b.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        BUCKET,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return local.join(offsets, BUCKET).withColumn(
        out, (F.col("__offset") + F.col("__rn") - 1 + start_col).cast("bigint")
    ).drop("__rn", "__offset", BUCKET)


def id_bucket(c: str, bits: int = 16) -> Column:
    """Bucket of an integer key: consecutive runs of 2**bits values."""
    return F.shiftright(F.col(c), bits)


def time_bucket(c: str, seconds: int = 60) -> Column:
    """Bucket of a timestamp: fixed windows of ``seconds``."""
    return F.floor(F.unix_micros(F.col(c)) / F.lit(seconds * 1_000_000))
