"""Bucketed ordered steps agree with a plain sequential computation."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shedlab.operators.ordered import carry_last, dense_number, id_bucket, running_sum

rows_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 5000), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_running_sum_and_carry_last(spark, rows):
    df = spark.createDataFrame(rows, "k int, o long, v int")
    small = id_bucket("o", 4)  # buckets of 16 values, so groups span many buckets
    rs = {(r.k, r.o): r.s for r in running_sum(df.fillna(0, ["v"]), ["k"], ["o"], "v", small, "s").collect()}
    cl = {(r.k, r.o): r.c for r in carry_last(df, ["k"], ["o"], "v", small, "c", inclusive=False).collect()}
    for k in {r[0] for r in rows}:
        total, last = 0, None
        for _, o, v in sorted(r for r in rows if r[0] == k):
            total += v or 0
            assert rs[(k, o)] == total
            assert cl[(k, o)] == last
            if v is not None:
                last = v


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=80, unique=True), st.integers(0, 100))
def test_dense_number_is_gap_free(spark, keys, start):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.n for r in dense_number(df, ["k"], id_bucket("k", 8), "n", start).collect()}
    assert got == {k: start + i for i, k in enumerate(sorted(keys))}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 10**6)), min_size=1, max_size=80, unique=True))
def test_dense_number_with_range_buckets(spark, keys):
    df = spark.createDataFrame(keys, "a int, b long")
    got = {(r.a, r.b): r.n for r in dense_number(df, ["a", "b"], None, "n").collect()}
    assert got == {k: 1 + i for i, k in enumerate(sorted(keys))}


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") % 7).alias("k"), (F.col("id") * 13 % 3001).alias("o"), F.lit(1).alias("v"))
    a = running_sum(df.repartition(1), ["k"], ["o"], "v", id_bucket("o", 6), "s").collect()
    b = running_sum(df.repartition(13), ["k"], ["o"], "v", id_bucket("o", 6), "s").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
