"""Plan checks over real tables: Python only in the two batch decoders,
filters and column pruning at the scans."""

import os

from shedlab.operators import normalize as N
from shedlab.operators import results as R
from shedlab.operators import typed
from shedlab.sources.store import read_store


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_row_at_a_time_python(spark, data_dir):
    s = read_store(spark, os.path.join(data_dir, "sf0.001"))
    norm = N.Normalized(s, materialize=None)
    plan = plan_text(R.test_status(norm.tests(), R.current_results(s.itemmeta)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInArrow" in plan


def test_meta_key_filters_reach_the_scan(spark, data_dir):
    s = read_store(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(typed.read_typed_orders(s))
    assert "PushedFilters: [In(meta_key" in plan or "PushedFilters: [IsNotNull(meta_key), In(meta_key" in plan
    assert "ReadSchema: struct<meta_id:bigint,post_id:bigint,meta_key:string,meta_value:string>" in plan
    posts_scan = [line for line in plan.splitlines() if "ReadSchema: struct<ID:bigint" in line]
    assert posts_scan and "post_type" in posts_scan[0] and "post_content" not in posts_scan[0]
