"""Input that must neither end a job nor get lost.  All of it is made up for the tests."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shedlab.functions import sqldump
from shedlab.functions.text import sanitize_text
from shedlab.operators import exports, pricing
from shedlab.sources import dump


def test_nested_octets_are_removed_at_any_depth(spark):
    nested = "a" + "%" * 40 + "20" * 40 + "b"
    df = spark.createDataFrame([(nested,), ("50% off",), (None,)], "t string")
    assert [r[0] for r in df.select(sanitize_text("t")).collect()] == ["ab", "50% off", None]


def dump_lines(spark, bad):
    names = ["wc_orders_posts", "wc_orders_postmeta", "wc_orders_items", "wc_orders_itemmeta"]
    rows = [(f"{n}.sql", 1, "INSERT INTO `x` VALUES (1,2,'a','b');") for n in names[1:]]
    return spark.createDataFrame([*rows, (f"{names[0]}.sql", 1, "-- nothing"), (f"{names[1]}.sql", 2, bad)], "file_name string, line_no int, line string")


@pytest.mark.parametrize("bad", ["INSERT INTO `x` VALUES (1,2,'a;", "INSERT INTO `x` VALUES ('k',2,'a','b');", "INSERT INTO x VALUES (1,2,'a');",
                                 "INSERT LOW_PRIORITY INTO x VALUES (1,2,'a','b');", "INSERT INTO x SET meta_id = 1;", "/* a note */ insert into x values"])
def test_an_unreadable_insert_stops_the_load(spark, bad):
    assert dump.load_dump(dump_lines(spark, "SET x = 1;")).postmeta.count() == 1
    with pytest.raises(Exception, match="unreadable INSERT|without a key"):
        dump.load_dump(dump_lines(spark, bad)).postmeta.collect()


@pytest.mark.parametrize("text, readable", [
    ("INSERT INTO `x` VALUES (1,NULL,'a\\'b;','it''s'),\n ('2', -1.5, '', 'x');", True),
    ("insert ignore into x(a, b)values(1,2) on duplicate key update b = 3;", True),
    ("INSERT INTO x VALUES (1,2,'a');", False),
    ("INSERT INTO `a table` VALUES (1,2,'a','b')", True),
    ("INSERT INTO x VALUES (1,2,'a','b') (2,2,'a','b');", False),
    ("INSERT INTO x VALUES (1,2,'a','b'),;", False),
    ("INSERT INTO x VALUES (9223372036854775808,2,'a','b');", False),
    ("INSERT INTO x VALUES (1,2,now(),'b');", False),
    ("INSERT INTO x SELECT 1;", False),
])
def test_inserts_are_read_in_full_or_reported(text, readable):
    assert (sqldump.insert_error(text, 4) is None) == readable


def test_unreadable_inserts_are_listed_with_their_place(spark):
    lines = ["-- a comment;x", "", "SET x = 1;", "", "-- rows", "INSERT INTO x", "VALUES (1,2,'a;", "INSERT INTO x VALUES (1,2,'a','b');", "insert into x values"]
    rows = [("A_wc_orders_postmeta.sql", i, line) for i, line in enumerate(lines, 1)] + [("other.sql", 1, lines[7]), ("other.sql", 2, None)]
    found = dump.dump_errors(spark.createDataFrame(rows, "file_name string, line_no int, line string")).drop("error")
    assert sorted(map(tuple, found.collect())) == [("A_wc_orders_postmeta.sql", 2, 6), ("A_wc_orders_postmeta.sql", 4, 9), ("other.sql", 1, 1)]


def test_customers_are_numbered_once_each(spark):
    n = 300_000
    users = spark.range(n).select(F.col("id").alias("user_id"), F.lit("customer").alias("role"), F.concat(F.lit("N"), F.col("id") % 1000).alias("first_name"), F.lit("L").alias("last_name"), F.lit("e").alias("email"))
    found = exports.customer_directory(users).agg(F.count_distinct("sort_pos"), F.min("sort_pos"), F.max("sort_pos")).first()
    assert tuple(found) == (n, 1, n)


def test_worklist_holds_only_tests_of_its_orders(spark):
    orders = spark.createDataFrame([(1, "A", "B")], "order_id bigint, first_name string, last_name string")
    schema = "order_id bigint, item_id bigint, specimen_no int, entry_pos int, kind string, slot int, specimen_id string, test string, test_type string"
    tests = spark.createDataFrame([(o, o, 1, 0, "M", 0, "S", "T", "main") for o in (1, 2)], schema)
    row, = exports.worklist(orders, tests).collect()
    assert (row["row_no"], row["order_id"], row["Customer Name"], row["Unique ID"]) == (1, 1, "A B", "1-M_1_0")


def test_legacy_options_keep_stored_order(spark):
    form = '{"calculators":[{"ccb_fields":[{},{"groupElements":[{},{},{},{"options":[{"optionText":" b "},{},{"optionText":"a"}]},{}]}]}]}'
    rows = spark.createDataFrame([(2, "ccb_demo_import_content", "broken"), (1, "ccb_demo_import_content", form)], "option_id bigint, option_name string, option_value string")
    assert [tuple(r) for r in pricing.legacy_test_options(rows).orderBy("pos").collect()] == [("maintest", 0, " b ", " b "), ("maintest", 1, None, None), ("maintest", 2, "a", "a")]


def test_quoted_table_names_may_hold_spaces(spark):
    rows = dump.load_dump(dump_lines(spark, "/* a note */ INSERT INTO `my shop` (meta_value, meta_id) VALUES (1,2);")).postmeta
    assert {(r.meta_id, r.meta_value) for r in rows.collect()} == {(1, "b"), (2, "1")}


def test_the_rows_of_many_statements_come_in_small_batches():
    """A task must not hold the rows of all statements that it is handed at once."""
    value = "x" * 1000
    text = "INSERT INTO t VALUES " + ",".join(f"({i},'{value}')" for i in range(100)) + ";"
    names = ["file_name", "stmt_no", "text", "width"]
    given = pa.RecordBatch.from_arrays([pa.array(c) for c in (["a.sql"] * 50, range(50), [text] * 50, [2] * 50)], names=names)
    batches = list(sqldump.tuple_batches(iter([given])))
    assert max(b.num_rows for b in batches) <= 1100
    rows = [(r["stmt_no"], r["tuple_no"], r["fields"]) for b in batches for r in b.to_pylist()]
    assert rows == [(s, i, [str(i), value]) for s in range(50) for i in range(100)]
