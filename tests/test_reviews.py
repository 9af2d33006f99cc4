"""Reviews for staff, worked by hand.  All rows are made up for the tests."""

from shedlab.operators import reviews

STATUS = "order_id bigint, item_id bigint, specimen_no int, entry_pos int, kind string, slot int, test_type string, test string, result string, state string"


def status(spark, *rows):
    """(order, item, specimen, slot, test, result) of panel tests."""
    full = [(o, i, s, 0, "S", k, "implied" if t == "Sex" else "panel", t, r, "Complete" if r else "Pending") for o, i, s, k, t, r in rows]
    return spark.createDataFrame(full, STATUS)


def orders(spark):
    rows = [(1, 7, "Ann", "a@example.test"), (2, 7, "Ann", None), (3, 0, None, "c@example.test"), (4, 8, "Bo", "b@example.test")]
    return spark.createDataFrame(rows, "order_id bigint, customer_id bigint, first_name string, email string")


def specimens(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id bigint, specimen_no int, specimen_id string, genetics string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_import_review(spark):
    key = "item_id bigint, kind string, specimen_no int, slot int"
    stored = spark.createDataFrame([(1, "S", 1, 0, "Negative"), (1, "S", 1, 1, "Negative"), (1, "S", 1, 2, "Negative"), (1, "S", 1, 3, "")], f"{key}, result string")
    sheet = [("a", i, 1, "S", 1, slot, True, result) for i, (slot, result) in enumerate([(0, "x"), (0, "Negative"), (1, ""), (2, "Homozygous"), (3, ""), (4, "new"), (5, "lost")])]
    classified = spark.createDataFrame(sheet, "file_name string, line_no int, item_id bigint, kind string, specimen_no int, slot int, storable boolean, result string")
    tests = spark.createDataFrame([(1, "S", 1, s) for s in (0, 1, 2, 3, 4, 4)], key)
    assert rows(reviews.import_review(stored, classified, tests)) == [
        (1, "S", 1, 1, "Negative", "", "erased", True), (1, "S", 1, 2, "Negative", "Homozygous", "changed", True), (1, "S", 1, 5, None, "lost", "added", False)]


def test_unseen_results(spark):
    key = "item_id bigint, kind string, specimen_no int, slot int"
    stored = spark.createDataFrame([(i, "S", 1, s, r) for i, s, r in ((1, 0, "a"), (1, 1, "b"), (1, 2, ""), (2, 0, "c"), (3, 0, "d"), (9, 0, "e"))], f"{key}, result string")
    tests = spark.createDataFrame([(1, "S", 1, 0)], key)
    line_items = spark.createDataFrame([(1,), (2,)], "item_id bigint")
    items = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "order_item_id bigint, order_id bigint")
    assert rows(reviews.unseen_results(stored, tests, line_items, items)) == [
        (1, "S", 1, 1, 10, "b", "no_such_test"), (2, "S", 1, 0, 20, "c", "no_tests"), (3, "S", 1, 0, 30, "d", "no_item"), (9, "S", 1, 0, None, "e", "no_item")]


def test_conflicting_results(spark):
    animals = specimens(spark, (1, 1, "K1", None), (2, 1, "K1", None), (3, 1, "K1", None), (4, 1, "", None))
    tested = status(spark, (1, 1, 1, 0, "Pied", "Negative"), (2, 2, 1, 0, "Pied", "Homozygous"), (2, 2, 1, 1, "Pied", "Negative"), (1, 1, 1, 2, "Pied", "Need new shed"),
                    (3, 3, 1, 0, "Pied", "Heterozygous"), (1, 1, 1, 1, "Sex", "Male"), (2, 2, 1, 3, "Sex", "Negative"), (4, 4, 1, 0, "Pied", "Negative"), (4, 4, 1, 1, "Pied", "Homozygous"))
    assert rows(reviews.conflicting_results(orders(spark), animals, tested)) == [(7, "K1", "Pied", ["Homozygous", "Negative"], 3, 2)]


def test_resample_requests(spark):
    tested = status(spark, (1, 1, 1, 0, "A", "Need new shed"), (1, 1, 1, 1, "B", "Shed Not Received"), (1, 1, 1, 2, "C", "need new shed"), (1, 1, 2, 0, "A", "Negative"), (99, 5, 1, 0, "A", "Need new shed"))
    assert rows(reviews.resample_requests(orders(spark), specimens(spark, (1, 1, "K1", None)), tested)) == [(1, 1, 1, "K1", 1, 1, "Ann", "a@example.test")]


def test_completion_notices(spark):
    tested = status(spark, (1, 1, 1, 0, "A", "Negative"), (2, 2, 1, 0, "A", "Negative"), (2, 2, 1, 1, "A", "Rerun in progress"), (3, 3, 1, 0, "A", ""), (4, 4, 1, 0, "A", "Negative"))
    outbox = spark.createDataFrame([(2, "complete"), (3, "update"), (4, "update")], "order_id bigint, kind string")
    assert rows(reviews.completion_notices(orders(spark), tested, outbox)) == [(1, "not_told", 1, 0, "a@example.test"), (2, "told_early", 2, 1, None)]


def test_genetics_contradictions(spark):
    stated = specimens(spark, (1, 1, "K", " HET  pied, visual Clown,het Pied,66% het Albino, poss het Albino, Albino,het Banana"), (1, 2, "L", None))
    items = spark.createDataFrame([(1, 5)], "item_id bigint, product_id bigint")
    catalog = spark.createDataFrame([(5, ["Pied", "clown ", "Albino"]), (6, ["Banana"])], "product_id bigint, recessives array<string>")
    tested = status(spark, (1, 1, 1, 0, "Pied", "Negative"), (1, 1, 1, 1, "Clown", "Homozygous"), (1, 1, 1, 2, "Albino", "Negative"), (1, 1, 1, 3, "Banana", "Negative"), (1, 1, 2, 0, "Pied", "Negative"))
    assert rows(reviews.genetics_contradictions(stated, items, catalog, tested)) == [(1, 1, 1, 0, "S", 0, "panel", "Pied", "Heterozygous", "Negative")]


def test_unoffered_corrections(spark):
    edits = [(1, 1, "tests", 0, "Pied"), (2, 1, "tests", 0, "pied"), (3, 1, "subtest", 0, "x"), (4, 2, "subtest", 0, "Pied"), (5, 2, "subtest", 0, "Clown"), (6, 2, "subtest", None, "x"), (7, 3, "tests", 0, "x")]
    corrections = spark.createDataFrame(edits, "seq bigint, item_id bigint, item_type string, sub_key int, value string")
    decoded = spark.createDataFrame([(1, 5, [1], None), (2, 5, [], 1), (3, 5, None, None)], "item_id bigint, product_id bigint, panel array<int>, calc int")
    catalog = spark.createDataFrame([(5, ["Pied"])], "product_id bigint, tests array<string>")
    legacy = spark.createDataFrame([("subtest", "Clown"), ("maintest", "Pied")], "list string, value string")
    assert rows(reviews.unoffered_corrections(corrections, decoded, catalog, legacy)) == [(2, 1, "tests", "pied"), (4, 2, "subtest", "Pied")]


def test_link_customers(spark):
    owners = [(1, 7, "A@x.test "), (2, 0, "a@x.test"), (3, 7, "b@x.test"), (4, 8, "B@X.test"), (5, 8, None), (6, 0, None), (7, 0, " "), (8, None, "c@x.test"), (9, 9, "É@x.test"), (10, 0, "é@x.test")]
    found = rows(reviews.link_customers(spark.createDataFrame(owners, "order_id bigint, customer_id bigint, email string")))
    assert sorted(found) == [(i, 1, 5) for i in range(1, 6)] + [(6, 6, 1), (7, 7, 1), (8, 8, 1), (9, 9, 2), (10, 9, 2)]
