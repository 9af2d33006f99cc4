"""Order selection, labels, pagination, sheet and notifications."""

import csv
import datetime as dt
import os

from pyspark.sql import functions as F

from shedlab.operators import exports as X

ORDERS = "order_id bigint, status string, created timestamp_ntz, created_gmt timestamp_ntz, customer_id bigint, first_name string, last_name string, email string"


def orders(spark):
    d = dt.datetime
    return spark.createDataFrame(
        [(1, "completed", d(2024, 1, 1, 0, 0), d(2024, 1, 1), 7, "Ann", "Lee", "a@x"),
         (2, "processing", d(2024, 1, 31, 23, 59), d(2024, 2, 1), 8, None, "Ng", " B@X "),
         (3, "cancelled", d(2024, 1, 15), d(2024, 1, 15), 7, "Cy", "Ro", "c@x"),
         (4, "on-hold", d(2024, 2, 1), d(2024, 2, 1), 0, "Di", "Wu", "d@x")],
        ORDERS,
    )


def ids(df):
    return sorted(r.order_id for r in df.collect())


def test_filter_orders(spark):
    o = orders(spark)
    assert ids(X.filter_orders(o)) == [1, 2, 4]
    assert ids(X.filter_orders(o, start="2024-01-01", end="2024-01-31")) == [1, 2]
    assert ids(X.filter_orders(o, end="2024-01-01")) == [1, 2, 4]  # dates apply only with a start
    assert ids(X.filter_orders(o, customer_id=7)) == [1]
    assert ids(X.filter_orders(o, ids=[3, 4])) == [3, 4]


def test_orders_with_products_keeps_all_items(spark):
    items = spark.createDataFrame([(10, 1, 1020), (11, 1, 7000), (12, 2, 7000), (13, 4, 5962)],
                                  "item_id bigint, order_id bigint, product_id bigint")
    got = sorted((r.order_id, r.item_id) for r in X.orders_with_products(X.filter_orders(orders(spark)), items).collect())
    assert got == [(1, 10), (1, 11), (4, 13)]


def test_customer_directory(spark):
    users = spark.createDataFrame(
        [(1, "customer", "bob", "Z", "b@x"), (2, "customer", None, "Q", "q@x"), (3, "admin", "al", "A", "a@x"),
         (4, "customer", "Bob", None, "c@x"), (5, "customer", "Émile", "E", "e@x"), (6, "customer", "bob", "Y", "y@x")],
        "user_id bigint, role string, first_name string, last_name string, email string",
    )
    got = [(r.user_id, r.label) for r in X.customer_directory(users).orderBy("sort_pos").collect()]
    assert got == [(2, " Q (q@x)"), (4, "Bob  (c@x)"), (1, "bob Z (b@x)"), (6, "bob Y (y@x)"), (5, "Émile E (e@x)")]


TESTS = "order_id bigint, item_id bigint, specimen_no int, entry_pos int, kind string, slot int, test_type string, test string, specimen_id string"


def test_labels_and_pages(spark):
    rows = [(1, 10, 1 + i // 3, 0, "S", i % 3, "panel", f"T{i}", "A") for i in range(7)]
    rows += [(1, 11, 1, 0, "S", i, "panel", f"U{i}", "B") for i in range(4)]
    rows += [(2, 20, 1, 3, "M", 0, "main", "Albino", "C"), (2, 20, 1, 0, "M", 0, "implied", "Colubrid Sex", "C"),
             (2, 20, 1, 5, "S", 0, "pick3", "Pied", "C")]
    tests = spark.createDataFrame(rows, TESTS)
    specs = spark.createDataFrame([(10, 1, "het A"), (20, 1, "")], "item_id bigint, specimen_no int, genetics string")
    labels = X.test_labels(orders(spark), tests, specs)
    caps = {r.test_type: r.caption for r in labels.collect()}
    assert caps == {"panel": "Test", "main": "Requested Test", "implied": "Requested Test", "pick3": "Additional Test"}
    gen = {(r.item_id, r.specimen_no): r.genetics for r in labels.collect()}
    assert gen[(10, 1)] == "het A" and gen[(10, 2)] == "" and gen[(20, 1)] == ""
    pages = X.paginate_labels(labels).collect()
    breaks = sorted((r.item_id, r.label_no) for r in pages if r.break_after)
    assert breaks == [(10, 5)]
    assert all(r.label_no is None for r in pages if r.item_id == 20)


def test_mutation_sheet(spark):
    specs = spark.createDataFrame(
        [(10, 1, "panel", " A1 ", "het"), (20, 1, "legacy", "B", ""), (20, 2, "legacy", "C", "x")],
        "item_id bigint, specimen_no int, format string, specimen_id string, genetics string",
    )
    items = spark.createDataFrame([(10, 1), (20, 2)], "item_id bigint, order_id bigint")
    panel = spark.createDataFrame([(10, 1, 0, "(Pied)"), (10, 1, 2, "Clown")], "item_id bigint, specimen_no int, slot int, test string")
    sheet = spark.createDataFrame(
        [(20, 3, 1, "M", 0, "Albino"), (20, 4, 1, "S", 0, "Ghost"), (20, 6, 1, "S", 0, "Lesser")],
        "item_id bigint, entry_pos int, specimen_no int, kind string, slot int, test string",
    )
    long = X.mutation_sheet_long(orders(spark), items, specs, panel, sheet)
    got = sorted((r.item_id, r.specimen_no, r.col_no, r.mutation, r.shade_id, r.Customer) for r in long.collect())
    assert got == [(10, 1, 1, "Pied", "A1", "Ann Lee"), (10, 1, 3, "Clown", "A1", "Ann Lee"),
                   (20, 1, 1, "Albino", "B", "Ng"), (20, 1, 2, "Lesser", "B", "Ng"), (20, 2, 0, "", "C", "Ng")]
    wide = X.mutation_sheet_wide(long)
    assert wide.columns == ["Customer", "Shade Id", "Known Genetics", "mutation 1", "mutation 2", "mutation 3"]


def test_notification_outbox(spark):
    req = spark.createDataFrame(
        [(1, 1, "update", None), (2, 2, "complete", "yes"), (3, 2, "complete", "Yes"), (4, 9, "update", None),
         (5, 4, "complete", "yes ")],
        "request_id bigint, order_id bigint, kind string, send_flag string",
    )
    got = sorted((r.request_id, r.recipient, r.first_name) for r in X.notification_outbox(orders(spark), req).collect())
    assert got == [(1, "a@x", "Ann"), (2, " B@X ", "")]


def test_progress_and_pending(spark):
    status = spark.createDataFrame(
        [(1, "Complete"), (1, "Pending"), (2, "Complete"), (4, "Pending"), (4, "Pending")],
        "order_id bigint, state string",
    )
    prog = {r.order_id: (r.tests, r.complete, r.pending, r.all_complete) for r in X.order_test_progress(orders(spark), status).collect()}
    assert prog == {1: (2, 1, 1, False), 2: (1, 1, 0, True), 4: (2, 0, 2, False)}
    pend = {r.customer_id: (r.orders, r.pending_tests) for r in X.pending_tests_by_customer(X.filter_orders(orders(spark)), status).collect()}
    assert pend == {7: (1, 1), 0: (1, 2)}


def test_documents_are_escaped(spark):
    lines = spark.createDataFrame([(1, 1, "test", "<Albino>", "A & B")], "order_id bigint, line_no int, line_type string, label string, value string")
    doc = X.render_documents(lines).first()
    assert doc.name == "order-1-report.html" and "&lt;Albino&gt;" in doc.html and "A &amp; B" in doc.html


def test_results_by_test(spark):
    status = spark.createDataFrame(
        [("panel", "Pied", "Negative", "Complete"), ("panel", "Pied", "Negative", "Complete"),
         ("panel", "Pied", "", "Pending"), ("main", "Albino", "Homozygous", "Complete"), ("panel", "Clown", "", "Pending")],
        "test_type string, test string, result string, state string",
    )
    got = {tuple(r) for r in X.results_by_test(status).collect()}
    assert got == {("panel", "Pied", "Complete", "Negative", 2), ("panel", "Pied", "Pending", "", 1),
                   ("main", "Albino", "Complete", "Homozygous", 1), ("panel", "Clown", "Pending", "", 1)}


def test_label_sheets_show_each_label_in_order(spark, tmp_folder):
    rows = [(1, 10, 1, 0, "S", i, "panel", f"T{i}", "<i>A</i>") for i in range(6)]
    rows += [(2, 20, 1, 0, "M", 0, "implied", "Sex", None), (2, 20, 1, 3, "M", 0, "main", "Albino & Co", "C")]
    specs = spark.createDataFrame([(10, 1, "het  A")], "item_id bigint, specimen_no int, genetics string")
    sheets = X.label_sheets(X.test_labels(orders(spark), spark.createDataFrame(rows, TESTS), specs)).persist()
    first, second = sheets.orderBy("order_id").collect()
    assert (first.labels, first.page_breaks, second.labels, second.page_breaks) == (6, 1, 2, 0)
    label = "<section><p>Ann Lee</p><p>Order 1</p><p>&lt;i&gt;A&lt;/i&gt;</p><p>Test: T%d</p><p>het  A</p></section>\n"
    assert "".join(label % i for i in range(5)) + X.PAGE_BREAK + label % 5 in first.html
    assert second.html.index("Albino &amp; Co") < second.html.index("<p></p><p>Requested Test: Sex</p><p></p>")
    X.write_documents(sheets, f"{tmp_folder}/html")
    X.write_documents(sheets, f"{tmp_folder}/html")  # as a task that is tried again does
    assert sorted(os.listdir(f"{tmp_folder}/html")) == ["1.html", "2.html"]
    for sheet in (first, second):
        with open(f"{tmp_folder}/html/{sheet.order_id}.html", encoding="utf-8") as written:
            assert written.read() == sheet.html


def test_sheet_is_one_ordered_file(spark, tmp_folder):
    df = spark.range(5000).select("id", F.concat(F.lit('say "hi", '), F.col("id")).alias("Known Genetics")).repartition(7).orderBy("id")
    X.write_csv(df, f"{tmp_folder}/sheet.csv")
    with open(f"{tmp_folder}/sheet.csv", newline="", encoding="utf-8") as sheet:
        head, *rows = csv.reader(sheet)
    assert head == ["id", "Known Genetics"] and rows == [[str(i), f'say "hi", {i}'] for i in range(5000)]
