"""Order selection and the documents staff and customers work from:
worklist, wide mutation sheet, labels, result report and notifications."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shedlab import config as C
from shedlab.functions.text import php_trim, remove_parentheses
from shedlab.operators.ordered import dense_number, id_bucket
from shedlab.sources.files import join_parts, write_files


# ---------------------------------------------------------------- selection

def filter_orders(
    orders: DataFrame,
    statuses: Sequence[str] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    customer_id: int = 0,
    ids: Sequence[int] | None = None,
) -> DataFrame:
    """Orders for an export.  No statuses means completed, processing and
    on-hold; dates apply only when ``start`` is given, as whole local days;
    customer 0 means anyone; an ID list keeps exactly those orders."""
    if ids is not None:
        return orders.filter(F.col("order_id").isin(list(ids)))
    out = orders.filter(F.col("status").isin(list(statuses or C.DEFAULT_STATUSES)))
    if start is not None:
        out = out.filter(F.col("created") >= F.to_timestamp_ntz(F.lit(str(start))))
        if end is not None:
            out = out.filter(F.col("created") < F.to_timestamp_ntz(F.date_add(F.to_date(F.lit(str(end))), 1)))
    if customer_id:
        out = out.filter(F.col("customer_id") == customer_id)
    return out


def orders_with_products(orders: DataFrame, line_items: DataFrame, products=C.PANEL_PRODUCTS) -> DataFrame:
    """Line items (all products) of orders having an item of ``products``."""
    items = line_items.join(orders.select("order_id"), "order_id", "left_semi")
    qualifying = items.filter(F.col("product_id").isin(list(products))).select("order_id")
    return items.join(qualifying, "order_id", "left_semi").select("order_id", "item_id", "product_id")


def customer_directory(users: DataFrame) -> DataFrame:
    """Users in the customer role as 'first last (email)', numbered by first name."""
    customers = users.filter(F.col("role") == "customer")
    label = F.concat(
        F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")),
        F.lit(" ("), F.coalesce("email", F.lit("")), F.lit(")"),
    )
    # Binary string order with nulls first, ties by user ID; range buckets
    # keep a common first name from landing in one task.
    key = customers.withColumn("_name_null", F.col("first_name").isNotNull().cast("int")).withColumn(
        "_name_bin", F.col("first_name").cast("binary")
    )
    numbered = dense_number(key, ["_name_null", "_name_bin", "user_id"], None, "sort_pos")
    return numbered.select("user_id", label.alias("label"), F.col("sort_pos").cast("int"))


def billing_name(first="first_name", last="last_name"):
    return F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit("")))


# ---------------------------------------------------------------- worklist

def unique_id(item="item_id", kind="kind", specimen_no="specimen_no", slot="slot"):
    return F.format_string("%d-%s_%d_%d", F.col(item), F.col(kind), F.col(specimen_no), F.col(slot))


def worklist(orders: DataFrame, tests: DataFrame) -> DataFrame:
    """One row per test of ``orders`` for the lab to fill in, numbered by order, item,
    specimen, entry and slot.  Implied tests are left out."""
    t = tests.filter(F.col("test_type") != "implied").join(
        orders.select("order_id", "first_name", "last_name"), "order_id"
    )
    numbered = dense_number(
        t, ["order_id", "item_id", "specimen_no", "entry_pos", "kind", "slot"], id_bucket("order_id", 10), "row_no"
    )
    return numbered.select(
        "row_no", "order_id", "item_id", "specimen_no", "entry_pos", "kind", "slot",
        billing_name().alias("Customer Name"),
        F.col("specimen_id").alias("Snake ID"),
        unique_id().alias("Unique ID"),
        F.col("test").alias("Test"),
        F.lit("").alias("Result"),
    )


# ---------------------------------------------------------------- wide sheet

def mutation_sheet_long(
    orders: DataFrame, items: DataFrame, specimens: DataFrame, panel_tests: DataFrame, sheet_tests: DataFrame
) -> DataFrame:
    """The wide export in long form: one row per specimen and filled mutation
    column.  Panel slot k is column k+1; a legacy main test is column 1 and
    secondary slot k column k+2, a later entry overwriting an earlier one.
    Specimens without tests give one row with column 0 and ''."""
    panel_cols = panel_tests.select(
        "item_id", "specimen_no", (F.col("slot") + 1).alias("col_no"), F.lit(0).alias("entry_pos"),
        remove_parentheses("test").alias("mutation"),
    )
    legacy_cols = sheet_tests.select(
        "item_id", "specimen_no",
        F.when(F.col("kind") == "M", F.lit(1)).otherwise(F.col("slot") + 2).alias("col_no"),
        "entry_pos", F.col("test").alias("mutation"),
    )
    cols = panel_cols.unionByName(legacy_cols).groupBy("item_id", "specimen_no", "col_no").agg(
        F.max_by("mutation", "entry_pos").alias("mutation")
    )
    specs = specimens.join(items.select("item_id", "order_id"), "item_id")
    with_cols = specs.join(cols, ["item_id", "specimen_no"], "left")
    named = with_cols.join(orders.select("order_id", "first_name", "last_name"), "order_id", "left")
    return named.select(
        "order_id", "item_id", "specimen_no",
        php_trim(billing_name()).alias("Customer"),
        php_trim(F.col("specimen_id")).alias("shade_id"),
        F.col("genetics").alias("known_genetics"),
        F.coalesce(F.col("col_no"), F.lit(0)).cast("int").alias("col_no"),
        F.coalesce(F.col("mutation"), F.lit("")).alias("mutation"),
    )


def mutation_sheet_wide(long: DataFrame, col_numbers: Sequence[int] | None = None) -> DataFrame:
    """Pivot the long sheet to Customer, Shade Id, Known Genetics, mutation 1..n.

    ``col_numbers`` fixes the columns; otherwise they are the distinct
    column numbers present (one small aggregate, the only value that reaches
    the Spark driver)."""
    if col_numbers is None:
        col_numbers = sorted(r.col_no for r in long.filter("col_no > 0").select("col_no").distinct().collect())
    wide = long.groupBy("order_id", "item_id", "specimen_no", "Customer", "shade_id", "known_genetics").pivot(
        "col_no", list(col_numbers)
    ).agg(F.first("mutation"))
    return wide.orderBy("order_id", "item_id", "specimen_no").select(
        "Customer", F.col("shade_id").alias("Shade Id"), F.col("known_genetics").alias("Known Genetics"),
        *[F.col(str(n)).alias(f"mutation {n}") for n in col_numbers],
    )


CSV_OPTIONS = {
    "header": "true", "escape": '"', "quoteAll": "false", "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header, quoting like a spreadsheet and leaving
    missing values empty.  An ordered ``df`` (a global sort) is written in
    parts, which are then joined in that order."""
    parts = f"{path}-parts"
    df.write.mode("errorifexists").options(**CSV_OPTIONS | {"header": "false"}).csv(parts)
    head = io.StringIO()
    csv.writer(head, lineterminator="\n").writerow(df.columns)
    join_parts(df.sparkSession, parts, path, head.getvalue())


def write_mutation_sheet(long: DataFrame, folder: str, now: dt.datetime | None = None) -> str | None:
    """Write the wide sheet as one file with a timestamped name; nothing if no row."""
    if long.isEmpty():
        return None
    stamp = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%d-%H-%M-%S")
    path = os.path.join(folder, f"orders-export-{stamp}.csv")
    write_csv(mutation_sheet_wide(long), path)
    return path


# ---------------------------------------------------------------- labels

CAPTIONS = {"panel": "Test", "main": "Requested Test", "implied": "Requested Test",
            "secondary": "Additional Test", "pick3": "Additional Test"}


def test_labels(orders: DataFrame, tests: DataFrame, specimens: DataFrame) -> DataFrame:
    """One sample label per test: name, order, specimen, caption, test and the
    specimen's own genetics ('' if none)."""
    caption = F.lit(None).cast("string")
    for t, text in CAPTIONS.items():
        caption = F.when(F.col("test_type") == t, F.lit(text)).otherwise(caption)
    t = tests.join(orders.select("order_id", "first_name", "last_name"), "order_id")
    t = t.join(specimens.select("item_id", "specimen_no", F.col("genetics").alias("_gen")), ["item_id", "specimen_no"], "left")
    return t.select(
        "order_id", "item_id", "specimen_no", "entry_pos", "kind", "slot", "test_type",
        php_trim(billing_name()).alias("name"), "specimen_id", caption.alias("caption"), "test",
        F.coalesce(F.col("_gen"), F.lit("")).alias("genetics"),
    )


def _on_pages(labels: DataFrame, per_page: int) -> DataFrame:
    """``labels`` with ``label_no`` and ``break_after``."""
    panel = F.col("test_type") == "panel"
    number = F.row_number().over(Window.partitionBy("item_id", panel).orderBy("specimen_no", "slot"))
    return labels.withColumn("label_no", F.when(panel, number)).withColumn(
        "break_after", F.coalesce(F.col("label_no") % per_page == 0, F.lit(False))
    )


def paginate_labels(labels: DataFrame, per_page: int = C.LABELS_PER_PAGE) -> DataFrame:
    """Forced page breaks after every ``per_page``-th panel label of an item;
    the count restarts per item and legacy labels never force a break."""
    return _on_pages(labels, per_page).select(
        "item_id", "specimen_no", "entry_pos", "kind", "slot", "test_type", "label_no", "break_after"
    )


PAGE_BREAK = '<div style="page-break-after: always"></div>\n'


def label_sheets(labels: DataFrame, per_page: int = C.LABELS_PER_PAGE) -> DataFrame:
    """One printable HTML document per order: (order_id, labels, page_breaks, html).

    Labels stand by item, specimen, entry and slot, implied tests last in their
    specimen.  Each shows customer, order, specimen, test and genetics on lines
    of their own, empty ones included."""
    lines = [F.col("name"), F.format_string("Order %d", "order_id"), F.col("specimen_id"),
             F.concat_ws(": ", "caption", "test"), F.col("genetics")]
    shown = F.concat(*[F.concat(F.lit("<p>"), html_escape(F.coalesce(c, F.lit(""))), F.lit("</p>")) for c in lines])
    html = F.concat(F.lit("<section>"), shown, F.lit("</section>\n"), F.when(F.col("break_after"), PAGE_BREAK).otherwise(""))
    placed = F.struct("item_id", "specimen_no", (F.col("test_type") == "implied").alias("implied"), "entry_pos", "slot", "kind", html.alias("html"))
    per_order = _on_pages(labels, per_page).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if("break_after").alias("page_breaks"),
        F.array_sort(F.collect_list(placed)).alias("sheet"),
    )
    head = ('<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>Sample labels</title>'
            "<style>p { margin: 0; min-height: 1.2em; white-space: pre-wrap }</style></head><body>\n")
    body = F.array_join(F.transform("sheet", lambda label: label["html"]), "")
    return per_order.select("order_id", "labels", "page_breaks", F.concat(F.lit(head), body, F.lit("</body></html>\n")).alias("html"))


def write_documents(documents: DataFrame, folder: str) -> int:
    """Write the ``html`` of each order as the file ``<order_id>.html`` in ``folder``."""
    return write_files(documents.select(F.format_string("%d.html", "order_id").alias("name"), F.col("html").alias("content")), folder)


# ---------------------------------------------------------------- reports

#: Sorts after the part of any stored entry.
LAST_PART = (1 << 31) - 1
SECTION_TITLES = {"main": "Main Test", "secondary": "Secondary Test", "pick3": "3 Tests"}


def result_report_lines(line_items: DataFrame, specimens: DataFrame, attributes: DataFrame, status: DataFrame) -> DataFrame:
    """Ordered lines of each order's result report.

    Per specimen: its identifier, its attributes (legacy rows other than
    tests and comments; genetics for panels), then a section line per legacy
    test list ('Main Test', 'Secondary Test (n)', '3 Tests (n)') and one line
    per test with its result, implied tests last.  Attributes keep their stored
    order, and items without tests are listed too.  ``line_no`` orders the
    lines within an order.
    """
    spec = specimens.drop("order_id").join(line_items.select("item_id", "order_id"), "item_id")
    head = spec.select(
        "order_id", "item_id", "specimen_no", F.lit(0).alias("part"), F.lit(0).alias("sub"),
        F.lit("specimen").alias("line_type"), F.lit("Snake ID").alias("label"), F.col("specimen_id").alias("value"),
    )
    panel_gen = spec.filter(F.col("format") == "panel").select(
        "order_id", "item_id", "specimen_no", F.lit(1).alias("part"), F.lit(0).alias("sub"),
        F.lit("attribute").alias("line_type"), F.lit(C.GENETICS_LABEL).alias("label"), F.col("genetics").alias("value"),
    )
    attrs = attributes.join(spec.select("item_id", "specimen_no", "order_id"), ["item_id", "specimen_no"]).select(
        "order_id", "item_id", "specimen_no", F.lit(1).alias("part"), F.col("entry_pos").alias("sub"),
        F.lit("attribute").alias("line_type"), "label", "value",
    )
    sec = status.filter(F.col("test_type").isin(*SECTION_TITLES))
    title = F.lit(None).cast("string")
    for t, text in SECTION_TITLES.items():
        title = F.when(F.col("test_type") == t, F.lit(text)).otherwise(title)
    sections = sec.groupBy(
        "order_id", "item_id", "specimen_no", "entry_pos", "test_type"
    ).agg(F.count(F.lit(1)).alias("n")).select(
        "order_id", "item_id", "specimen_no", (F.lit(2) + F.col("entry_pos")).alias("part"), F.lit(-1).alias("sub"),
        F.lit("section").alias("line_type"),
        F.when(F.col("test_type") == "main", title).otherwise(F.format_string("%s (%d)", title, F.col("n"))).alias("label"),
        F.lit("").alias("value"),
    )
    tests = status.select(
        "order_id", "item_id", "specimen_no",
        F.when(F.col("test_type") == "implied", LAST_PART).otherwise(F.lit(2) + F.col("entry_pos")).alias("part"),
        F.col("slot").alias("sub"), F.lit("test").alias("line_type"),
        F.when(F.col("test_type") == "implied", F.lit(C.IMPLIED_SEX_TEST)).otherwise(F.col("test")).alias("label"),
        F.col("result").alias("value"),
    )
    lines = head.unionByName(panel_gen).unionByName(attrs).unionByName(sections).unionByName(tests)
    ordered = lines.withColumn(
        "line_no",
        F.row_number().over(Window.partitionBy("order_id").orderBy("item_id", "specimen_no", "part", "sub", "label")).cast("int"),
    )
    return ordered.select("order_id", "line_no", "item_id", "specimen_no", "line_type", "label", "value")


def html_escape(c):
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def render_documents(lines: DataFrame) -> DataFrame:
    """One escaped HTML result report per order from ordered lines
    (order_id, line_no, line_type, label, value)."""
    cell = F.format_string(
        '<tr class="%s"><th>%s</th><td>%s</td></tr>',
        F.col("line_type"), html_escape(F.coalesce("label", F.lit(""))), html_escape(F.coalesce("value", F.lit(""))),
    )
    per_order = lines.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("line_no", cell.alias("html")))).alias("rows")
    )
    body = F.array_join(F.transform("rows", lambda r: r["html"]), "\n")
    return per_order.select(
        "order_id",
        F.format_string("order-%d-report.html", F.col("order_id")).alias("name"),
        F.concat(
            F.lit('<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>Test results</title></head><body>\n'),
            F.format_string("<h1>Test results: order %d</h1>\n<table>\n", F.col("order_id")),
            body, F.lit("\n</table>\n</body></html>\n"),
        ).alias("html"),
    )


# ---------------------------------------------------------------- notifications and status views

def notification_outbox(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Messages to send: every update request, and completion requests whose
    flag is exactly 'yes'; requests for unknown orders give nothing."""
    wanted = requests.filter(
        (F.col("kind") == "update") | ((F.col("kind") == "complete") & (F.col("send_flag") == "yes"))
    )
    return wanted.join(orders.select("order_id", "email", "first_name"), "order_id").select(
        "request_id", "order_id", "kind", F.col("email").alias("recipient"),
        F.coalesce(F.col("first_name"), F.lit("")).alias("first_name"),
    )


def outbox_messages(outbox: DataFrame) -> DataFrame:
    """Subject and plain-text body for each outbox row."""
    subject = F.when(F.col("kind") == "update", F.format_string("Update on your order #%d", F.col("order_id"))).otherwise(
        F.format_string("Your results for order #%d are ready", F.col("order_id"))
    )
    body = F.format_string(
        "Hello %s,\n\nThere is news about your order #%d. Sign in to your account to see it.\n",
        F.col("first_name"), F.col("order_id"),
    )
    return outbox.withColumn("subject", subject).withColumn("body", body)


def order_test_progress(orders: DataFrame, status: DataFrame) -> DataFrame:
    """Per order with tests: counts of tests, complete and pending."""
    per = status.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(F.col("state") == "Complete").alias("complete"),
        F.count_if(F.col("state") == "Pending").alias("pending"),
    )
    return per.join(orders.select("order_id", "status"), "order_id").select(
        "order_id", "status", "tests", "complete", "pending", (F.col("pending") == 0).alias("all_complete")
    )


def pending_tests_by_customer(orders: DataFrame, status: DataFrame) -> DataFrame:
    """Per customer: orders with pending tests, pending tests, oldest order date.

    Pending tests are first counted per order (combined map-side), so a
    customer with a large share of orders aggregates a small table."""
    per_order = status.filter(F.col("state") == "Pending").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pending")
    )
    joined = per_order.join(orders.select("order_id", "customer_id", "created"), "order_id")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pending").alias("pending_tests"),
        F.min("created").alias("oldest_created"),
    )


def customer_results_view(orders: DataFrame, specimens: DataFrame, status: DataFrame) -> DataFrame:
    """What a customer sees per order: each specimen's tests with results.
    The implied sex test shows only its result."""
    s = status.join(specimens.select("item_id", "specimen_no", "specimen_id"), ["item_id", "specimen_no"], "left")
    s = s.join(orders.select("order_id", "customer_id"), "order_id")
    return s.select(
        "customer_id", "order_id", "item_id", "specimen_no", F.coalesce("specimen_id", F.lit("")).alias("specimen_id"),
        "entry_pos", "kind", "slot", "test_type",
        F.when(F.col("test_type") == "implied", F.lit("Sex")).otherwise(F.col("test")).alias("test"),
        "result", "state",
    )


def results_by_test(status: DataFrame) -> DataFrame:
    """How many requested tests of each name are pending, and how many have each result (exact text)."""
    return status.groupBy("test_type", "test", "state", "result").agg(F.count("*").alias("tests"))
