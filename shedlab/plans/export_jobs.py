"""Jobs producing the exports: order selection, wide sheet, labels, reports,
notifications and status views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shedlab.operators import exports as X
from shedlab.operators import normalize as N
from shedlab.operators import results as R
from shedlab.operators import typed
from shedlab.plans.outputs import output_folder, write_and_read
from shedlab.sources.store import read_store, read_table


def filter_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders selected with the default export filter."""
    orders = typed.read_typed_orders(read_store(spark, base))
    return X.filter_orders(orders).select("order_id", "status", "created", "customer_id")


def orders_with_panel_products(spark: SparkSession, base: str) -> DataFrame:
    """Line items of default-filtered orders that include a panel product."""
    store = read_store(spark, base)
    orders = X.filter_orders(typed.read_typed_orders(store))
    return X.orders_with_products(orders, typed.read_typed_line_items(store))


def customer_directory(spark: SparkSession, base: str) -> DataFrame:
    """Customers as 'first last (email)' in first-name order."""
    return X.customer_directory(read_table(spark, base, "shop_users"))


def build_test_worklist(spark: SparkSession, base: str) -> DataFrame:
    """The lab worklist of every requested test."""
    store = read_store(spark, base)
    return X.worklist(typed.read_typed_orders(store), N.Normalized(store).tests())


def mutation_sheet_export(spark: SparkSession, base: str) -> DataFrame:
    """The wide mutation sheet in long form (one row per specimen and column)."""
    store = read_store(spark, base)
    norm = N.Normalized(store)
    orders = typed.read_typed_orders(store)
    items = X.orders_with_products(X.filter_orders(orders), norm.items.select("item_id", "order_id", "product_id"))
    specimens = norm.specimens().join(items.select("item_id"), "item_id", "left_semi")
    long = write_and_read(
        X.mutation_sheet_long(orders, items, specimens, norm.panel_tests(), norm.legacy_tests("sheet")),
        "mutation_sheet_long", folder := output_folder(orders, "mutation-sheet"),
    )
    X.write_mutation_sheet(long, folder)
    return long


def _labels(spark: SparkSession, base: str) -> DataFrame:
    store = read_store(spark, base)
    norm = N.Normalized(store)
    orders = X.filter_orders(typed.read_typed_orders(store))
    return X.test_labels(orders, norm.tests(), norm.specimens())


def test_labels(spark: SparkSession, base: str) -> DataFrame:
    """One sample label per test of the default-filtered orders."""
    return _labels(spark, base)


def paginate_labels(spark: SparkSession, base: str) -> DataFrame:
    """Page breaks of the label sheets."""
    return X.paginate_labels(_labels(spark, base))


def label_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Printable label sheets, written as one HTML file per order."""
    labels = _labels(spark, base)
    folder = output_folder(labels, "label-sheets")
    sheets = write_and_read(X.label_sheets(labels), "label_sheets", folder)
    X.write_documents(sheets, f"{folder}/html")
    return sheets


def _report_lines(spark: SparkSession, base: str) -> DataFrame:
    store = read_store(spark, base)
    norm = N.Normalized(store)
    items = store.items.select(F.col("order_item_id").alias("item_id"), "order_id")
    status = R.test_status(norm.tests(), R.current_results(store.itemmeta))
    attrs = N.specimen_attributes(norm.grouped)
    return X.result_report_lines(items, norm.specimens(), attrs, status)


def result_report_lines(spark: SparkSession, base: str) -> DataFrame:
    """Ordered result report lines per order."""
    return _report_lines(spark, base)


def render_order_documents(spark: SparkSession, base: str) -> DataFrame:
    """One HTML result report per order."""
    return X.render_documents(_report_lines(spark, base))


def notification_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Messages to send for the notification requests."""
    orders = typed.read_typed_orders(read_store(spark, base))
    return X.notification_outbox(orders, read_table(spark, base, "notify_requests"))


def _status(store):
    return R.test_status(N.Normalized(store).tests(), R.current_results(store.itemmeta))


def order_test_progress(spark: SparkSession, base: str) -> DataFrame:
    """Complete and pending test counts per order."""
    store = read_store(spark, base)
    return X.order_test_progress(typed.read_typed_orders(store), _status(store))


def pending_tests_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Open workload per customer."""
    store = read_store(spark, base)
    orders = X.filter_orders(typed.read_typed_orders(store))
    return X.pending_tests_by_customer(orders, _status(store))


def customer_results_view(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's tests and results per order and specimen."""
    store = read_store(spark, base)
    norm = N.Normalized(store)
    status = R.test_status(norm.tests(), R.current_results(store.itemmeta))
    return X.customer_results_view(typed.read_typed_orders(store), norm.specimens(), status)


def results_by_test(spark: SparkSession, base: str) -> DataFrame:
    """Result distribution and open workload per test name."""
    return X.results_by_test(_status(read_store(spark, base)))
