"""Jobs that staff look at before or after an import, and to write to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shedlab.operators import exports as X
from shedlab.operators import pricing as P
from shedlab.operators import results as R
from shedlab.operators import reviews, typed
from shedlab.operators.normalize import Normalized
from shedlab.sources import sheets
from shedlab.sources.store import read_store, read_table


class _Shop:
    """The views of one shop folder that the reviews share."""

    def __init__(self, spark: SparkSession, base: str):
        self.store = read_store(spark, base)
        self.norm = Normalized(self.store)
        self.orders = typed.read_typed_orders(self.store)
        self.stored = R.current_results(self.store.itemmeta)

    def status(self) -> DataFrame:
        return R.test_status(self.norm.tests(), self.stored)


def result_import_review(spark: SparkSession, base: str) -> DataFrame:
    """What the uploaded sheets would change or erase, and results without a test."""
    shop = _Shop(spark, base)
    uploads = R.classify_result_rows(sheets.read_results_csv(read_table(spark, base, "result_csv_lines")))
    return reviews.import_review(shop.stored, uploads, shop.norm.tests())


def unseen_results(spark: SparkSession, base: str) -> DataFrame:
    """Stored results that no report shows."""
    shop = _Shop(spark, base)
    return reviews.unseen_results(shop.stored, shop.norm.tests(), typed.read_typed_line_items(shop.store), shop.store.items)


def conflicting_results(spark: SparkSession, base: str) -> DataFrame:
    """Animals whose repeated tests gave different final results."""
    shop = _Shop(spark, base)
    return reviews.conflicting_results(shop.orders, shop.norm.specimens(), shop.status())


def link_customers(spark: SparkSession, base: str) -> DataFrame:
    """All orders of one person across accounts and guest checkouts."""
    return reviews.link_customers(typed.read_typed_orders(read_store(spark, base)))


def resample_requests(spark: SparkSession, base: str) -> DataFrame:
    """Specimens of which the customer must send a new or missing sample."""
    shop = _Shop(spark, base)
    return reviews.resample_requests(X.filter_orders(shop.orders), shop.norm.specimens(), shop.status())


def completion_notice_check(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose customer wasn't told of finished results, or told too early."""
    shop = _Shop(spark, base)
    outbox = X.notification_outbox(shop.orders, read_table(spark, base, "notify_requests"))
    return reviews.completion_notices(X.filter_orders(shop.orders), shop.status(), outbox)


def genetics_contradictions(spark: SparkSession, base: str) -> DataFrame:
    """Results that contradict what the customer stated as known genetics."""
    shop = _Shop(spark, base)
    catalog = P.build_catalog(read_table(spark, base, "test_products"))
    return reviews.genetics_contradictions(shop.norm.specimens(), shop.norm.items, catalog, shop.status())


def correction_choice_check(spark: SparkSession, base: str) -> DataFrame:
    """Corrections with a test name that the correction form doesn't offer."""
    shop = _Shop(spark, base)
    catalog, settings = (read_table(spark, base, name) for name in ("test_products", "site_options"))
    return reviews.unoffered_corrections(read_table(spark, base, "corrections"), shop.norm.items, P.build_catalog(catalog), P.legacy_test_options(settings))
