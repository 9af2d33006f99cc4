"""Reviews for staff: what an import would change, which results contradict
each other or a customer's statement, and whom to write to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shedlab import config as C
from shedlab.functions.text import php_trim
from shedlab.operators.components import connected_components
from shedlab.operators.results import latest_uploads
from shedlab.schemas import RESULT_KEY
from shedlab.session import written_table

GENOTYPES = tuple(r for r in C.GENOTYPE_RESULTS if r not in C.WORKFLOW_RESULTS)
SEXES = tuple(r for r in C.SEX_RESULTS if r not in C.WORKFLOW_RESULTS)
NEED_NEW, RERUN, NOT_RECEIVED = C.WORKFLOW_RESULTS


def final_results(status: DataFrame) -> DataFrame:
    """Tests whose result won't change any more: a genotype, or a sex for implied tests."""
    allowed = F.when(F.col("test_type") == "implied", F.col("result").isin(*SEXES)).otherwise(F.col("result").isin(*GENOTYPES))
    return status.filter(allowed)


def import_review(stored: DataFrame, classified: DataFrame, tests: DataFrame) -> DataFrame:
    """Uploaded results that would change or erase a stored one, or that belong
    to no requested test.  ``stored`` is one row per key (``current_results``)."""
    uploads = latest_uploads(classified).withColumnRenamed("result", "uploaded")
    known = stored.select(*RESULT_KEY, F.col("result").alias("stored"))
    requested = tests.select(*RESULT_KEY).distinct().withColumn("has_test", F.lit(True))
    both = uploads.join(known, RESULT_KEY, "left").join(requested, RESULT_KEY, "left")
    effect = (
        F.when(F.col("stored").isNull(), "added").when(F.col("stored") == F.col("uploaded"), "unchanged")
        .when(F.col("uploaded") == "", "erased").otherwise("changed")
    )
    found = both.select(*RESULT_KEY, "stored", "uploaded", effect.alias("effect"), F.coalesce("has_test", F.lit(False)).alias("has_test"))
    return found.filter(F.col("effect").isin("changed", "erased") | ~F.col("has_test"))


def unseen_results(stored: DataFrame, tests: DataFrame, line_items: DataFrame, items: DataFrame) -> DataFrame:
    """Stored results that no report shows, as no requested test has their key, with the reason."""
    left = stored.filter("result != ''").select(*RESULT_KEY, "result").join(tests.select(*RESULT_KEY), RESULT_KEY, "left_anti")
    flagged = lambda df, name: df.select("item_id").distinct().withColumn(name, F.lit(True))
    placed = left.join(flagged(line_items, "is_item"), "item_id", "left").join(flagged(tests, "has_tests"), "item_id", "left")
    orders = items.select(F.col("order_item_id").alias("item_id"), "order_id")
    reason = F.when(F.col("is_item").isNull(), "no_item").when(F.col("has_tests").isNull(), "no_tests").otherwise("no_such_test")
    return placed.join(orders, "item_id", "left").select(*RESULT_KEY, "order_id", "result", reason.alias("reason"))


def conflicting_results(orders: DataFrame, specimens: DataFrame, status: DataFrame) -> DataFrame:
    """Animals whose repeated tests gave different final results.  An animal is
    a customer's specimen ID, in whatever order; a test of one animal that is
    repeated very often is combined before it is moved."""
    named = final_results(status).join(specimens.select("item_id", "specimen_no", "specimen_id").filter("specimen_id != ''"), ["item_id", "specimen_no"])
    owned = named.join(orders.filter("customer_id > 0").select("order_id", "customer_id"), "order_id")
    animal = ["customer_id", "specimen_id", "test"]
    per_order = owned.groupBy(*animal, "order_id").agg(F.collect_set("result").alias("results"), F.count("*").alias("tests"))
    found = per_order.groupBy(*animal).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("results")))).alias("results"), F.sum("tests").alias("tests"), F.count("*").alias("orders")
    )
    return found.filter(F.size("results") > 1)


def resample_requests(orders: DataFrame, specimens: DataFrame, status: DataFrame) -> DataFrame:
    """Specimens of which the lab needs a new or missing sample, with whom to write to."""
    asked = status.filter(F.col("result").isin(NEED_NEW, NOT_RECEIVED)).groupBy("order_id", "item_id", "specimen_no").agg(
        F.count_if(F.col("result") == NEED_NEW).alias("need_new"), F.count_if(F.col("result") == NOT_RECEIVED).alias("not_received")
    )
    named = asked.join(specimens.select("item_id", "specimen_no", "specimen_id"), ["item_id", "specimen_no"], "left")
    return named.join(orders.select("order_id", "first_name", "email"), "order_id").select(
        "order_id", "item_id", "specimen_no", "specimen_id", "need_new", "not_received", "first_name", "email"
    )


def completion_notices(orders: DataFrame, status: DataFrame, outbox: DataFrame) -> DataFrame:
    """Orders whose customer was never told of the finished results
    (``not_told``), or was told that all is complete too early (``told_early``)."""
    is_open = (F.col("state") == "Pending") | F.col("result").isin(*C.WORKFLOW_RESULTS)
    tests = status.groupBy("order_id").agg(F.count("*").alias("tests"), F.count_if(is_open).alias("open_tests"))
    told = outbox.groupBy("order_id").agg(F.max(F.col("kind") == "complete").alias("complete"))
    both = tests.join(orders.select("order_id", "email"), "order_id").join(told, "order_id", "left")
    problem = F.when((F.col("open_tests") == 0) & F.col("complete").isNull(), "not_told").when((F.col("open_tests") > 0) & F.col("complete"), "told_early")
    return both.select("order_id", problem.alias("problem"), "tests", "open_tests", "email").filter("problem IS NOT NULL")


def _same_name(name: str | Column) -> Column:
    """A name without regard to case and white space."""
    return F.lower(F.regexp_replace(F.btrim(name, F.lit(" \t\r\n")), "[ \t\r\n]+", " "))


def genetics_contradictions(specimens: DataFrame, items: DataFrame, catalog: DataFrame, status: DataFrame) -> DataFrame:
    """Results of recessive tests that differ from what the customer stated as
    known genetics: 'het NAME' claims one copy of the gene, 'visual NAME' two."""
    part = F.explode(F.array_distinct(F.transform(F.split("genetics", ","), _same_name)))
    stated = specimens.select("item_id", "specimen_no", part.alias("part"))
    claimed = F.when(F.col("part").startswith("het "), "Heterozygous").when(F.col("part").startswith("visual "), "Homozygous")
    claims = stated.select("item_id", "specimen_no", F.regexp_replace("part", "^(het|visual) ", "").alias("name"), claimed.alias("claimed")).filter("claimed IS NOT NULL")
    recessive = catalog.select("product_id", F.explode("recessives").alias("recessive")).select("product_id", _same_name("recessive").alias("name")).distinct()
    tested = status.filter(F.col("result").isin(*GENOTYPES)).withColumn("name", _same_name("test")).join(items.select("item_id", "product_id"), "item_id")
    found = tested.join(recessive, ["product_id", "name"], "left_semi").join(claims, ["item_id", "specimen_no", "name"])
    return found.filter("claimed != result").select("order_id", "item_id", "specimen_no", "entry_pos", "kind", "slot", "test_type", "test", "claimed", "result")


def unoffered_corrections(corrections: DataFrame, decoded: DataFrame, catalog: DataFrame, legacy_options: DataFrame) -> DataFrame:
    """Corrections that put in a test name which the correction form doesn't
    offer: for panels the tests of the product, for legacy calculators the
    list of secondary tests."""
    panel = F.col("panel").isNotNull() & (F.size("panel") > 0)
    kinds = decoded.select("item_id", "product_id", F.when(panel, "tests").when(F.col("calc").isNotNull(), "subtest").alias("item_type"))
    checked = corrections.filter("sub_key IS NOT NULL").join(kinds, ["item_id", "item_type"])
    offered = catalog.select(F.lit("tests").alias("item_type"), "product_id", F.explode("tests").alias("value")).distinct()
    listed = legacy_options.filter("list = 'subtest'").select(F.lit("subtest").alias("item_type"), "value").distinct()
    known = checked.join(offered, ["item_type", "product_id", "value"], "left_anti")
    return known.join(listed, ["item_type", "value"], "left_anti").select("seq", "item_id", "item_type", "value")


def link_customers(orders: DataFrame) -> DataFrame:
    """All orders of one person across accounts and guest checkouts:
    (order_id, customer_key, orders), where the key is the smallest order.

    Orders belong together if they share an account or an email, also by way
    of further orders.  Each is linked to the first order of its account and
    of its email, so a customer with very many orders needs no more links than orders."""
    email = F.lower(php_trim("email"))
    keyed = written_table(orders.select("order_id", F.when(F.col("customer_id") > 0, F.col("customer_id")).alias("account"), F.when(email != "", email).alias("email")), "order-owners")

    def first_of(owner: str) -> DataFrame:
        known = keyed.filter(F.col(owner).isNotNull())
        return known.join(known.groupBy(owner).agg(F.min("order_id").alias("first")), owner).select("order_id", "first")

    roots = connected_components(first_of("account").unionByName(first_of("email")), "order_id", "first")
    found = keyed.join(roots, keyed.order_id == roots.node, "left").select("order_id", F.coalesce("root", "order_id").alias("customer_key"))
    return found.join(found.groupBy("customer_key").agg(F.count("*").alias("orders")), "customer_key").select("order_id", "customer_key", "orders")
