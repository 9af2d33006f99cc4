"""One model of specimens and tests over the three payload generations.

* current panels: a list of specimens, each with a list of tests;
* legacy calculators: an ordered list of (label, value) rows in which a
  marker row starts each specimen;
* old form history: the same labels as plain item-meta rows, upgraded here
  into calculator rows.

Positions are identity: stored results are keyed by specimen ordinal and test
slot, so every ordinal comes from ``posexplode`` or from a window over the
stored order, never from ``collect_list`` order.  All windows are partitioned
by item; one item holds one order line, so a window partition is bounded by
the size of one stored payload.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shedlab import config as C
from shedlab.functions.text import (
    php_empty,
    php_trim,
    remove_parentheses,
    sanitize_text,
    strip_price_parts,
    strip_trailing_number,
)
from shedlab.operators.typed import decoded_line_items, has_calc, has_panel
from shedlab.session import cut_lineage, written_table
from shedlab.sources.store import OrderStore

SECONDARY_LABELS = (C.SECONDARY_TEST_LABEL, C.PICK3_TEST_LABEL)


# ---------------------------------------------------------------- panels

def panel_specimens(items: DataFrame) -> DataFrame:
    """One row per entry of each non-empty panel, numbered from 1."""
    return items.filter(has_panel()).select(
        "item_id", F.posexplode("panel").alias("pos", "spec")
    ).select(
        "item_id",
        (F.col("pos") + 1).alias("specimen_no"),
        sanitize_text("spec.id").alias("specimen_id"),
        sanitize_text("spec.genetics").alias("genetics"),
        F.col("spec.tests").alias("tests"),
    )


def panel_tests(items: DataFrame) -> DataFrame:
    """One test row per specimen and list position of each current panel."""
    return panel_specimens(items).select(
        "item_id", "specimen_no", F.posexplode("tests").alias("slot", "test"), "specimen_id", "genetics"
    ).select("item_id", "specimen_no", "slot", "specimen_id", "genetics", "test")


# ---------------------------------------------------------------- old forms

def form_rows(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Form rows of line items with form history: meta whose key does not
    start with '_' and is not a stored result."""
    form_items = items.filter("has_form_history").select("item_id")
    key = F.col("meta_key")
    rows = itemmeta.filter(
        key.isNotNull() & ~key.startswith("_")
        & ~key.contains("main_test_result") & ~key.contains("sub_test_result")
    )
    return rows.join(form_items, rows.order_item_id == form_items.item_id, "left_semi").select(
        F.col("order_item_id").alias("item_id"), "meta_id", F.col("meta_key").alias("label"),
        F.col("meta_value").alias("value"),
    )


AMOUNT_PATTERN = r"\(\$(\d+\.\d{2})\)"


def row_amount(value) -> Column:
    """Sum of the '($d.dd)' amounts written in one value (thousands separators do not match)."""
    amounts = F.transform(F.regexp_extract_all(value, F.lit(AMOUNT_PATTERN), F.lit(1)), lambda a: a.try_cast("decimal(20,2)"))
    return F.aggregate(amounts, F.lit(0).cast("decimal(20,2)"), lambda acc, a: (acc + F.coalesce(a, F.lit(0))).cast("decimal(20,2)"))


def form_totals(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Per form item, the sum of every '($d.dd)' amount in its form rows."""
    form_items = items.filter("has_form_history").select("item_id")
    sums = form_rows(items, itemmeta).groupBy("item_id").agg(F.sum(row_amount(F.col("value"))).alias("total"))
    return form_items.join(sums, "item_id", "left").select(
        "item_id", F.coalesce(F.col("total"), F.lit(0)).try_cast("decimal(12,2)").alias("form_total")
    )


def upgrade_form_items(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Calculator rows built from form history for items that have no
    calculator holding product_id or calc_data.  Rows regroup under the latest
    identifier (compared untrimmed, '' before any), groups in first-seen
    order; entry 0 is the header row; the total sums every form amount.

    One pass of windows over the item's form rows: the marker is carried
    forward, each group's first row places the group, and the amounts are
    summed over the item, so nothing is aggregated and joined back."""
    calc_holds = F.col("calc").isNotNull() & (
        F.col("calc.product_id").isNotNull() | F.col("calc.calc_data").isNotNull()
    )
    targets = items.filter(F.col("has_form_history") & ~F.coalesce(calc_holds, F.lit(False))).select(
        "item_id", "product_id"
    )
    rows = form_rows(items, itemmeta).join(targets.select("item_id"), "item_id", "left_semi")
    by_item = Window.partitionBy("item_id").orderBy("meta_id")
    marker = F.when(F.col("label") == C.FORM_MARKER_LABEL, F.coalesce(F.col("value"), F.lit("")))
    grouped = rows.withColumn(
        "grp", F.coalesce(F.last(marker, ignorenulls=True).over(by_item.rowsBetween(Window.unboundedPreceding, 0)), F.lit(""))
    ).withColumn("grp_first", F.min("meta_id").over(Window.partitionBy("item_id", "grp")))
    body = grouped.select(
        "item_id", "meta_id", "grp_first", F.lit(1).alias("part"),
        F.when(F.col("label") == C.FORM_OLD_SECONDARY_LABEL, F.lit(C.SECONDARY_TEST_LABEL))
        .otherwise(F.col("label")).alias("label"),
        "value", row_amount(F.col("value")).alias("amount"),
        (F.col("label") == C.FORM_DROPPED_LABEL).alias("dropped"),
    )
    header = targets.select(
        "item_id", F.lit(None).cast("bigint").alias("meta_id"), F.lit(None).cast("bigint").alias("grp_first"),
        F.lit(0).alias("part"), F.lit(C.HEADER_LABEL).alias("label"), F.lit("").alias("value"),
        F.lit(0).cast("decimal(20,2)").alias("amount"), F.lit(False).alias("dropped"),
    )
    both = header.unionByName(body).withColumn(
        "ccb_total", F.sum("amount").over(Window.partitionBy("item_id")).try_cast("decimal(12,2)")
    ).filter(~F.col("dropped"))
    numbered = both.withColumn(
        "entry_pos",
        (F.row_number().over(Window.partitionBy("item_id").orderBy("part", "grp_first", "meta_id")) - 1).cast("int"),
    )
    return numbered.join(targets, "item_id").select("item_id", "entry_pos", "label", "value", "product_id", "ccb_total")


# ---------------------------------------------------------------- legacy

def legacy_entries(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Calculator rows of every legacy item (no non-empty panel): the stored
    calculator when it has product_id and calc_data, else the upgraded form."""
    legacy = items.filter(~has_panel() | F.col("panel").isNull())
    stored = legacy.filter(has_calc()).select(
        "item_id", F.col("calc.product_id").alias("payload_product_id"),
        F.posexplode("calc.calc_data").alias("entry_pos", "row"),
    ).select("item_id", "entry_pos", F.col("row.label").alias("label"), F.col("row.value").alias("value"),
             "payload_product_id")
    upgraded = upgrade_form_items(legacy, itemmeta).select(
        "item_id", "entry_pos", "label", "value", F.col("product_id").alias("payload_product_id")
    )
    return stored.unionByName(upgraded)


def group_legacy_specimens(entries: DataFrame, markers=C.MARKER_LABELS) -> DataFrame:
    """Assign each calculator row to the specimen of the latest marker.

    Rows before any marker, or under a marker whose trimmed value is '' or
    '0', are dropped; a repeated identifier merges into its first group and
    specimens are numbered by first appearance from 1 per item.
    """
    by_item = Window.partitionBy("item_id").orderBy("entry_pos").rowsBetween(Window.unboundedPreceding, 0)
    marker = F.when(F.col("label").isin(list(markers)), php_trim(F.coalesce(F.col("value"), F.lit(""))))
    current = entries.withColumn("specimen_id", F.last(marker, ignorenulls=True).over(by_item))
    kept = current.filter(F.col("specimen_id").isNotNull() & ~php_empty("specimen_id"))
    first = kept.withColumn("first_pos", F.min("entry_pos").over(Window.partitionBy("item_id", "specimen_id")))
    return first.withColumn(
        "specimen_no", F.dense_rank().over(Window.partitionBy("item_id").orderBy("first_pos")).cast("int")
    ).select("item_id", F.col("entry_pos").cast("int"), "specimen_no", "specimen_id", "label", "value",
             "payload_product_id")


def legacy_tests(grouped: DataFrame, profile: str = "worklist") -> DataFrame:
    """Main and secondary tests of grouped legacy rows under one cleaning profile.

    ``worklist``: strip the trailing number, trim parentheses from both ends,
    remove ' )'; lists split on ',' with slots numbered before blanks drop,
    tokens trimmed, '' and '0' dropped.
    ``sheet``: strip the number and price parts, trim, remove ' )' and '()',
    split, trim tokens, drop '', then remove every parenthesis.
    """
    tests = grouped.filter(F.col("label").isin(*C.TEST_LABELS))
    base = strip_trailing_number(F.col("value"))
    is_main = F.col("label") == C.MAIN_TEST_LABEL
    test_type = F.when(is_main, "main").when(F.col("label") == C.PICK3_TEST_LABEL, "pick3").otherwise("secondary")
    if profile == "worklist":
        cleaned = F.replace(F.btrim(base, F.lit("()")), F.lit(" )"), F.lit(""))
        main = tests.filter(is_main).withColumn("test", cleaned).filter(~php_empty("test")).select(
            "item_id", "entry_pos", "specimen_no", "specimen_id", F.lit("M").alias("kind"),
            F.lit(0).alias("slot"), F.lit("main").alias("test_type"), "test",
        )
        lists = tests.filter(~is_main).select(
            "item_id", "entry_pos", "specimen_no", "specimen_id", test_type.alias("test_type"),
            F.posexplode(F.split(F.coalesce(cleaned, F.lit("")), ",")).alias("slot", "token"),
        ).withColumn("test", php_trim("token")).filter(~php_empty("test"))
    elif profile == "sheet":
        priced = php_trim(strip_price_parts(base))
        main = tests.filter(is_main).withColumn("test", remove_parentheses(priced)).filter(
            F.col("test").isNotNull() & (F.col("test") != "")
        ).select(
            "item_id", "entry_pos", "specimen_no", "specimen_id", F.lit("M").alias("kind"),
            F.lit(0).alias("slot"), F.lit("main").alias("test_type"), "test",
        )
        listed = F.replace(F.replace(priced, F.lit(" )"), F.lit("")), F.lit("()"), F.lit(""))
        lists = tests.filter(~is_main).select(
            "item_id", "entry_pos", "specimen_no", "specimen_id", test_type.alias("test_type"),
            F.posexplode(F.split(F.coalesce(listed, F.lit("")), ",")).alias("slot", "token"),
        ).withColumn("token", php_trim("token")).filter(F.col("token") != "").withColumn(
            "test", remove_parentheses("token")
        )
    else:
        raise ValueError(f"unknown cleaning profile {profile!r}")
    lists = lists.select(
        "item_id", "entry_pos", "specimen_no", "specimen_id", F.lit("S").alias("kind"),
        F.col("slot").cast("int"), "test_type", "test",
    )
    return main.unionByName(lists)


def legacy_specimens(grouped: DataFrame) -> DataFrame:
    """One row per legacy specimen with its identifier, the last 'Known
    Genetics' value (untrimmed, '' if none) and the payload product."""
    genetics_pos = F.when(F.col("label") == C.GENETICS_LABEL, F.col("entry_pos"))
    return grouped.groupBy("item_id", "specimen_no").agg(
        F.first("specimen_id").alias("specimen_id"),
        F.coalesce(F.max_by("value", genetics_pos), F.lit("")).alias("genetics"),
        F.first("payload_product_id").alias("payload_product_id"),
    )


def implied_sex_tests(grouped: DataFrame, product_id: int = C.SEXING_PRODUCT) -> DataFrame:
    """The implied sex test of each legacy specimen of the sexing product."""
    return legacy_specimens(grouped).filter(F.col("payload_product_id") == product_id).select(
        "item_id", "specimen_no", F.lit("M").alias("kind"), F.lit(0).alias("slot"),
        F.lit(C.IMPLIED_SEX_TEST).alias("test"), F.lit("implied").alias("test_type"), "specimen_id",
    )


def specimen_attributes(grouped: DataFrame, omit=(C.COMMENT_LABEL,)) -> DataFrame:
    """Non-test legacy rows as attributes; per label the highest entry wins."""
    excluded = list(C.MARKER_LABELS) + list(C.TEST_LABELS) + list(omit)
    return grouped.filter(F.col("label").isNull() | ~F.col("label").isin(*excluded)).filter(
        F.col("label").isNotNull()
    ).groupBy("item_id", "specimen_no", "label").agg(F.max_by("value", "entry_pos").alias("value"), F.max("entry_pos").alias("entry_pos"))


# ---------------------------------------------------------------- one model

MATERIALIZERS = {
    None: lambda df: df,
    # Kept in executor memory and disk for the job; lost blocks are recomputed.
    "persist": lambda df: df.persist(StorageLevel.MEMORY_AND_DISK),
    # Written to the shared checkpoint folder; lineage is cut.
    "checkpoint": cut_lineage,
    # Written as Parquet to the shared checkpoint folder and read back.
    "write": lambda df: written_table(df, "normalized"),
}


class Normalized:
    """Views shared by the jobs over one store.

    The decoded line items and the grouped legacy rows feed every specimen
    and test table, so each is materialised once, the first time it is
    needed: by default persisted (memory and disk; lost blocks are
    recomputed from the short lineage of scan, aggregate and decode).
    ``write`` (Parquet in the shared checkpoint folder, read back) and
    ``checkpoint`` cut lineage instead, at some cost."""

    def __init__(self, store: OrderStore, materialize: str | None = "persist"):
        self.store = store
        self._keep = MATERIALIZERS[materialize]

    @cached_property
    def items(self) -> DataFrame:
        return self._keep(decoded_line_items(self.store))

    @cached_property
    def entries(self) -> DataFrame:
        return legacy_entries(self.items, self.store.itemmeta)

    @cached_property
    def grouped(self) -> DataFrame:
        return self._keep(group_legacy_specimens(self.entries))

    def panel_tests(self) -> DataFrame:
        return panel_tests(self.items)

    def legacy_tests(self, profile: str = "worklist") -> DataFrame:
        return legacy_tests(self.grouped, profile)

    def specimens(self) -> DataFrame:
        """One row per specimen of every line item, including those without tests."""
        panel = panel_specimens(self.items).select(
            "item_id", "specimen_no", F.lit("panel").alias("format"), "specimen_id", "genetics"
        )
        legacy = legacy_specimens(self.grouped).select(
            "item_id", "specimen_no", F.lit("legacy").alias("format"), "specimen_id", "genetics"
        )
        return panel.unionByName(legacy)

    def tests(self) -> DataFrame:
        """One row per test the lab must run, over all payload generations."""
        panel = self.panel_tests().select(
            "item_id", F.lit("panel").alias("format"), "specimen_no", "specimen_id", F.lit("S").alias("kind"),
            "slot", F.lit(0).alias("entry_pos"), F.lit("panel").alias("test_type"), "test",
        )
        legacy = self.legacy_tests("worklist").select(
            "item_id", F.lit("legacy").alias("format"), "specimen_no", "specimen_id", "kind", "slot",
            "entry_pos", "test_type", "test",
        )
        implied = implied_sex_tests(self.grouped).select(
            "item_id", F.lit("legacy").alias("format"), "specimen_no", "specimen_id", "kind", "slot",
            F.lit(0).alias("entry_pos"), "test_type", "test",
        )
        keys = self.items.select("item_id", "order_id", "product_id")
        return panel.unionByName(legacy).unionByName(implied).join(keys, "item_id").select(
            "order_id", "item_id", "product_id", "format", "specimen_no", "specimen_id", "kind",
            "slot", F.col("entry_pos").cast("int"), "test_type", "test",
        )
