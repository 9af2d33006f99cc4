"""Catalogue, storefront selection and pricing.

The catalogue holds one row per product, so it is bounded by the shop's
product list rather than by order volume; Spark broadcasts it in joins while
its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shedlab import config as C
from shedlab.functions.text import php_trim, sanitize_text

MONEY = "decimal(12,2)"
NUMERIC = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER = r"^[+-]?\d+$"


def _lines(text: Column) -> Column:
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: php_trim(p))
    return F.filter(parts, lambda p: ~p.isin("", "0"))


def build_catalog(raw_products: DataFrame) -> DataFrame:
    """Typed catalogue rows: test and recessive lists, ordered price tiers,
    full-panel price (the last tier listed) and threshold."""
    parts = raw_products.select(
        "product_id", F.posexplode(F.split(F.coalesce("pricing_text", F.lit("")), ",")).alias("pos", "part")
    ).withColumn("part", php_trim("part")).filter(F.col("part").contains("="))
    kv = F.split("part", "=")
    tiers = parts.select(
        "product_id", "pos", php_trim(kv.getItem(0)).alias("n_text"), php_trim(kv.getItem(1)).alias("p_text")
    ).filter(F.col("n_text").rlike(INTEGER) & F.col("p_text").rlike(NUMERIC)).select(
        "product_id", "pos", F.col("n_text").try_cast("int").alias("n"),
        F.col("p_text").try_cast("double").try_cast(MONEY).alias("price"),
    ).filter(F.col("n").isNotNull())
    per_count = tiers.groupBy("product_id", "n").agg(
        F.min("pos").alias("first_pos"), F.max_by("price", "pos").alias("price")
    )
    per_product = per_count.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("first_pos", "n", "price"))).alias("_tiers")
    ).select(
        "product_id",
        F.transform("_tiers", lambda t: F.struct(t["n"].alias("n"), t["price"].alias("price"))).alias("tiers"),
    )
    base = raw_products.select(
        "product_id",
        _lines(F.col("tests_text")).alias("tests"),
        _lines(F.col("recessives_text")).alias("recessives"),
        "threshold", "price",
    )
    empty_tiers = F.array().cast("array<struct<n:int,price:decimal(12,2)>>")
    return base.join(per_product, "product_id", "left").select(
        "product_id", "tests", "recessives",
        F.coalesce("tiers", empty_tiers).alias("tiers"),
        F.try_element_at(F.col("tiers"), F.lit(-1)).getField("price").alias("full_price"),
        "threshold", "price",
    )


def classify_products(catalog: DataFrame) -> DataFrame:
    """How the storefront treats each product."""
    enabled = panel_enabled()
    return catalog.select(
        "product_id",
        enabled.alias("panel_enabled"),
        ((F.size("tests") > 1) & (F.size("recessives") > 0)).alias("has_presets"),
        (F.col("product_id").isin(*C.LOCKED_PRODUCTS) | (enabled & (F.size("recessives") > 0))).alias("quantity_locked"),
        F.coalesce(F.col("price") > 0, F.lit(False)).alias("price_visible"),
    )


def panel_enabled() -> Column:
    return (
        (F.size("tests") > 0) & (F.size("tiers") > 0)
        & F.col("threshold").isNotNull() & (F.col("threshold") != 0)
    )


def tier_price(n: Column) -> Column:
    """Price of tier ``n`` (null if there is no such tier)."""
    return F.try_element_at(F.filter("tiers", lambda t: t["n"] == n), F.lit(1)).getField("price")


def charged_price(n: Column) -> Column:
    """Charged price for ``n`` tests: full price at or above the threshold,
    else tier n falling back to the full price; 0 for no test; null when the
    product has no panel pricing."""
    price = (
        F.when(n == 0, F.lit(0).cast(MONEY))
        .when(n >= F.col("threshold"), F.col("full_price"))
        .otherwise(F.coalesce(tier_price(n), F.col("full_price")))
    )
    return F.when(panel_enabled(), price).cast(MONEY)


def test_options(catalog: DataFrame) -> DataFrame:
    """Selectable tests per product in catalogue order."""
    return catalog.select("product_id", F.posexplode("tests").alias("pos", "value")).select(
        "product_id", F.col("pos").cast("int"), "value", F.col("value").alias("text")
    )


# ---------------------------------------------------------------- submissions

def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """Each specimen row once: double posts repeat whole rows."""
    return submissions.dropDuplicates(["submission_id", "specimen_no"])


LEGACY_FORM_SETTING = "ccb_demo_import_content"
#: Place of each test picker among the elements of the legacy form's second field.
LEGACY_PICKERS = {"maintest": 3, "subtest": 4}


def legacy_test_options(settings: DataFrame) -> DataFrame:
    """Tests that the correction form offers for legacy orders, as stored in the
    site setting that holds the legacy form.  Missing or unreadable parts give no rows."""
    form = settings.filter(F.col("option_name") == LEGACY_FORM_SETTING).agg(F.min_by("option_value", "option_id").alias("form"))
    options = lambda at: F.from_json(
        F.get_json_object("form", f"$.calculators[0].ccb_fields[1].groupElements[{at}].options"), "array<struct<optionText: string>>"
    )
    lists = F.array(*(F.struct(F.lit(name).alias("list"), options(at).alias("options")) for name, at in LEGACY_PICKERS.items()))
    each = form.select(F.explode(lists).alias("x")).select("x.list", F.posexplode("x.options").alias("pos", "option"))
    return each.select("list", "pos", F.col("option.optionText").alias("value"), F.col("option.optionText").alias("text"))


def match_tests(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve typed names against the catalogue ignoring case; catalogue
    spelling and order, repeats collapsed, unknown names counted."""
    cat = catalog.select("product_id", F.col("tests").alias("cat_tests"))
    s = distinct_submissions(submissions).join(cat, "product_id", "left")
    req = F.coalesce(F.col("tests"), F.array().cast("array<string>"))
    cat_tests = F.coalesce(F.col("cat_tests"), F.array().cast("array<string>"))
    matched = F.array_distinct(F.filter(cat_tests, lambda t: F.exists(req, lambda r: F.lower(r) == F.lower(t))))
    unknown = F.size(F.filter(req, lambda r: ~F.exists(cat_tests, lambda t: F.lower(t) == F.lower(r))))
    return s.select(
        "submission_id", "specimen_no", "product_id", "specimen_id", "genetics", "preset",
        matched.alias("matched"), unknown.cast("int").alias("unknown"),
    )


def apply_presets(matched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Selected tests after the preset: 'all', 'recessive', 'none', else the
    matched tests (a one-test product with no match selects its test)."""
    cat = catalog.select("product_id", F.col("tests").alias("cat_tests"), "recessives")
    m = matched.join(cat, "product_id", "left")
    cat_tests = F.coalesce(F.col("cat_tests"), F.array().cast("array<string>"))
    rec = F.coalesce(F.col("recessives"), F.array().cast("array<string>"))
    selected = (
        F.when(F.col("preset") == "all", cat_tests)
        .when(F.col("preset") == "recessive", F.filter(cat_tests, lambda t: F.array_contains(rec, t)))
        .when(F.col("preset") == "none", F.array().cast("array<string>"))
        .when((F.size(cat_tests) == 1) & (F.size("matched") == 0), cat_tests)
        .otherwise(F.col("matched"))
    )
    return m.select(
        "submission_id", "specimen_no", "product_id", "specimen_id", "genetics", "preset", selected.alias("selected")
    )


def price_specimens(selected: DataFrame, catalog: DataFrame) -> DataFrame:
    """Charged price per specimen from its selected test count."""
    cat = catalog.drop("price")
    s = selected.join(cat, "product_id", "left").withColumn("n", F.size("selected").cast("int"))
    return s.select(
        "submission_id", "specimen_no", "product_id", "specimen_id", "genetics", "preset", "selected", "n",
        F.when(F.col("tests").isNotNull(), charged_price(F.col("n"))).cast(MONEY).alias("charged"),
    )


def quote_specimens(selected: DataFrame, catalog: DataFrame) -> DataFrame:
    """Storefront quote: at the threshold the selection grows to the whole
    catalogue; a missing tier quotes 0; cost per test to two places."""
    cat = catalog.drop("price")
    s = selected.join(cat, "product_id", "left").withColumn("n", F.size("selected"))
    full = F.col("n") >= F.col("threshold")
    quoted = F.when(full, F.col("full_price")).otherwise(F.coalesce(tier_price(F.col("n")), F.lit(0).cast(MONEY)))
    count = F.when(full, F.size("tests")).otherwise(F.col("n"))
    enabled = F.col("tests").isNotNull() & panel_enabled()
    q = s.select(
        "submission_id", "specimen_no",
        F.when(enabled, quoted).cast(MONEY).alias("quoted"),
        F.when(enabled, count).cast("int").alias("quoted_count"),
    )
    per_test = F.when(F.col("quoted_count") == 0, F.lit(0).cast(MONEY)).otherwise(
        F.round(F.try_divide(F.col("quoted"), F.col("quoted_count")), 2)
    )
    return q.withColumn("per_test", F.when(F.col("quoted").isNotNull(), per_test).cast(MONEY))


def validate_submissions(priced: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accept or reject each submission; flag the browser-side rules."""
    cat = catalog.select("product_id", F.col("tests").alias("cat_tests"), "recessives")
    p = priced.join(cat, "product_id", "left")
    has_presets = (F.size(F.coalesce("cat_tests", F.array())) > 1) & (F.size(F.coalesce("recessives", F.array())) > 0)
    not_recessive = F.col("preset").isNull() | (F.col("preset") != "recessive")
    return p.groupBy("submission_id").agg(
        F.first("product_id").alias("product_id"),
        F.count(F.lit(1)).cast("int").alias("specimens"),
        F.bool_or(F.coalesce(F.size(F.coalesce("cat_tests", F.array())) > 0, F.lit(False)) & (F.col("n") == 0)).alias("rejected"),
        F.bool_or(php_trim(F.coalesce("specimen_id", F.lit(""))) == "").alias("blank_id"),
        F.sum("charged").alias("_total"),
        F.bool_or(has_presets & not_recessive & (F.col("n") > C.MAX_HAND_PICKED_TESTS)).alias("too_many"),
        F.bool_or(
            F.coalesce(F.col("preset") == "recessive", F.lit(False))
            & (F.col("n") > F.size(F.coalesce("recessives", F.array())))
        ).alias("over_recessive"),
    ).select(
        "submission_id", "product_id", "specimens", "rejected", "blank_id",
        (~F.coalesce(F.col("_total") > 0, F.lit(False))).alias("no_total"), "too_many", "over_recessive",
    )


def build_line_items(priced: DataFrame, verdicts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted submissions of panel products as line items: the ordered,
    cleaned panel payload and the summed unit price."""
    enabled = catalog.filter(panel_enabled()).select("product_id")
    ok = verdicts.filter(~F.col("rejected")).select("submission_id")
    rows = priced.join(ok, "submission_id", "left_semi").join(enabled, "product_id", "left_semi")
    entry = F.struct(
        F.col("specimen_no"),
        sanitize_text("specimen_id").alias("id"),
        sanitize_text("genetics").alias("genetics"),
        F.transform("selected", lambda t: sanitize_text(t)).alias("tests"),
        F.col("charged").alias("price"),
    )
    grouped = rows.groupBy("submission_id").agg(
        F.first("product_id").alias("product_id"),
        F.array_sort(F.collect_list(entry)).alias("_panel"), F.sum("charged").alias("unit_price"),
    )
    return grouped.select(
        "submission_id", "product_id",
        F.transform("_panel", lambda e: F.struct(e["id"].alias("id"), e["genetics"].alias("genetics"),
                                                 e["tests"].alias("tests"), e["price"].alias("price"))).alias("panel"),
        F.col("unit_price").try_cast(MONEY).alias("unit_price"),
    )


def cart_lines(cart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cart lines whose product exists and whose quantity is positive; a panel
    total overrides the list price; subtotal = unit price x quantity."""
    products = catalog.select("product_id", F.col("price").alias("list_price"))
    c = cart.filter(F.col("quantity") > 0).join(products, "product_id")
    unit = F.coalesce(F.col("custom_total_price"), F.col("list_price"))
    return c.select(
        "cart_key", "product_id", "quantity", unit.cast(MONEY).alias("unit_price"),
        F.try_multiply(unit, F.col("quantity")).try_cast(MONEY).alias("subtotal"),
    )


def describe_specimens(items: DataFrame) -> DataFrame:
    """Three display rows per panel specimen: ID, known genetics, selected tests."""
    spec = items.filter(F.col("panel").isNotNull() & (F.size("panel") > 0)).select(
        "item_id", F.posexplode("panel").alias("pos", "s")
    ).withColumn("specimen_no", (F.col("pos") + 1).cast("int"))
    n = F.col("specimen_no")
    fields = F.array(
        F.struct(F.format_string("Snake #%d ID", n).alias("name"), F.col("s.id").alias("value")),
        F.struct(F.format_string("Snake #%d Known Genetics", n).alias("name"), F.col("s.genetics").alias("value")),
        F.struct(
            F.format_string("Snake #%d Selected Tests", n).alias("name"),
            F.coalesce(F.array_join("s.tests", ", "), F.lit("")).alias("value"),
        ),
    )
    return spec.select("item_id", "specimen_no", F.inline(fields))


def reconcile_item_totals(items: DataFrame, catalog: DataFrame, line_totals: DataFrame) -> DataFrame:
    """Panel items whose stored line total, summed specimen prices and the
    catalogue price of their specimens do not all agree."""
    cat = catalog.drop("price")
    p = items.filter(F.col("panel").isNotNull() & (F.size("panel") > 0)).join(cat, "product_id", "left")
    prices = F.filter(F.transform("panel", lambda s: s["price"]), lambda x: x.isNotNull())
    panel_sum = F.when(F.size(prices) > 0, F.aggregate(prices, F.lit(0).cast("decimal(22,2)"), lambda a, b: (a + b).cast("decimal(22,2)")))
    charged = F.transform("panel", lambda s: charged_price(F.size(F.coalesce(s["tests"], F.array())).cast("int")))
    expected = F.when(
        F.forall(charged, lambda x: x.isNotNull()),
        F.aggregate(charged, F.lit(0).cast("decimal(22,2)"), lambda a, b: (a + b).cast("decimal(22,2)")),
    )
    with_sums = p.join(line_totals, "item_id", "left").select(
        "item_id", "product_id", F.col("stored").try_cast(MONEY).alias("stored"),
        panel_sum.try_cast(MONEY).alias("panel_sum"),
        F.when(F.col("tests").isNotNull(), expected).try_cast(MONEY).alias("expected"),
    )
    same = (F.col("stored") == F.col("panel_sum")) & (F.col("stored") == F.col("expected"))
    return with_sums.filter(~F.coalesce(same, F.lit(False)))


def allocate_legacy_prices(texts: DataFrame, key: str = "cart_key") -> DataFrame:
    """Split legacy cart text into specimen lines and share each line's
    trailing amount equally among its comma-separated tests.

    Text whose first '<br />' line mentions 'SNAKES/TESTS' is grouped under
    identifier lines; a repeated identifier replaces its earlier lines but
    keeps its place.  A line without a test label or a non-zero trailing amount
    (such as the total) stays a plain attribute line (share null).
    """
    lines = texts.filter(
        F.split(F.coalesce("text", F.lit("")), "<br />").getItem(0).contains(C.HEADER_LABEL)
    ).select(key, F.posexplode(F.split("text", "<br />")).alias("line_pos", "line"))
    marker = C.FORM_MARKER_LABEL
    is_marker = F.col("line").contains(marker)
    w = Window.partitionBy(key).orderBy("line_pos").rowsBetween(Window.unboundedPreceding, 0)
    tagged = lines.withColumn("_mpos", F.last(F.when(is_marker, F.col("line_pos")), ignorenulls=True).over(w))
    tagged = tagged.filter(F.col("_mpos").isNotNull())
    ident_rows = tagged.filter(is_marker).select(
        key, F.col("line_pos").alias("_mpos"), php_trim(F.replace("line", F.lit(marker), F.lit(""))).alias("identifier")
    )
    t = tagged.join(ident_rows, [key, "_mpos"])
    by_ident = Window.partitionBy(key, "identifier")
    t = t.withColumn("_last", F.max("_mpos").over(by_ident)).withColumn("_first", F.min("_mpos").over(by_ident))
    t = t.filter((F.col("_mpos") == F.col("_last")) & ~is_marker)
    t = t.withColumn("specimen_no", F.dense_rank().over(Window.partitionBy(key).orderBy("_first")).cast("int"))
    number = F.regexp_extract("line", r"(\d+)$", 1)
    body = F.regexp_replace("line", r"\s*\d+$", "")
    items = F.transform(F.split(body, ","), lambda x: php_trim(x))
    t = t.withColumn("_amount", number.try_cast("double")).withColumn("_items", items)
    of_tests = F.lit(False)
    for name in C.TEST_LABELS:
        of_tests = of_tests | F.col("line").contains(name)
    priced = F.coalesce(F.col("_amount") != 0, F.lit(False)) & (F.size("_items") > 0) & of_tests
    shared = t.filter(priced).select(
        key, "specimen_no", "identifier", "line_pos", F.posexplode("_items").alias("item_pos", "item"),
        (F.col("_amount") / F.size("_items")).alias("share"),
    )
    first_label = F.coalesce(*[F.when(F.col("item").contains(lbl), F.lit(lbl)) for lbl in C.TEST_LABELS])
    without_label = F.regexp_replace("item", "|".join(C.TEST_LABELS), "")
    shared = shared.withColumn(
        "test", php_trim(F.btrim(php_trim(without_label), F.lit("()")))
    ).withColumn("label", F.when(F.col("item_pos") == 0, first_label))
    plain = t.filter(~priced).select(
        key, "specimen_no", "identifier", "line_pos", F.lit(0).alias("item_pos"), F.col("line").alias("item"),
        F.lit(None).cast("double").alias("share"), F.col("line").alias("test"), F.lit(None).cast("string").alias("label"),
    )
    return shared.unionByName(plain).select(
        key, "specimen_no", "identifier", "line_pos", F.col("item_pos").cast("int"), "label", "test", "share"
    )
