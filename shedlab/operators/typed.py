"""Typed views of the entity-attribute-value store.

Meta tables are widened with one hash aggregation per owner: the value of the
lowest ``meta_id`` for each wanted key (``min_by``), which Spark combines
map-side before the shuffle.  Key filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedlab import config as C
from shedlab.functions.phpserial import arrow_type, decode_batches
from shedlab.functions.text import int_or_null
from shedlab.operators.ordered import dense_number, id_bucket
from shedlab.schemas import CALC, PANEL
from shedlab.session import written_table
from shedlab.sources.store import OrderStore
from shedlab.sources.versions import Change, Version, VersionedStore


def first_meta_values(meta: DataFrame, owner: str, keys: dict[str, str]) -> DataFrame:
    """One row per owner with the lowest-meta_id value of each key in ``keys``
    (output column -> meta key); a missing key gives null."""
    wanted = meta.filter(F.col("meta_key").isin(list(keys.values())))
    aggs = [
        F.min_by("meta_value", F.when(F.col("meta_key") == k, F.col("meta_id"))).alias(name)
        for name, k in keys.items()
    ]
    return wanted.groupBy(F.col(owner)).agg(*aggs)


def read_typed_orders(store: OrderStore) -> DataFrame:
    """One typed row per order post (refunds and other posts excluded)."""
    orders = store.posts.filter(F.col("post_type") == C.ORDER_TYPE).select(
        F.col("ID").alias("order_id"),
        F.regexp_replace("post_status", "^wc-", "").alias("status"),
        F.col("post_date").alias("created"),
        F.col("post_date_gmt").alias("created_gmt"),
    )
    meta = first_meta_values(
        store.postmeta,
        "post_id",
        {"customer": C.CUSTOMER_KEY, "first_name": C.FIRST_NAME_KEY, "last_name": C.LAST_NAME_KEY, "email": C.EMAIL_KEY},
    )
    joined = orders.join(meta, orders.order_id == meta.post_id, "left")
    return joined.select(
        "order_id", "status", "created", "created_gmt",
        int_or_null("customer").alias("customer_id"),
        "first_name", "last_name", "email",
    )


def _line_item_meta(store: OrderStore, spread: bool = False) -> DataFrame:
    """Per item: product, raw panel and calculator strings, form-history flag.

    With ``spread`` the rows are hash-partitioned by item into the session's
    shuffle-partition count explicitly, which adaptive execution keeps as is:
    the Python decoding that follows then runs in that many tasks even when
    the payloads are few megabytes."""
    meta = store.itemmeta.filter(F.col("meta_key").isin(C.PRODUCT_KEY, C.PANEL_KEY, C.CALC_KEY, C.FORM_HISTORY_KEY))
    if spread:
        n = int(meta.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        meta = meta.repartition(n, "order_item_id")
    return meta.groupBy("order_item_id").agg(
        F.min_by("meta_value", F.when(F.col("meta_key") == C.PRODUCT_KEY, F.col("meta_id"))).alias("product_raw"),
        F.min_by("meta_value", F.when(F.col("meta_key") == C.PANEL_KEY, F.col("meta_id"))).alias("panel_raw"),
        F.min_by("meta_value", F.when(F.col("meta_key") == C.CALC_KEY, F.col("meta_id"))).alias("calc_raw"),
        F.max(F.col("meta_key") == C.FORM_HISTORY_KEY).alias("has_form_history"),
    )


def _line_items(store: OrderStore) -> DataFrame:
    return store.items.filter(F.col("order_item_type") == "line_item").select(
        F.col("order_item_id").alias("item_id"), "order_id", F.col("order_item_name").alias("name")
    )


def read_typed_line_items(store: OrderStore) -> DataFrame:
    """One row per line item with its product and raw request payloads."""
    items = _line_items(store)
    wide = _line_item_meta(store)
    joined = items.join(wide, items.item_id == wide.order_item_id, "left")
    return joined.select(
        "item_id", "order_id", "name",
        int_or_null("product_raw").alias("product_id"),
        "panel_raw", "calc_raw",
        F.coalesce("has_form_history", F.lit(False)).alias("has_form_history"),
    )


DECODED_SCHEMA = (
    f"item_id bigint, panel {PANEL.simpleString()}, calc {CALC.simpleString()}, "
    "panel_error boolean, calc_error boolean"
)


def _decode(rows: DataFrame, key: str) -> DataFrame:
    panel_t, calc_t = arrow_type(PANEL), arrow_type(CALC)
    return rows.select(F.col(key).alias("item_id"), "panel_raw", "calc_raw").mapInArrow(
        lambda batches: decode_batches(batches, "item_id", "panel_raw", "calc_raw", panel_t, calc_t), DECODED_SCHEMA
    )


def decode_payloads(line_items: DataFrame) -> DataFrame:
    """Decode the serialised panel and calculator strings into typed nested
    columns, in Arrow batches; malformed values give null and an error flag."""
    return _decode(line_items, "item_id")


def decoded_line_items(store: OrderStore) -> DataFrame:
    """Typed line items with their decoded payloads, hash-partitioned by item
    so that every later per-item step reuses one shuffle.

    Payloads are decoded right after the per-item meta aggregation, whose
    output is already spread over the shuffle partitions, so decoding runs
    in parallel however the input files are split."""
    meta = _line_item_meta(store, spread=True)
    decoded = _decode(meta.filter(F.col("panel_raw").isNotNull() | F.col("calc_raw").isNotNull()), "order_item_id")
    flags = meta.select(
        F.col("order_item_id").alias("item_id"), int_or_null("product_raw").alias("product_id"),
        F.coalesce("has_form_history", F.lit(False)).alias("has_form_history"),
    )
    items = _line_items(store).join(flags, "item_id", "left").join(decoded, "item_id", "left")
    return items.select(
        "item_id", "order_id", "name", "product_id",
        F.coalesce("has_form_history", F.lit(False)).alias("has_form_history"),
        "panel", "calc",
        F.coalesce("panel_error", F.lit(False)).alias("panel_error"),
        F.coalesce("calc_error", F.lit(False)).alias("calc_error"),
    ).repartition("item_id")


def has_panel(c: str = "panel"):
    return F.col(c).isNotNull() & (F.size(c) > 0)


def has_calc(c: str = "calc"):
    return F.col(c).isNotNull() & F.col(f"{c}.product_id").isNotNull() & F.col(f"{c}.calc_data").isNotNull()


def visible_item_meta(itemmeta: DataFrame) -> DataFrame:
    """Item meta shown to people: everything except stored test results."""
    key = F.col("meta_key")
    hidden = key.contains("main_test_result") | key.contains("sub_test_result")
    return itemmeta.filter(key.isNull() | ~hidden).select("meta_id", "order_item_id", "meta_key", "meta_value")


def specimen_display_meta(itemmeta: DataFrame) -> DataFrame:
    """The specimen-only view: keys naming a specimen, its genetics or selected
    tests, on items that carry a 'Snake #1 ID' row."""
    key = F.col("meta_key")
    shown = itemmeta.select("meta_id", "order_item_id", "meta_key", "meta_value").filter(
        key.contains("Snake") | key.contains("Known Genetics") | key.contains("Selected Tests")
    )
    flagged = itemmeta.filter(key == "Snake #1 ID").select("order_item_id")
    return shown.join(flagged, "order_item_id", "left_semi").select("meta_id", "order_item_id", "meta_key", "meta_value")


def item_meta_change(itemmeta: DataFrame, updates: DataFrame, highest: int | None = None) -> Change:
    """How item meta changes when ``updates`` (order_item_id, meta_key,
    meta_value) are set: the row the shop reads for a key (lowest meta_id)
    takes the new value; a key the item lacks gets a new row, numbered after
    ``highest``, the table's maximum if not given.

    ``itemmeta`` may be any part of the table that holds all rows of the updated items."""
    ups = updates.dropDuplicates(["order_item_id", "meta_key"])
    # Only the keys being set are looked up, so the aggregation grows with the
    # updates rather than with the whole table.
    current = itemmeta.join(ups.select("order_item_id", "meta_key"), ["order_item_id", "meta_key"], "left_semi").groupBy(
        "order_item_id", "meta_key"
    ).agg(F.min("meta_id").alias("target_id"))
    targeted = written_table(ups.join(current, ["order_item_id", "meta_key"], "left"), "item-meta-updates")
    columns = ["order_item_id", "meta_key", "meta_value"]
    known = targeted.filter(F.col("target_id").isNotNull()).select(F.col("target_id").alias("meta_id"), *columns)
    if highest is None:
        highest = itemmeta.agg(F.max("meta_id")).first()[0] or 0
    new = dense_number(targeted.filter(F.col("target_id").isNull()), ["order_item_id", "meta_key"], id_bucket("order_item_id"), "meta_id", highest + 1)
    return Change(known.select("order_item_id", "meta_id"), known.unionByName(new.select("meta_id", *columns)))


def set_item_meta(itemmeta: DataFrame, updates: DataFrame) -> DataFrame:
    """All item meta with ``updates`` set, see :func:`item_meta_change`."""
    return item_meta_change(itemmeta, updates).applied_to(itemmeta)


def save_item_meta(store: VersionedStore, updates: DataFrame) -> Version:
    """Sets ``updates`` in a stored item meta table; only the buckets of their items are read and written."""
    updates = written_table(updates, "item-meta")
    part = store.touched_by("itemmeta", updates)
    return store.apply({"itemmeta": item_meta_change(part, updates, store.latest().highest.get("itemmeta", 0))})


def serialized_payloads(df: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """(item_id, *columns) with panel (``kind='panel'``) or calculator structs
    turned back into PHP-serialised strings, in Arrow batches."""
    from shedlab.functions.phpserial import serialize_batches

    schema = ", ".join(["item_id bigint"] + [f"{c} string" for c in columns])
    return df.select("item_id", *columns).mapInArrow(
        lambda batches: serialize_batches(batches, "item_id", columns, kind), schema
    )
