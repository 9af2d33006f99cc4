"""Spark schemas of the store tables and of the decoded payloads."""

from pyspark.sql import types as T

PANEL_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("genetics", T.StringType()),
    T.StructField("tests", T.ArrayType(T.StringType())),
    T.StructField("price", T.DecimalType(12, 2)),
])
PANEL = T.ArrayType(PANEL_ENTRY)

CALC_ROW = T.StructType([T.StructField("label", T.StringType()), T.StructField("value", T.StringType())])
CALC = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("calc_data", T.ArrayType(CALC_ROW)),
    T.StructField("ccb_total", T.DecimalType(12, 2)),
])

POSTS = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("post_author", T.LongType()),
    T.StructField("post_date", T.TimestampNTZType()),
    T.StructField("post_date_gmt", T.TimestampNTZType()),
    T.StructField("post_content", T.StringType()),
    T.StructField("post_title", T.StringType()),
    T.StructField("post_excerpt", T.StringType()),
    T.StructField("post_status", T.StringType()),
    T.StructField("comment_status", T.StringType()),
    T.StructField("ping_status", T.StringType()),
    T.StructField("post_password", T.StringType()),
    T.StructField("post_name", T.StringType()),
    T.StructField("to_ping", T.StringType()),
    T.StructField("pinged", T.StringType()),
    T.StructField("post_modified", T.TimestampNTZType()),
    T.StructField("post_modified_gmt", T.TimestampNTZType()),
    T.StructField("post_content_filtered", T.StringType()),
    T.StructField("post_parent", T.LongType()),
    T.StructField("guid", T.StringType()),
    T.StructField("menu_order", T.IntegerType()),
    T.StructField("post_type", T.StringType()),
    T.StructField("post_mime_type", T.StringType()),
    T.StructField("comment_count", T.LongType()),
])
POSTMETA = T.StructType([
    T.StructField("meta_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("meta_key", T.StringType()),
    T.StructField("meta_value", T.StringType()),
])
ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_item_name", T.StringType()),
    T.StructField("order_item_type", T.StringType()),
    T.StructField("order_id", T.LongType()),
])
ITEMMETA = T.StructType([
    T.StructField("meta_id", T.LongType()),
    T.StructField("order_item_id", T.LongType()),
    T.StructField("meta_key", T.StringType()),
    T.StructField("meta_value", T.StringType()),
])
ID_MAP = T.StructType([T.StructField("old_id", T.LongType()), T.StructField("new_id", T.LongType())])

STORE_SCHEMAS = {"posts": POSTS, "postmeta": POSTMETA, "items": ITEMS, "itemmeta": ITEMMETA}
# Key column of each store table.
STORE_KEYS = {"posts": "ID", "postmeta": "meta_id", "items": "order_item_id", "itemmeta": "meta_id"}

RESULT_KEY = ["item_id", "kind", "specimen_no", "slot"]
# A result as a stream of edits keeps it: '' once it is deleted, and the last edit applied besides the last that wrote it.
RESULT_STATE = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("specimen_no", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("result", T.StringType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("applied_seq", T.LongType()),
])
# The uploaded row that a result comes from.
UPLOAD_STATE = T.StructType([
    *RESULT_STATE.fields[:5],
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])
