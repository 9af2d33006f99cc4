"""Loading a multi-part SQL dump of the order store as four staged tables.

The dump arrives as text lines (file_name, line_no, line).  A file's table
comes from its name; statements end at a ';' at the end of a line; only the
rows of INSERT statements are read, and the first row loaded for a key wins
(files in name order, then line and tuple order).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shedlab.functions.sqldump import TUPLE_SCHEMA, insert_errors, tuple_batches
from shedlab.operators.ordered import id_bucket, running_sum
from shedlab.schemas import STORE_KEYS, STORE_SCHEMAS
from shedlab.sources.store import OrderStore

# Name fragments that route a dump file to a table, tried in this order.
TABLE_ROUTES = (
    ("itemmeta", "wc_orders_itemmeta"),
    ("items", "wc_orders_items"),
    ("postmeta", "wc_orders_postmeta"),
    ("posts", "wc_orders_posts"),
)

STATEMENT_END = r";[ \t]*\r?$"


class DumpRoutingError(ValueError):
    """The dump's files do not map one-to-one onto the four store tables."""


def table_of(file_name: str | Column) -> Column:
    """The table that a dump file fills, by its lower-cased name; null if it matches none."""
    found = F.lit(None).cast("string")
    for table, fragment in reversed(TABLE_ROUTES):
        found = F.when(F.lower(file_name).contains(fragment), table).otherwise(found)
    return found


def _width(file_name: str | Column) -> Column:
    """Number of columns of a file's table, 0 if there is none."""
    table = table_of(file_name)
    return F.coalesce(*(F.when(table == name, len(schema.fields)) for name, schema in STORE_SCHEMAS.items()), F.lit(0))


def check_files(files: DataFrame) -> None:
    """Fails on a non-.sql file, a name that matches no table, or a table without any file."""
    table, is_sql = table_of("file_name"), F.lower("file_name").endswith(".sql")
    found = files.groupBy(table.alias("store_table"), is_sql.alias("is_sql")).agg(F.min("file_name").alias("file_name")).collect()
    wrong = sorted(r.file_name for r in found if not r.store_table or not r.is_sql)
    if wrong:
        raise DumpRoutingError(f"not a .sql file of a known table: {wrong[0]}")
    missing = {t for t, _ in TABLE_ROUTES} - {r.store_table for r in found}
    if missing:
        raise DumpRoutingError(f"no dump file for table(s): {', '.join(sorted(missing))}")


def statement_lines(lines: DataFrame) -> DataFrame:
    """Whole statements (file_name, stmt_no, lines): a statement runs to the
    next line ending in ';'.  Statement numbers come from a bucketed prefix
    count, so a large file spreads over many tasks."""
    distinct = lines.dropDuplicates(["file_name", "line_no"]).withColumn(
        "_end", F.col("line").rlike(STATEMENT_END).cast("int")
    )
    numbered = running_sum(distinct, ["file_name"], ["line_no"], "_end", id_bucket("line_no", 16), "_ends")
    numbered = numbered.withColumn("stmt_no", (F.col("_ends") - F.col("_end")).cast("bigint"))
    return numbered.groupBy("file_name", "stmt_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines")
    )


def _text(lines):
    return F.array_join(F.transform(lines, lambda x: x["line"]), "\n")


def statements(lines: DataFrame) -> DataFrame:
    """Whole statements (file_name, stmt_no, text)."""
    return statement_lines(lines).select("file_name", "stmt_no", _text("lines").alias("text"))


def insert_tuples(lines: DataFrame) -> DataFrame:
    """One row per INSERT tuple with its file, statement and position."""
    stmts = statements(lines).filter(F.col("text").rlike("(?i)insert")).withColumn("width", _width("file_name"))
    return stmts.mapInArrow(tuple_batches, TUPLE_SCHEMA)


def dump_errors(lines: DataFrame) -> DataFrame:
    """INSERT statements that can't be read in full: (file_name, statement_no,
    line_no, error), numbered from 1 in their file.  ``line_no`` is where INSERT
    stands, after blank lines and comments."""
    code = F.filter("lines", lambda x: ~x["line"].rlike(r"^\s*(--.*)?$"))
    begun = statement_lines(lines.withColumn("line", F.coalesce("line", F.lit("")))).withColumn("line_no", F.get(code, F.lit(0))["line_no"])
    text = _text(F.filter("lines", lambda x: x["line_no"] >= F.col("line_no")))
    inserts = begun.withColumn("text", text).filter(F.col("text").rlike(r"(?i)^\s*insert\b"))
    checked = inserts.withColumn("error", F.pandas_udf(insert_errors, "string")("text", _width("file_name")))
    return checked.filter(F.col("error").isNotNull()).select(
        "file_name", (F.col("stmt_no") + 1).cast("int").alias("statement_no"), F.col("line_no").cast("int"), "error"
    )


def _typed_fields(table: str) -> list:
    out = []
    for i, field in enumerate(STORE_SCHEMAS[table].fields):
        by_name = F.array_position(F.col("columns"), F.lit(field.name))
        raw = F.when(F.col("columns").isNull(), F.try_element_at("fields", F.lit(i + 1))).otherwise(
            F.when(by_name > 0, F.try_element_at("fields", by_name.cast("int")))
        )
        t = field.dataType.simpleString()
        if t == "string":
            value = raw
        elif t == "timestamp_ntz":
            value = raw.try_cast("timestamp_ntz")
        else:
            value = raw.try_cast(t)
        out.append(value.alias(field.name))
    return out


def load_dump(lines: DataFrame, keep=None, files: DataFrame | None = None) -> OrderStore:
    """The four staged tables of a dump, typed with the store schemas; for a
    repeated key the first row loaded wins.

    An INSERT statement that can't be read, or a row without a usable key,
    fails the job when its rows are first used, so no row is lost unnoticed.

    ``files`` names all files if there may be some without a line.  ``keep`` materialises the parsed tuples once (for example
    ``session.cut_lineage`` or a written table) so the four tables do not
    each parse the dump again."""
    check_files(lines if files is None else files)
    tuples = insert_tuples(lines).withColumn("store_table", table_of("file_name"))
    place = F.format_string("unreadable INSERT in %s, statement %d: ", "file_name", "stmt_no")
    tuples = tuples.filter(F.when(F.col("error").isNull(), True).otherwise(F.raise_error(F.concat(place, "error"))))
    if keep is not None:
        tuples = keep(tuples)
    return OrderStore(*(first_rows(tuples, table).select("r.*") for table in ("posts", "postmeta", "items", "itemmeta")))


def first_rows(tuples: DataFrame, table: str) -> DataFrame:
    """The rows that a table keeps: (r, load), with the file, statement and
    position that each comes from."""
    key, names = STORE_KEYS[table], [f.name for f in STORE_SCHEMAS[table].fields]
    place = F.format_string(f"row of {table} without a key in %s, statement %d", "_load.file_name", "_load.stmt_no")
    rows = tuples.filter(F.col("store_table") == table).select(F.struct("file_name", "stmt_no", "tuple_no").alias("_load"), *_typed_fields(table))
    rows = rows.filter(F.when(F.col(key).isNotNull(), True).otherwise(F.raise_error(place)))
    return rows.groupBy(key).agg(F.min_by(F.struct(*names), "_load").alias("r"), F.min("_load").alias("load")).select("r", "load")


def file_report(files: DataFrame, tuples: DataFrame) -> DataFrame:
    """What each dump file brought: (file_name, store_table, inserts, rows_read, rows_kept).
    Rows that repeat a key loaded earlier aren't kept."""
    read = tuples.groupBy("file_name", "stmt_no").agg(F.count("*").alias("n")).groupBy("file_name").agg(
        F.count("*").alias("inserts"), F.sum("n").alias("rows_read")
    )
    kept = reduce(DataFrame.union, (first_rows(tuples, table).select("load.file_name") for table in STORE_KEYS))
    kept = kept.groupBy("file_name").agg(F.count("*").alias("rows_kept"))
    counts = files.select("file_name").distinct().join(read, "file_name", "left").join(kept, "file_name", "left")
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return counts.select("file_name", table_of("file_name").alias("store_table"), none("inserts"), none("rows_read"), none("rows_kept"))


def staged_records(store: OrderStore) -> DataFrame:
    """The staged tables as (store_table, record_id, owner_id, label, value)."""
    parts = [
        store.posts.select(F.lit("posts").alias("store_table"), F.col("ID").alias("record_id"),
                           F.col("post_parent").alias("owner_id"), F.col("post_type").alias("label"),
                           F.col("post_status").alias("value")),
        store.postmeta.select(F.lit("postmeta"), "meta_id", "post_id", "meta_key", "meta_value"),
        store.items.select(F.lit("items"), "order_item_id", "order_id", "order_item_type", "order_item_name"),
        store.itemmeta.select(F.lit("itemmeta"), "meta_id", "order_item_id", "meta_key", "meta_value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out
