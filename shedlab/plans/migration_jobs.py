"""Jobs of the incremental migration: the dump is read from the
``dump_lines`` table and merged into the store tables of the same folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shedlab.operators import migration as M
from shedlab.session import cut_lineage, scratch_path
from shedlab.sources.dump import dump_errors, file_report, load_dump, staged_records
from shedlab.sources.files import file_names, read_lines
from shedlab.plans.outputs import write_and_read
from shedlab.sources.store import OrderStore, read_store, read_table, write_store
from shedlab.sources.versions import VersionedStore, buckets_for


def staged_store(spark: SparkSession, base: str) -> OrderStore:
    """The dump's staged tables, written once into a fresh folder of the
    checkpoint area (the staging tables every later step joins against)."""
    folder = scratch_path(spark, "staging")
    staged = load_dump(read_table(spark, base, "dump_lines"),
                       keep=lambda df: write_and_read(df, "dump_tuples", folder))
    write_store(staged, folder)
    return read_store(spark, folder)


def load_dump_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of uploaded dump files into the staged store, and report
    what each file brought.  Nothing is staged if an INSERT can't be read in full."""
    target, names = scratch_path(spark, "staging"), file_names(spark, folder)
    tuples = []

    def keep(df: DataFrame) -> DataFrame:
        tuples.append(write_and_read(df, "dump_tuples", target))
        return tuples[0]

    write_store(load_dump(read_lines(spark, folder), keep=keep, files=names), target)
    return file_report(names, tuples[0])


def _inputs(spark: SparkSession, base: str):
    return staged_store(spark, base), read_store(spark, base), M.empty_map(spark), M.empty_map(spark)


def _run(spark: SparkSession, base: str) -> M.Migration:
    staging, dest, pm, im = _inputs(spark, base)
    return M.Migration(staging, dest, pm, im)


def load_order_dump(spark: SparkSession, base: str) -> DataFrame:
    """Write the dump's four staged tables with the store schemas and list
    their records."""
    return staged_records(staged_store(spark, base))


def dump_statement_errors(spark: SparkSession, base: str) -> DataFrame:
    """INSERT statements of the shop's own dump and its partner's that can't be read."""
    own, partner = (
        dump_errors(read_table(spark, base, table)).select(F.lit(source).alias("source"), "*")
        for source, table in (("own", "dump_lines"), ("partner", "partner_dump_lines"))
    )
    return own.unionByName(partner)


def new_orders_since_mark(spark: SparkSession, base: str) -> DataFrame:
    """Staged orders newer than the shop's latest order."""
    staging, dest, _, _ = _inputs(spark, base)
    return M.new_orders(staging, dest).select(F.col("ID").alias("id"), "post_date_gmt", "post_status")


def select_increment(spark: SparkSession, base: str) -> DataFrame:
    """The records a run carries over."""
    staging, dest, _, _ = _inputs(spark, base)
    return M.increment_records(M.increment(staging, dest))


def backfill_post_map(spark: SparkSession, base: str) -> DataFrame:
    """Identity post mappings."""
    return _run(spark, base).maps.post_backfill


def backfill_item_map(spark: SparkSession, base: str) -> DataFrame:
    """Identity item mappings."""
    return _run(spark, base).maps.item_backfill


def allocate_post_ids(spark: SparkSession, base: str) -> DataFrame:
    """New post IDs for unmapped increment posts."""
    return _run(spark, base).maps.post_new


def allocate_item_ids(spark: SparkSession, base: str) -> DataFrame:
    """New item IDs for unmapped increment items."""
    return _run(spark, base).maps.item_new


def insert_posts(spark: SparkSession, base: str) -> DataFrame:
    """Append the newly allocated posts, all 23 columns, to a new posts
    table and list them."""
    result = _run(spark, base)
    inserted = write_and_read(result.inserted_posts, "inserted_posts", folder := scratch_path(spark, "insert-posts"))
    write_and_read(result.store.posts.limit(0).unionByName(read_store(spark, base).posts).unionByName(
        inserted.drop("old_id")), "posts", folder)
    return inserted.select("ID", "old_id", "post_parent", "post_type", "post_status", "post_date_gmt", "guid")


def insert_children(spark: SparkSession, base: str) -> DataFrame:
    """Meta, items and item meta appended under remapped owners."""
    ch = _run(spark, base).children
    return (
        ch.postmeta.select(F.lit("postmeta").alias("store_table"), F.col("meta_id").alias("source_id"),
                           F.col("post_id").alias("owner_id"), F.col("meta_key").alias("record_key"),
                           F.col("meta_value").alias("value"))
        .union(ch.items.select(F.lit("items"), "source_id", "order_id", "order_item_name", "order_item_type"))
        .union(ch.itemmeta.select(F.lit("itemmeta"), "meta_id", "order_item_id", "meta_key", "meta_value"))
    )


def update_posts(spark: SparkSession, base: str) -> DataFrame:
    """Shop posts overwritten by their staged versions."""
    return _run(spark, base).updated_posts.select("ID", "post_status", "post_parent", "post_modified_gmt", "guid")


def replace_post_meta(spark: SparkSession, base: str) -> DataFrame:
    """Replacement post meta of mapped posts in the dump."""
    return _run(spark, base).post_meta


def replace_item_meta(spark: SparkSession, base: str) -> DataFrame:
    """Replacement item meta of mapped items in the dump."""
    return _run(spark, base).item_meta


def upsert_items(spark: SparkSession, base: str) -> DataFrame:
    """Shop items updated or inserted from the dump."""
    return _run(spark, base).items.drop("source_id")


def migration_collision_check(spark: SparkSession, base: str) -> DataFrame:
    """Map entries that would make two records share an ID."""
    return _run(spark, base).problems


def _map_summary(result: M.Migration, staging_posts: DataFrame, post_map: DataFrame) -> DataFrame:
    allocated = result.maps.post_new.select("old_id", F.lit(True).alias("_new"))
    types = staging_posts.select(F.col("ID").alias("old_id"), "post_type")
    return post_map.join(allocated, "old_id", "left").join(types, "old_id", "left").select(
        "old_id", "new_id", F.when(F.col("_new"), "inserted").otherwise("updated").alias("action"), "post_type"
    )


def migrate_orders(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole migration, begin a versioned store with the result and the
    maps in the shared checkpoint area, and list the post map."""
    staging, dest, pm, im = _inputs(spark, base)
    result = M.Migration(staging, dest, pm, im)
    M.ensure_safe(result)
    store = _begin(result, scratch_path(spark, "migration"))
    return _map_summary(result, staging.posts, store.read("post_map"))


def _begin(result: M.Migration, folder: str) -> VersionedStore:
    store = VersionedStore(result.dest.posts.sparkSession, folder)
    store.begin({**result.store.tables(), "post_map": result.post_map, "item_map": result.item_map}, buckets_for(result.dest.postmeta))
    return store


def migrate_into(store: VersionedStore, staging: OrderStore) -> M.Migration:
    """Merge a staged dump into a versioned store; only the buckets that the dump touches are rewritten."""
    version = store.latest()
    result = M.Migration(staging, store.store(version), store.read("post_map", version), store.read("item_map", version), highest=version.highest)
    M.ensure_safe(result)
    store.apply(result.changes)
    return result


def migration_skipped_records(spark: SparkSession, base: str) -> DataFrame:
    """Staged orders, refunds and items that a first run leaves behind, with the reason."""
    result = _run(spark, base)
    return M.skipped_records(result.staging, result.maps)


def migration_lost_results(spark: SparkSession, base: str) -> DataFrame:
    """Stored lab results that the dump would erase or change."""
    result = _run(spark, base)
    return M.lost_results(result.staging, result.dest, result.item_map)


def _business(store, post_map, item_map):
    """Rows of every table with meta ids left out, keyed for comparison."""
    posts = store.posts.select(F.lit("posts").alias("store_table"), F.col("ID").alias("record_id"),
                               F.to_json(F.struct(*[c for c in store.posts.columns])).alias("body"))
    pm = store.postmeta.select(F.lit("postmeta").alias("store_table"), F.col("post_id").alias("record_id"),
                               F.to_json(F.struct("meta_key", "meta_value")).alias("body"))
    items = store.items.select(F.lit("items").alias("store_table"), F.col("order_item_id").alias("record_id"),
                               F.to_json(F.struct(*store.items.columns)).alias("body"))
    im = store.itemmeta.select(F.lit("itemmeta").alias("store_table"), F.col("order_item_id").alias("record_id"),
                               F.to_json(F.struct("meta_key", "meta_value")).alias("body"))
    maps = post_map.select(F.lit("post_map").alias("store_table"), F.col("old_id").alias("record_id"),
                           F.to_json(F.struct("new_id")).alias("body")).union(
        item_map.select(F.lit("item_map"), "old_id", F.to_json(F.struct("new_id"))))
    return posts.union(pm).union(items).union(im).union(maps)


def migration_rerun(spark: SparkSession, base: str) -> DataFrame:
    """Run the migration twice on the same dump, the second time over the
    published result of the first, and list every business change the second
    run makes (expected: none)."""
    staging, dest, pm, im = _inputs(spark, base)
    first = M.Migration(staging, dest, pm, im)
    M.ensure_safe(first)
    root = scratch_path(spark, "migration-rerun")
    published = _begin(first, root)
    store1, pm1, im1 = published.store(), published.read("post_map"), published.read("item_map")
    # The second run is diffed, not published: if a skipped staged record
    # shares an ID with one allocated by the first run, the collision check
    # would stop a real run, and the diff shows what it would have changed.
    second = M.Migration(staging, store1, pm1, im1)
    store2 = OrderStore(*[cut_lineage(df) for df in second.store.tables().values()])
    pm2, im2 = cut_lineage(second.post_map), cut_lineage(second.item_map)
    a = _business(store1, pm1, im1).groupBy("store_table", "record_id", "body").agg(F.count(F.lit(1)).alias("n1"))
    b = _business(store2, pm2, im2).groupBy("store_table", "record_id", "body").agg(F.count(F.lit(1)).alias("n2"))
    diff = a.join(b, ["store_table", "record_id", "body"], "full").filter(
        F.coalesce("n1", F.lit(0)) != F.coalesce("n2", F.lit(0))
    )
    per_record = diff.groupBy("store_table", "record_id").agg(
        F.max(F.col("n1").isNotNull()).alias("in1"), F.max(F.col("n2").isNotNull()).alias("in2")
    )
    change = F.when(F.col("in1") & F.col("in2"), "changed").when(F.col("in2"), "added").otherwise("removed")
    rec1 = _business(store1, pm1, im1).select("store_table", "record_id").distinct().withColumn("was", F.lit(True))
    rec2 = _business(store2, pm2, im2).select("store_table", "record_id").distinct().withColumn("now", F.lit(True))
    out = per_record.join(rec1, ["store_table", "record_id"], "left").join(rec2, ["store_table", "record_id"], "left")
    change = F.when(F.col("was") & F.col("now"), "changed").when(F.col("now"), "added").otherwise("removed")
    return out.select("store_table", "record_id", change.alias("change"))
