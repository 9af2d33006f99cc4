"""Incremental migration of orders from a staged dump into the shop store.

Staged orders newer than the shop's latest order, with their refunds and
children, are appended under freshly allocated IDs; staged records that map
onto existing shop records (kept in two ID maps that outlive the run)
overwrite them.  Every step is a join on post or item IDs; the only values
reduced to one row are the high-water mark and the table maxima, which are
broadcast as single-row tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedlab import config as C
from shedlab.operators.ordered import dense_number, id_bucket
from shedlab.operators.results import current_results
from shedlab.schemas import ID_MAP, ITEMS, POSTS, RESULT_KEY
from shedlab.session import written_table
from shedlab.sources.store import OrderStore
from shedlab.sources.versions import Change, changed_store

ORDER_LIKE = list(C.ORDER_LIKE_TYPES)


class MigrationCollision(RuntimeError):
    """The ID maps would make two records share one ID."""


def empty_map(spark) -> DataFrame:
    return spark.createDataFrame([], ID_MAP)


def _order_like(df: DataFrame) -> DataFrame:
    return df.filter(F.col("post_type").isin(ORDER_LIKE))


def _single(df: DataFrame) -> DataFrame:
    """Broadcast a one-row aggregate (its size is fixed at one row)."""
    return F.broadcast(df)


# ---------------------------------------------------------------- selection

def new_orders(staging: OrderStore, dest: OrderStore, bootstrap: bool = False) -> DataFrame:
    """Staged orders dated strictly after the shop's latest order.  With no
    order in the shop nothing is new, unless ``bootstrap``."""
    staged = staging.posts.filter(F.col("post_type") == C.ORDER_TYPE)
    mark = dest.posts.filter(F.col("post_type") == C.ORDER_TYPE).agg(F.max("post_date_gmt").alias("mark"))
    out = staged.crossJoin(_single(mark))
    cond = F.col("post_date_gmt") > F.col("mark")
    if bootstrap:
        cond = cond | F.col("mark").isNull()
    return out.filter(cond).drop("mark")


def increment(staging: OrderStore, dest: OrderStore, bootstrap: bool = False) -> OrderStore:
    """New orders, refunds whose parent is a new order (one level, any date),
    then the meta and items of those posts and the meta of those items."""
    new = new_orders(staging, dest, bootstrap)
    refunds = staging.posts.filter(F.col("post_type") == C.REFUND_TYPE).join(
        new.select(F.col("ID").alias("post_parent")), "post_parent", "left_semi"
    )
    posts = new.unionByName(refunds)
    ids = posts.select("ID")
    postmeta = staging.postmeta.join(ids.withColumnRenamed("ID", "post_id"), "post_id", "left_semi")
    items = staging.items.join(ids.withColumnRenamed("ID", "order_id"), "order_id", "left_semi")
    itemmeta = staging.itemmeta.join(items.select("order_item_id"), "order_item_id", "left_semi")
    return OrderStore(posts, postmeta, items, itemmeta)


def increment_records(inc: OrderStore) -> DataFrame:
    return (
        inc.posts.select(F.lit("posts").alias("store_table"), F.col("ID").alias("record_id"), F.col("post_parent").alias("owner_id"))
        .union(inc.postmeta.select(F.lit("postmeta"), "meta_id", "post_id"))
        .union(inc.items.select(F.lit("items"), "order_item_id", "order_id"))
        .union(inc.itemmeta.select(F.lit("itemmeta"), "meta_id", "order_item_id"))
    )


# ---------------------------------------------------------------- ID maps

def backfill_post_map(staging: OrderStore, dest: OrderStore, post_map: DataFrame) -> DataFrame:
    """Identity entries for staged order-like posts whose ID is an order-like
    shop post and not yet mapped.  A shop post that an earlier run inserted
    under a new ID is another record and isn't taken for the staged one."""
    staged = _order_like(staging.posts).select("ID")
    shop = _order_like(dest.posts).select("ID")
    return staged.join(shop, "ID", "left_semi").join(
        post_map.select(F.explode(F.array("old_id", "new_id")).alias("ID")), "ID", "left_anti"
    ).select(F.col("ID").alias("old_id"), F.col("ID").alias("new_id"))


def backfill_item_map(staging: OrderStore, dest: OrderStore, post_map: DataFrame, item_map: DataFrame) -> DataFrame:
    """Identity entries for unmapped staged items whose ID is a shop item and
    whose staged order maps to itself (the shop item's order is not checked).
    IDs that an earlier run gave to other items are left out."""
    self_mapped = post_map.filter(F.col("old_id") == F.col("new_id")).select(F.col("old_id").alias("order_id"))
    staged = staging.items.select("order_item_id", "order_id").join(self_mapped, "order_id", "left_semi")
    return staged.join(dest.items.select("order_item_id"), "order_item_id", "left_semi").join(
        item_map.select(F.explode(F.array("old_id", "new_id")).alias("order_item_id")), "order_item_id", "left_anti"
    ).select(F.col("order_item_id").alias("old_id"), F.col("order_item_id").alias("new_id"))


def allocate_ids(candidates: DataFrame, key: str, id_map: DataFrame, dest_ids: DataFrame) -> DataFrame:
    """Gap-free new IDs after the shop maximum (0 if empty) for unmapped
    candidates, in ascending old ID order.  Numbering is bucketed (see
    ``dense_number``), so no single task sorts all new IDs."""
    todo = candidates.select(F.col(key).alias("old_id")).distinct().join(id_map.select("old_id"), "old_id", "left_anti")
    top = dest_ids.agg(F.coalesce(F.max(F.col(dest_ids.columns[0])), F.lit(0)).cast("bigint").alias("top"))
    numbered = dense_number(todo, ["old_id"], id_bucket("old_id"), "rank").crossJoin(_single(top))
    return numbered.select("old_id", (F.col("top") + F.col("rank")).alias("new_id"))


class Maps:
    """Both ID maps after a run: backfilled first, then allocated, posts before items.

    Each part is made when it is first asked for.  The maps feed every later
    join, so each is written once to the checkpoint area unless told otherwise."""

    def __init__(self, staging: OrderStore, dest: OrderStore, inc: OrderStore, post_map: DataFrame, item_map: DataFrame, materialize: bool = True):
        self.staging, self.dest, self.inc = staging, dest, inc
        self.known_posts, self.known_items = post_map, item_map
        self.keep = (lambda df: written_table(df, "id-map")) if materialize else (lambda df: df)

    @cached_property
    def post_backfill(self) -> DataFrame:
        return self.keep(backfill_post_map(self.staging, self.dest, self.known_posts))

    @cached_property
    def post_new(self) -> DataFrame:
        return self.keep(allocate_ids(self.inc.posts, "ID", self.known_posts.unionByName(self.post_backfill), self.dest.posts.select("ID")))

    @cached_property
    def item_backfill(self) -> DataFrame:
        return self.keep(backfill_item_map(self.staging, self.dest, self.known_posts.unionByName(self.post_backfill), self.known_items))

    @cached_property
    def item_new(self) -> DataFrame:
        known = self.known_items.unionByName(self.item_backfill)
        return self.keep(allocate_ids(self.inc.items, "order_item_id", known, self.dest.items.select("order_item_id")))

    @property
    def post_map(self) -> DataFrame:
        return self.known_posts.unionByName(self.post_backfill).unionByName(self.post_new)

    @property
    def item_map(self) -> DataFrame:
        return self.known_items.unionByName(self.item_backfill).unionByName(self.item_new)


def collision_check(maps: Maps, dest: OrderStore) -> DataFrame:
    """Problems that must stop a run before it writes: a new ID claimed by
    two old IDs, or an allocated ID that already exists in the shop."""
    def dupes(m, name):
        counts = m.groupBy("new_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        return m.join(counts.select("new_id"), "new_id").select(
            F.lit(name).alias("map"), F.lit("duplicate_target").alias("kind"), "old_id", "new_id"
        )

    def collisions(new, shop_ids, name):
        return new.join(shop_ids.select(F.col(shop_ids.columns[0]).alias("new_id")), "new_id", "left_semi").select(
            F.lit(name).alias("map"), F.lit("insert_collision").alias("kind"), "old_id", "new_id"
        )

    return (
        dupes(maps.post_map, "post").unionByName(dupes(maps.item_map, "item"))
        .unionByName(collisions(maps.post_new, dest.posts.select("ID"), "post"))
        .unionByName(collisions(maps.item_new, dest.items.select("order_item_id"), "item"))
    )


# ---------------------------------------------------------------- applying

def _remap_parent(posts: DataFrame, post_map: DataFrame) -> DataFrame:
    pm = post_map.select(F.col("old_id").alias("_parent_old"), F.col("new_id").alias("_parent_new"))
    return posts.join(pm, posts.post_parent == pm._parent_old, "left").withColumn(
        "post_parent", F.coalesce(F.col("_parent_new"), F.col("post_parent"))
    ).drop("_parent_old", "_parent_new")


def insert_posts(staging_posts: DataFrame, maps: Maps) -> DataFrame:
    """Newly allocated posts under their new IDs, parents remapped; carries
    ``old_id`` beside the 23 store columns."""
    rows = staging_posts.join(maps.post_new.withColumnRenamed("old_id", "ID"), "ID")
    rows = _remap_parent(rows, maps.post_map)
    return rows.select(F.col("ID").alias("old_id"), *[
        (F.col("new_id") if f.name == "ID" else F.col(f.name)).alias(f.name) for f in POSTS.fields
    ])


def insert_children(inc: OrderStore, maps: Maps) -> OrderStore:
    """Meta of inserted posts, inserted items whose order is mapped, and meta
    of those items, under remapped owners.  Meta rows keep their staged
    ``meta_id`` here; fresh IDs are given when the store is assembled."""
    pn = maps.post_new
    postmeta = inc.postmeta.join(pn.withColumnRenamed("old_id", "post_id"), "post_id").select(
        "meta_id", F.col("new_id").alias("post_id"), "meta_key", "meta_value"
    )
    pm = maps.post_map.select(F.col("old_id").alias("order_id"), F.col("new_id").alias("new_order"))
    items = inc.items.join(maps.item_new.withColumnRenamed("old_id", "order_item_id"), "order_item_id").join(pm, "order_id")
    items = items.select(
        F.col("order_item_id").alias("source_id"), F.col("new_id").alias("order_item_id"), "order_item_name",
        "order_item_type", F.col("new_order").alias("order_id"),
    )
    item_ids = items.select(F.col("source_id").alias("order_item_id"), F.col("order_item_id").alias("new_item"))
    itemmeta = inc.itemmeta.join(item_ids, "order_item_id").select(
        "meta_id", F.col("new_item").alias("order_item_id"), "meta_key", "meta_value"
    )
    return OrderStore(inc.posts, postmeta, items, itemmeta)


def update_posts(staging: OrderStore, dest: OrderStore, post_map: DataFrame) -> DataFrame:
    """Shop posts that are mapped and order-like on both sides, with every
    column but ID and guid taken from the staged row (nulls included) and the
    parent remapped."""
    staged = _order_like(staging.posts).join(post_map.withColumnRenamed("old_id", "ID"), "ID")
    staged = _remap_parent(staged, post_map)
    shop = _order_like(dest.posts).select(F.col("ID").alias("new_id"), F.col("guid").alias("_shop_guid"))
    joined = staged.join(shop, "new_id")
    return joined.select(*[
        (F.col("new_id") if f.name == "ID" else F.col("_shop_guid") if f.name == "guid" else F.col(f.name)).alias(f.name)
        for f in POSTS.fields
    ], F.col("ID").alias("old_id"))


def replaced_owners(staged_owners: DataFrame, id_map: DataFrame, scope: str = "staged") -> DataFrame:
    """Map entries of the owners whose meta a run replaces: those in the dump,
    or with ``scope='mapped'`` every mapped one, as a full-dump migration does."""
    if scope == "mapped":
        return id_map
    return id_map.join(staged_owners.select(F.col(staged_owners.columns[0]).alias("old_id")), "old_id", "left_semi")


def replacement_meta(staged_meta: DataFrame, owners: DataFrame, owner: str) -> DataFrame:
    """The staged meta of replaced owners, under their shop IDs, with ``source_meta_id``."""
    return staged_meta.join(owners.withColumnRenamed("old_id", owner), owner).select(
        F.col("new_id").alias(owner), "meta_key", "meta_value", F.col("meta_id").alias("source_meta_id")
    )


def upsert_items(staging: OrderStore, dest: OrderStore, maps: Maps) -> DataFrame:
    """Staged items whose item and order are both mapped, under new IDs;
    'updated' if the shop has the item, else 'inserted'.  Never deletes."""
    s = staging.items.join(maps.item_map.withColumnRenamed("old_id", "order_item_id"), "order_item_id").join(
        maps.post_map.select(F.col("old_id").alias("order_id"), F.col("new_id").alias("new_order")), "order_id"
    )
    shop = dest.items.select(F.col("order_item_id").alias("new_id"), F.lit(True).alias("_exists"))
    return s.join(shop, "new_id", "left").select(
        F.col("new_id").alias("order_item_id"), F.col("new_order").alias("order_id"), "order_item_name",
        "order_item_type", F.when(F.col("_exists"), "updated").otherwise("inserted").alias("action"),
        F.col("order_item_id").alias("source_id"),
    )


class Migration:
    """A whole migration: select, map, insert, update, replace meta and upsert
    items.  Every part is planned when it is first asked for, so a single step
    costs no more than what it needs.  Only the ID maps are written here; see
    ``changes`` and :class:`~shedlab.sources.versions.VersionedStore`.

    ``highest`` holds the highest ID of the shop's meta tables if it is known.
    Items and refunds added to an order that was migrated earlier get no
    mapping, so they are skipped, as the shop's own migration skips them;
    :func:`skipped_records` lists them."""

    def __init__(self, staging: OrderStore, dest: OrderStore, post_map: DataFrame, item_map: DataFrame, scope: str = "staged",
                 bootstrap: bool = False, materialize: bool = True, highest: dict[str, int] | None = None):
        self.staging, self.dest, self.scope, self.highest = staging, dest, scope, highest or {}
        self.increment = increment(staging, dest, bootstrap)
        self.maps = Maps(staging, dest, self.increment, post_map, item_map, materialize)

    @property
    def post_map(self) -> DataFrame:
        return self.maps.post_map

    @property
    def item_map(self) -> DataFrame:
        return self.maps.item_map

    @cached_property
    def inserted_posts(self) -> DataFrame:
        return insert_posts(self.staging.posts, self.maps)

    @cached_property
    def children(self) -> OrderStore:
        return insert_children(self.increment, self.maps)

    @cached_property
    def updated_posts(self) -> DataFrame:
        return update_posts(self.staging, self.dest, self.maps.post_map)

    @cached_property
    def items(self) -> DataFrame:
        return upsert_items(self.staging, self.dest, self.maps)

    @cached_property
    def post_meta(self) -> DataFrame:
        return replacement_meta(self.staging.postmeta, self._owners("posts"), "post_id")

    @cached_property
    def item_meta(self) -> DataFrame:
        return replacement_meta(self.staging.itemmeta, self._owners("items"), "order_item_id")

    def _owners(self, table: str) -> DataFrame:
        if table == "posts":
            return replaced_owners(self.staging.posts.select("ID"), self.maps.post_map, self.scope)
        return replaced_owners(self.staging.items.select("order_item_id"), self.maps.item_map, self.scope)

    @cached_property
    def problems(self) -> DataFrame:
        return collision_check(self.maps, self.dest)

    @cached_property
    def changes(self) -> dict[str, Change]:
        """What the run changes in the four tables and both maps."""
        post_columns, item_columns = ([f.name for f in schema.fields] for schema in (POSTS, ITEMS))

        def meta(table: str, owner: str, new: DataFrame, owners: DataFrame) -> Change:
            return Change(owners.select(F.col("new_id").alias(owner)), self._with_new_meta_ids(new, table, owner))

        def entries(*new: DataFrame) -> Change:
            return Change(new[0].limit(0), new[0].unionByName(new[1]))

        return {
            "posts": Change(self.updated_posts.select("ID"), self.updated_posts.select(*post_columns).unionByName(self.inserted_posts.select(*post_columns))),
            "items": Change(self.items.select("order_item_id"), self.items.select(*item_columns)),
            "postmeta": meta("postmeta", "post_id", self.post_meta, self._owners("posts")),
            "itemmeta": meta("itemmeta", "order_item_id", self.item_meta, self._owners("items")),
            "post_map": entries(self.maps.post_backfill, self.maps.post_new),
            "item_map": entries(self.maps.item_backfill, self.maps.item_new),
        }

    @property
    def store(self) -> OrderStore:
        """The shop's store after the run, as one plan."""
        return changed_store(self.dest, self.changes)

    def _with_new_meta_ids(self, new: DataFrame, table: str, owner: str) -> DataFrame:
        """Fresh IDs after the table's highest, in source order."""
        top = self.highest.get(table)
        if top is None:
            top = getattr(self.dest, table).agg(F.max("meta_id")).first()[0] or 0
        numbered = dense_number(new, ["source_meta_id"], id_bucket("source_meta_id"), "meta_id", top + 1)
        return numbered.select("meta_id", owner, "meta_key", "meta_value")


def skipped_records(staging: OrderStore, maps: Maps) -> DataFrame:
    """Staged orders, refunds and items that a run leaves behind: (store_table,
    record_id, order_id, reason).  Every one is either in its map or here.

    Orders are left because they aren't newer than the shop's latest, and
    refunds because their order isn't; items with their order, or because
    the shop has the order already and they were added to it later."""
    refund = F.col("post_type") == C.REFUND_TYPE
    posts = _order_like(staging.posts).join(maps.post_map.select(F.col("old_id").alias("ID")), "ID", "left_anti").select(
        F.lit("posts").alias("store_table"), F.col("ID").alias("record_id"),
        F.when(refund, F.col("post_parent")).otherwise(F.col("ID")).alias("order_id"),
        F.when(refund, "parent_not_new").otherwise("order_not_new").alias("reason"),
    )
    known = maps.post_map.select(F.col("old_id").alias("order_id"), F.lit(True).alias("known"))
    left = staging.items.join(maps.item_map.select(F.col("old_id").alias("order_item_id")), "order_item_id", "left_anti")
    items = left.join(known, "order_id", "left").select(
        F.lit("items"), "order_item_id", "order_id", F.when(F.col("known"), "known_order").otherwise("order_skipped")
    )
    return posts.union(items)


def lost_results(staging: OrderStore, dest: OrderStore, item_map: DataFrame) -> DataFrame:
    """Results in the shop that a run would erase or change, as it replaces all
    meta of mapped items: (order_id, item_id, result key, stored, staged, effect)."""
    mapped = item_map.join(staging.items.select(F.col("order_item_id").alias("old_id")), "old_id", "left_semi")
    in_shop = mapped.join(dest.items.select(F.col("order_item_id").alias("new_id"), "order_id"), "new_id")
    stored = current_results(dest.itemmeta).filter("result != ''").select(F.col("item_id").alias("new_id"), *RESULT_KEY[1:], F.col("result").alias("stored"))
    staged = current_results(staging.itemmeta).select(F.col("item_id").alias("old_id"), *RESULT_KEY[1:], F.col("result").alias("staged"))
    both = stored.join(in_shop, "new_id").join(staged, ["old_id", *RESULT_KEY[1:]], "left")
    return both.filter(~F.col("stored").eqNullSafe(F.col("staged"))).select(
        "order_id", F.col("new_id").alias("item_id"), *RESULT_KEY[1:], "stored", "staged",
        F.when(F.coalesce("staged", F.lit("")) == "", "erased").otherwise("changed").alias("effect"),
    )


def ensure_safe(result: Migration, sample: int = 20) -> None:
    """Raise before anything is written if the maps collide."""
    found = result.problems.limit(sample).collect()
    if found:
        shown = ", ".join(f"{r.map}:{r.kind}:{r.old_id}->{r.new_id}" for r in found)
        raise MigrationCollision(f"migration stopped before writing: {shown}")
