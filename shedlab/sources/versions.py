"""A store that is changed in place of being copied.

Every table lies in buckets, by the ID of the record that a row belongs to.  A
change writes the buckets that it touches anew, and then one small file that
lists where each bucket of the new version lies.  Readers take the newest
complete list, so they see all tables of a change or none, and a run that
fails is never seen.  Older versions stay readable.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shedlab.schemas import ID_MAP, RESULT_STATE, STORE_SCHEMAS, UPLOAD_STATE
from shedlab.session import written_table
from shedlab.sources.store import OrderStore

#: The column that deals a table's rows to buckets.
DEALT_BY = {"posts": "ID", "postmeta": "post_id", "items": "order_item_id", "itemmeta": "order_item_id", "post_map": "old_id", "item_map": "old_id", "results": "item_id", "uploads": "item_id"}
SCHEMAS = {**STORE_SCHEMAS, "post_map": ID_MAP, "item_map": ID_MAP, "results": RESULT_STATE, "uploads": UPLOAD_STATE}
META = ("postmeta", "itemmeta")
#: Rows that a bucket should hold when a store is begun, and the fewest buckets.
BUCKET_ROWS, LEAST_BUCKETS = 1_000_000, 8


@dataclass(frozen=True)
class Change:
    """Rows to take out of a table, known by the columns given, and then rows to put in.
    Both carry the column that the table is dealt by."""

    removed: DataFrame
    added: DataFrame

    def applied_to(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.removed, self.removed.columns, "left_anti").unionByName(self.added.select(*rows.columns))


@dataclass(frozen=True)
class Version:
    """Where each bucket of each table lies, how many there are, and the highest ID
    that each meta table has had; a stream marks its versions with their batch."""

    number: int
    buckets: int
    places: dict[str, dict[int, str]]
    highest: dict[str, int]
    batch: int | None = None


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.lists = os.path.join(root, "versions")

    def latest(self, batch: int | None = None) -> Version | None:
        """The newest version whose list is complete, or the newest up to a batch; None before the first."""
        for number in sorted((int(n) for n in self._names(self.lists) if n.isdigit()), reverse=True):
            text = "\n".join(r.value for r in self.spark.read.text(os.path.join(self.lists, str(number)), wholetext=True).collect())
            try:
                kept = json.loads(text)
            except ValueError:  # another run is just writing it, or failed to
                continue
            if batch is not None and kept["batch"] is not None and kept["batch"] > batch:
                continue
            places = {table: {int(b): folder for b, folder in found.items()} for table, found in kept["places"].items()}
            return Version(number, kept["buckets"], places, kept["highest"], kept["batch"])
        return None

    def read(self, table: str, version: Version | None = None, buckets: set[int] | None = None) -> DataFrame:
        """A table as of ``version``, the latest if not given, or only some of its buckets."""
        version = version or self.latest()
        places = version.places.get(table, {}) if version else {}
        chosen = sorted(folder for bucket, folder in places.items() if buckets is None or bucket in buckets)
        return self.spark.read.schema(SCHEMAS[table]).parquet(*chosen) if chosen else self.spark.createDataFrame([], SCHEMAS[table])

    def store(self, version: Version | None = None) -> OrderStore:
        version = version or self.latest()
        return OrderStore(*(self.read(table, version) for table in ("posts", "postmeta", "items", "itemmeta")))

    def begin(self, tables: dict[str, DataFrame], buckets: int) -> Version:
        """Writes whole tables as the first version; see :func:`buckets_for`."""
        return self._publish(self._next_number(), None, buckets, {table: (df, None) for table, df in tables.items()})

    def _next_number(self) -> int:
        """After all lists, also those that a failed run left incomplete."""
        return max((int(n) for n in self._names(self.lists) if n.isdigit()), default=0) + 1

    def apply(self, changes: dict[str, Change], batch: int | None = None) -> Version:
        """Publishes the latest version with ``changes``; rewrites only the buckets that they touch.

        Fails if another run has published a version in between."""
        before, number = self.latest(), self._next_number()
        if before is None:
            raise ValueError(f"there is no store in {self.root} yet")
        written = {}
        for table, change in changes.items():
            key = DEALT_BY[table]
            change = Change(written_table(change.removed.distinct(), "removed"), written_table(change.added, "added"))
            keys = change.removed.select(key).union(change.added.select(key))
            touched = {r.bucket for r in keys.select(bucket_of(key, before.buckets).alias("bucket")).distinct().collect()}
            if touched:
                written[table] = change.applied_to(self.read(table, before, touched)), touched
        return self._publish(number, before, before.buckets, written, batch)

    def touched_by(self, table: str, rows: DataFrame) -> DataFrame:
        """The part of a table that holds the records of ``rows``: their buckets."""
        version, key = self.latest(), DEALT_BY[table]
        found = rows.select(bucket_of(key, version.buckets).alias("bucket")).distinct().collect()
        return self.read(table, version, {r.bucket for r in found})

    def _publish(self, number: int, before: Version | None, buckets: int, tables: dict[str, tuple[DataFrame, set[int] | None]],
                 batch: int | None = None) -> Version:
        places = {table: dict(found) for table, found in before.places.items()} if before else {}
        highest = dict(before.highest) if before else {}
        for table, (rows, touched) in tables.items():
            folder = os.path.join(self.root, table, f"{number}-{uuid.uuid4().hex[:8]}")
            dealt = rows.select(*(F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields), bucket_of(DEALT_BY[table], buckets).alias("bucket"))
            dealt.repartition(min(buckets, len(touched or range(buckets))), "bucket").write.partitionBy("bucket").parquet(folder)
            kept = {b: f for b, f in places.get(table, {}).items() if touched is not None and b not in touched}
            new = {int(n.partition("=")[2]): os.path.join(folder, n) for n in self._names(folder) if n.startswith("bucket=")}
            places[table] = kept | new
            if table in META and new:
                top = self.spark.read.schema(SCHEMAS[table]).parquet(*new.values()).agg(F.max("meta_id")).first()[0]
                highest[table] = max(highest.get(table, 0), top or 0)
        version = Version(number, buckets, places, highest, batch)
        self._write_list(version)
        return version

    def _write_list(self, version: Version) -> None:
        path = self._path(os.path.join(self.lists, str(version.number)))
        # Without overwriting, only one of several runs can create the file.
        out = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
        try:
            out.write(bytearray(json.dumps(asdict(version)).encode()))
        finally:
            out.close()

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []


def buckets_for(table: DataFrame) -> int:
    """How many buckets suit a store whose largest table is like this stored one."""
    return max(LEAST_BUCKETS, table.count() // BUCKET_ROWS + 1)


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(buckets)).cast("int")


def changed_store(store: OrderStore, changes: dict[str, Change]) -> OrderStore:
    """All four tables with ``changes``, as one plan: nothing is written."""
    return OrderStore(*(changes[name].applied_to(df) if name in changes else df for name, df in store.tables().items()))
