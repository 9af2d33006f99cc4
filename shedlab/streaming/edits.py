"""Result edits as a stream.

``sync_results`` keeps the results table current.  The state of each result is
its value and the last edit applied to it, so most batches only look at the
state of the keys they touch.  Edits are logged as well: only if one arrives
after a later-numbered one of its key is that key's history read again.  Each
batch publishes a version of the results, of which it rewrites only the buckets
it touches, and the outcomes of its edits.  The stream checkpoint makes a
restart resume after the last committed batch, and a batch that was published
before isn't applied again.

``debounce_stream`` emits each burst of edits to one key once the watermark
passes the burst's end; ``close_open_bursts`` closes the bursts still open
when a bounded feed has been consumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shedlab.operators import results as R
from shedlab.schemas import RESULT_KEY, RESULT_STATE
from shedlab.session import written_table
from shedlab.sources.versions import Change, VersionedStore

EDIT_COLUMNS = ["seq", "ts", "editor_id", "item_id", "kind", "specimen_no", "slot", "result"]
EDIT_SCHEMA = "seq bigint, ts timestamp, editor_id bigint, item_id bigint, kind string, specimen_no int, slot int, result string"
RESULT_COLUMNS = [*RESULT_KEY, "result", "last_seq"]
LOG_BUCKETS = 64


def key_bucket():
    """Hash bucket of a result key, the partition column of the edit log."""
    return F.pmod(F.xxhash64(*RESULT_KEY), F.lit(LOG_BUCKETS)).cast("int")


def edit_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Edits arriving as Parquet in ``folder``: what ``file_glob`` names there may be files or, like a stored table, folders of files."""
    # In braces even a plain name is a pattern; a stream takes a path without one for a folder.
    found = os.path.join(folder, f"{{{file_glob}}}")
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.schema(spark.read.parquet(found).schema).parquet(found).select(*EDIT_COLUMNS)


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch IDs of the ``batch_id=N`` folders under ``path`` on any file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


class ResultSync:
    """What a results sync keeps under ``root``: ``results`` (a versioned store,
    see :class:`~shedlab.sources.versions.VersionedStore`), ``edit_log`` (edits
    by batch and key bucket) and ``outcomes/batch_id=N`` (outcome of each new
    edit and of those that it changed)."""

    def __init__(self, spark: SparkSession, root: str, stored: DataFrame):
        self.spark = spark
        self.stored = stored.select(*RESULT_KEY, "result")
        self.results = VersionedStore(spark, os.path.join(root, "results"))
        self.log = os.path.join(root, "edit_log")
        self.outcomes = os.path.join(root, "outcomes")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = self.results.latest()
        if version is None:
            nothing = F.lit(None).cast("bigint")
            self.results.begin({"results": self.stored.withColumns({"last_seq": nothing, "applied_seq": nothing})}, LOG_BUCKETS)
        elif version.batch is not None and version.batch >= batch_id:
            return
        new = written_table(R.distinct_edits(batch.select(*EDIT_COLUMNS)), "edits")
        state = self.results.touched_by("results", new).join(new.select(*RESULT_KEY).distinct(), RESULT_KEY, "left_semi")
        late = new.join(state.select(*RESULT_KEY, "applied_seq"), RESULT_KEY).filter("seq <= applied_seq").select(*RESULT_KEY).distinct()
        history, base = new, state
        if late.head(1):
            # Either delivered again, or late: only the log tells.
            known = self._logged(late, batch_id)
            new = written_table(new.join(known.select("seq"), "seq", "left_anti"), "edits")
            late = written_table(new.join(state.select(*RESULT_KEY, "applied_seq"), RESULT_KEY).filter("seq < applied_seq").select(*RESULT_KEY).distinct(), "late-keys")
            history = new.unionByName(known.join(late, RESULT_KEY, "left_semi"))
            first = self.stored.join(late, RESULT_KEY, "left_semi").withColumns({c: F.lit(None).cast("bigint") for c in ("last_seq", "applied_seq")})
            base = state.join(late, RESULT_KEY, "left_anti").unionByName(first)
        new.withColumn("key_bucket", key_bucket()).write.mode("overwrite").partitionBy("key_bucket").parquet(os.path.join(self.log, f"batch_id={batch_id}"))
        # A late edit can change what became of those numbered after it.
        since = new.groupBy(*RESULT_KEY).agg(F.min("seq").alias("_from"))
        applied = written_table(R.edit_outcomes(history, base).join(since, RESULT_KEY), "outcomes")
        applied.filter("seq >= _from").select("seq", *RESULT_KEY, "outcome").write.mode("overwrite").parquet(os.path.join(self.outcomes, f"batch_id={batch_id}"))
        now = applied.groupBy(*RESULT_KEY).agg(
            F.max_by("after", "seq").alias("result"), F.max(F.when(F.col("outcome") == "written", F.col("seq"))).alias("written"), F.max("seq").alias("applied_seq")
        )
        before = base.select(*RESULT_KEY, "last_seq")
        changed = now.join(before, RESULT_KEY, "left").withColumn("last_seq", F.coalesce("written", "last_seq"))
        self.results.apply({"results": Change(now.select(*RESULT_KEY), changed.select(*RESULT_STATE.names))}, batch_id)

    def _logged(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """The edits of earlier batches to some keys; reads only the log's buckets of these."""
        earlier = [os.path.join(self.log, f"batch_id={i}") for i in batch_ids(self.spark, self.log) if i < batch_id]
        buckets = [r.b for r in keys.select(key_bucket().alias("b")).distinct().collect()]
        schema = f"{EDIT_SCHEMA}, key_bucket int"
        log = self.spark.read.schema(schema).option("basePath", self.log).parquet(*earlier) if earlier else self.spark.createDataFrame([], schema)
        return log.filter(F.col("key_bucket").isin(buckets)).select(*EDIT_COLUMNS).join(keys, RESULT_KEY, "left_semi")

    def current(self, batch_id: int | None = None) -> DataFrame:
        """The results after the newest batch, or after the one given."""
        version = self.results.latest(batch_id)
        rows = self.results.read("results", version) if version else self.stored.withColumn("last_seq", F.lit(None).cast("bigint"))
        return rows.filter("result != ''").select(*RESULT_COLUMNS)


def sync_results(edits: DataFrame, stored: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the results under ``root`` current from the ``edits`` stream.

    ``stored`` holds one row per key (``results.current_results``).  The
    default trigger processes what is available and stops."""
    sync = ResultSync(edits.sparkSession, root, stored)
    writer = edits.writeStream.foreachBatch(sync.apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def synced_results(spark: SparkSession, root: str, stored: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The results of a sync after its newest batch, or after the one given (the stored results if no batch ran)."""
    return ResultSync(spark, root, stored).current(batch_id)


def synced_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of each edit so far: of its outcomes, the newest batch's."""
    written = spark.read.parquet(os.path.join(root, "outcomes"))
    newest = written.groupBy("seq").agg(F.max_by(F.struct(*RESULT_KEY, "outcome"), "batch_id").alias("r"))
    return newest.select("seq", "r.*")


# ---------------------------------------------------------------- debouncing

def debounce_stream(edits: DataFrame, sink: str, checkpoint: str, gap: str = "300 milliseconds",
                    lateness: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Emit each burst (per key, edits at most ``gap`` apart) once the
    watermark passes its end.  Redelivered edits count once.  The Parquet
    sink and the checkpoint make a restart emit no burst twice.  Each row
    also lists the seqs of its burst."""
    bursts = (
        edits.withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
        .groupBy(*RESULT_KEY, F.session_window("ts", gap).alias("burst"))
        .agg(
            F.max_by(F.struct("seq", "ts", "result"), F.struct("ts", "seq")).alias("last"),
            F.count(F.lit(1)).alias("edits"),
            F.collect_list("seq").alias("members"),
        )
        .select(*RESULT_KEY, "last.seq", "last.ts", "last.result", "edits", "members")
    )
    writer = bursts.writeStream.outputMode("append").format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def close_open_bursts(all_edits: DataFrame, emitted: DataFrame, gap_ms: int = 300) -> DataFrame:
    """When a bounded feed has been consumed, every burst still open is
    closed: the edits not yet part of an emitted burst are debounced in
    batch and added to the emitted bursts."""
    covered = emitted.select(F.explode("members").alias("seq"))
    rest = R.distinct_edits(all_edits).join(covered, "seq", "left_anti")
    cols = [*RESULT_KEY, "seq", "ts", "result", "edits"]
    return emitted.select(*cols).unionByName(R.debounce_edits(rest, gap_ms).select(*cols))
