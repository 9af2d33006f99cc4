"""Result sheets imported as they are uploaded to a folder.

For each result the import keeps the uploaded row that it comes from.  A new
row replaces it only if it comes later by file name and line, so the results
don't depend on the order in which the sheets arrive.  Each batch of files
publishes the changed item meta and these rows as one version, marked with the
batch: a batch that is run again after a failure changes nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shedlab.operators import results as R
from shedlab.operators import typed
from shedlab.schemas import RESULT_KEY, UPLOAD_STATE
from shedlab.session import written_table
from shedlab.sources import files, sheets
from shedlab.sources.versions import Change, VersionedStore, buckets_for

OUTCOMES = ["accepted", "rejected", "ignored"]
SHEET_SCHEMA = "file_name string, header_ok boolean, accepted bigint, rejected bigint, ignored bigint, batch_id bigint"


class SheetImport:
    """What an import keeps under ``root``: ``store`` (item meta, and the row
    that each uploaded result comes from), ``sheets/batch_id=N`` (what was read
    from each sheet) and the stream's ``checkpoint``."""

    def __init__(self, spark: SparkSession, root: str, itemmeta: DataFrame):
        self.spark, self.root, self.itemmeta = spark, root, itemmeta
        self.store = VersionedStore(spark, os.path.join(root, "store"))
        self.sheets = os.path.join(root, "sheets")

    def start(self, folder: str, max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
        """Import the sheets in ``folder`` that weren't imported yet, at most ``max_files`` at once.

        A sheet must appear in the folder complete, and counts once by its
        name.  The default trigger processes what is there and stops."""
        reader = self.spark.readStream
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = files.placed_lines(reader, folder).writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", os.path.join(self.root, "checkpoint"))
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Import whole files, given by ``files.placed_lines``."""
        version = self.store.latest()
        if version is None:
            version = self.store.begin({"itemmeta": self.itemmeta}, buckets_for(self.itemmeta))
        elif version.batch is not None and version.batch >= batch_id:
            return
        lines = files.numbered_lines(batch)
        rows = written_table(R.classify_result_rows(sheets.read_results_csv(lines)), "sheet-rows")
        counts = rows.groupBy("file_name").agg(*(F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES))
        read = sheets.sheet_headers(lines).select("file_name", (~F.col("rejected")).alias("header_ok")).join(counts, "file_name", "left")
        read.fillna(0, OUTCOMES).write.mode("overwrite").parquet(os.path.join(self.sheets, f"batch_id={batch_id}"))

        place = F.struct("file_name", "line_no")
        uploads = rows.filter("storable").groupBy(*RESULT_KEY).agg(F.max_by("result", place).alias("result"), F.max(place).alias("place"))
        uploads = written_table(uploads, "uploads")
        known = self.store.touched_by("uploads", uploads).select(*RESULT_KEY, place.alias("before"))
        later = F.col("before").isNull() | (F.col("place") > F.col("before"))
        uploads = written_table(uploads.join(known, RESULT_KEY, "left").filter(later).select(*RESULT_KEY, "result", "place.*"), "later-uploads")
        updates = R.result_meta_updates(uploads.withColumn("source", F.lit("upload")))
        meta = typed.item_meta_change(self.store.touched_by("itemmeta", updates), updates, version.highest.get("itemmeta", 0))
        self.store.apply({"uploads": Change(uploads.select(*RESULT_KEY), uploads.select(*UPLOAD_STATE.names)), "itemmeta": meta}, batch_id)

    def results(self) -> DataFrame:
        """The stored results with all imported ones, each marked as 'upload' or 'stored'."""
        itemmeta = self.store.read("itemmeta") if self.store.latest() else self.itemmeta
        return R.with_uploads(R.current_results(itemmeta), self.store.read("uploads"))

    def report(self) -> DataFrame:
        """What each sheet brought: whether it has the columns that an import
        needs, its rows by outcome, and how many results are in force that come
        from it.  A file without any line isn't listed."""
        version = self.store.latest()
        if version is None or version.batch is None:
            read = self.spark.createDataFrame([], SHEET_SCHEMA)
        else:
            read = self.spark.read.schema(SHEET_SCHEMA).parquet(self.sheets).filter(F.col("batch_id") <= version.batch)
        in_force = self.store.read("uploads", version).groupBy("file_name").agg(F.count("*").alias("in_force"))
        return read.drop("batch_id").join(in_force, "file_name", "left").fillna(0, ["in_force"])
