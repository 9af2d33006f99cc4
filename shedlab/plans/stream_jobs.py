"""Streaming jobs run over the stored edit table as a bounded stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shedlab.operators import results as R
from shedlab.session import scratch_path
from shedlab.sources.store import read_store, read_table
from shedlab.streaming import edits as S
from shedlab.streaming.uploads import SheetImport

EDITS_FILE = "result_edits.parquet"


def stream_result_sync(spark: SparkSession, base: str) -> DataFrame:
    """Consume the edit table as a stream, keeping the results current; return
    the results once the whole table has been consumed."""
    stored = R.current_results(read_store(spark, base).itemmeta)
    root = scratch_path(spark, "result-sync")
    query = S.sync_results(S.edit_stream(spark, base, EDITS_FILE), stored, os.path.join(root, "state"),
                           os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return S.synced_results(spark, os.path.join(root, "state"), stored)


def import_sheet_folder(spark: SparkSession, base: str, uploaded: str) -> DataFrame:
    """Import all result sheets in the folder ``uploaded`` into the stored
    results, and return what each sheet brought."""
    sheets = SheetImport(spark, scratch_path(spark, "sheet-import"), read_store(spark, base).itemmeta)
    sheets.start(uploaded).awaitTermination()
    return sheets.report()


def stream_debounced_edits(spark: SparkSession, base: str, lateness: str = "6 hours") -> DataFrame:
    """Debounce the edit table consumed as a stream; bursts still open when
    the table has been consumed are closed at the end."""
    root = scratch_path(spark, "debounce")
    sink = os.path.join(root, "bursts")
    query = S.debounce_stream(S.edit_stream(spark, base, EDITS_FILE), sink, os.path.join(root, "checkpoint"),
                              lateness=lateness)
    query.awaitTermination()
    emitted = spark.read.schema(
        "item_id bigint, kind string, specimen_no int, slot int, seq bigint, ts timestamp, result string, "
        "edits bigint, members array<bigint>"
    ).parquet(sink)
    return S.close_open_bursts(read_table(spark, base, "result_edits"), emitted)
