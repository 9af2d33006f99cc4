"""The edit feed as a stream equals the batch result, across batches and restarts."""

import os

from pyspark.sql import functions as F

from shedlab.operators import results as R
from shedlab.plans.stream_jobs import stream_result_sync
from shedlab.sources.store import read_store, read_table
from shedlab.streaming import edits as S


def split_feed(spark, data_dir, folder, parts=4):
    """Write the edit table as ``parts`` files in arrival (seq) order."""
    edits = read_table(spark, os.path.join(data_dir, "sf0.001"), "result_edits")
    bounds = edits.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    step = (bounds.hi - bounds.lo) // parts + 1
    for i in range(parts):
        lo = bounds.lo + i * step
        part = edits.filter((F.col("seq") >= lo) & (F.col("seq") < lo + step))
        # Send the first part again later to model redelivery.
        if i == parts - 1:
            part = part.unionByName(edits.filter(F.col("seq") < bounds.lo + step))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return edits


def test_sync_equals_batch_across_restarts(spark, data_dir, tmp_folder):
    feed = os.path.join(tmp_folder, "feed")
    edits = split_feed(spark, data_dir, feed)
    stored = R.current_results(read_store(spark, os.path.join(data_dir, "sf0.001")).itemmeta)
    state, ckpt = os.path.join(tmp_folder, "state"), os.path.join(tmp_folder, "ckpt")

    def run(max_files):
        stream = S.edit_stream(spark, os.path.join(feed, "*"), "*.parquet", max_files=max_files)
        S.sync_results(stream, stored, state, ckpt).awaitTermination()

    # Two runs over the same checkpoint: the second picks up where the first stopped.
    stream = spark.readStream.schema(edits.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(feed, "part-000"))
    S.sync_results(stream.select(*S.EDIT_COLUMNS), stored, state, os.path.join(tmp_folder, "ckpt0")).awaitTermination()
    run(1)
    run(1)
    got = sorted(map(tuple, S.synced_results(spark, state, stored).collect()))
    want = sorted(map(tuple, R.apply_result_edits(edits, stored).collect()))
    assert got == want
    outcomes = sorted(map(tuple, S.synced_outcomes(spark, state).collect()))
    assert outcomes == sorted(map(tuple, R.edit_outcomes(edits, stored).select("seq", *R.RESULT_KEY, "outcome").collect()))


def test_a_late_edit_corrects_the_outcomes_after_it(spark, tmp_folder):
    schema = "seq bigint, ts timestamp, editor_id bigint, item_id bigint, kind string, specimen_no int, slot int, result string"
    edit = lambda seq, result, item=1: (seq, None, 5, item, "M", 1, 0, result)
    stored = spark.createDataFrame([(1, "M", 1, 0, "Old")], "item_id bigint, kind string, specimen_no int, slot int, result string")
    batches = [[edit(10, "New"), edit(8, "Old"), edit(11, "", 2)], [edit(9, "New"), edit(7, "X", 2)], [edit(9, "New")]]
    sync = S.ResultSync(spark, tmp_folder, stored)
    for i, rows in enumerate(batches):
        sync.apply_batch(spark.createDataFrame(rows, schema), i)
    outcomes = {r.seq: r.outcome for r in S.synced_outcomes(spark, tmp_folder).collect()}
    assert outcomes == {7: "written", 8: "unchanged", 9: "written", 10: "unchanged", 11: "deleted"}
    assert [(r.item_id, r.result, r.last_seq) for r in S.synced_results(spark, tmp_folder, stored).collect()] == [(1, "New", 9)]


def test_only_late_edits_need_the_log(spark, tmp_folder, monkeypatch):
    stored = spark.createDataFrame([(1, "M", 1, 0, "Old")], "item_id bigint, kind string, specimen_no int, slot int, result string")
    read = []
    logged = S.ResultSync._logged
    monkeypatch.setattr(S.ResultSync, "_logged", lambda self, keys, batch: read.append(batch) or logged(self, keys, batch))
    sync = S.ResultSync(spark, tmp_folder, stored)
    edits = [[(1, "New"), (2, "")], [(3, "Next")], [(5, "Next")], [(4, "Other")]]
    for i, batch in enumerate(edits):
        sync.apply_batch(spark.createDataFrame([(seq, None, 5, 1, "M", 1, 0, r) for seq, r in batch], S.EDIT_SCHEMA), i)
    assert read == [3]
    after = [[(r.result, r.last_seq) for r in sync.current(i).collect()] for i in range(4)]
    assert after == [[], [("Next", 3)], [("Next", 3)], [("Next", 5)]]


def test_debounce_stream_equals_batch(spark, data_dir, tmp_folder):
    base = os.path.join(data_dir, "sf0.001")
    edits = read_table(spark, base, "result_edits")
    sink, ckpt = os.path.join(tmp_folder, "bursts"), os.path.join(tmp_folder, "ckpt")
    stream = S.edit_stream(spark, base, "result_edits.parquet")
    S.debounce_stream(stream, sink, ckpt, lateness="1 day").awaitTermination()
    emitted = spark.read.parquet(sink)
    # A restart on the same checkpoint emits nothing again.
    S.debounce_stream(S.edit_stream(spark, base, "result_edits.parquet"), sink, ckpt, lateness="1 day").awaitTermination()
    assert spark.read.parquet(sink).count() == emitted.count()
    got = sorted(map(tuple, S.close_open_bursts(edits, spark.read.parquet(sink)).collect()))
    want = sorted(map(tuple, R.debounce_edits(edits).select(*R.RESULT_KEY, "seq", "ts", "result", "edits").collect()))
    assert got == want


def test_an_edit_table_may_be_a_file_or_a_folder(spark, data_dir, tmp_folder):
    base = os.path.join(data_dir, "sf0.001")
    read_table(spark, base, "result_edits").repartition(3).write.parquet(os.path.join(tmp_folder, "result_edits.parquet"))
    want = read_table(spark, base, "result_edits").select("seq", "result").collect()
    for number, folder in enumerate((base, tmp_folder)):
        stream = S.edit_stream(spark, folder, "result_edits.parquet").select("seq", "result")
        out = os.path.join(tmp_folder, f"out-{number}")
        writer = stream.writeStream.option("checkpointLocation", os.path.join(tmp_folder, f"ckpt-{number}"))
        writer.trigger(availableNow=True).format("parquet").start(out).awaitTermination()
        assert sorted(spark.read.parquet(out).collect()) == sorted(want)


def test_results_are_synced_from_tables_stored_as_folders(spark, data_dir, tmp_folder):
    base = os.path.join(data_dir, "sf0.001")
    for name in ("posts", "postmeta", "order_items", "order_itemmeta", "result_edits"):
        read_table(spark, base, name).repartition(2).write.parquet(os.path.join(tmp_folder, f"{name}.parquet"))
    want = R.apply_result_edits(read_table(spark, base, "result_edits"), R.current_results(read_store(spark, base).itemmeta))
    assert sorted(stream_result_sync(spark, tmp_folder).collect()) == sorted(want.collect())
