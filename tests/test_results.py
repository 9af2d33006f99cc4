"""Result sheets, stored results and the edit feed."""

import datetime as dt

from shedlab.operators import results as R
from shedlab.operators import typed
from shedlab.sources.versions import VersionedStore
from tests.helpers import store

LINES = "file_name string, line_no int, line string"
EDITS = "seq bigint, ts timestamp, editor_id bigint, item_id bigint, kind string, specimen_no int, slot int, result string"


def sheet(spark):
    rows = [
        ("a.csv", 1, 'Result, Unique ID ,Test'),
        ("a.csv", 2, 'Negative,77-M_1_0,Albino'),
        ("a.csv", 3, '"Homozygous",77-M_1_0,"Albino, x"'),
        ("a.csv", 4, ',77-S_2_0,Pied'),
        ("a.csv", 4, ',77-S_2_0,Pied'),  # a repeated copy of the line
        ("a.csv", 5, 'Rerun in progress, 77x-S_2_2 ,Clown'),
        ("a.csv", 6, '   '),
        ("a.csv", 7, 'Negative,77-X_1_0,Ghost'),
        ("a.csv", 8, 'Negative,77,Ghost'),
        ("b.csv", 1, 'Unique ID,Test'),
        ("b.csv", 2, '77-M_9_0,Albino'),
    ]
    return spark.createDataFrame(rows, LINES)


def back_df(spark, imported):
    return imported.select("item_id", "kind", "specimen_no", "slot", "result")


def ts(ms):
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)


def test_edit_outcomes_in_seq_order(spark):
    edits = spark.createDataFrame(
        [(1, ts(0), 1, 5, "M", 1, 0, "Negative"), (2, ts(10), 1, 5, "M", 1, 0, "Negative"),
         (3, ts(20), 1, 5, "M", 1, 0, ""), (4, ts(30), 1, 5, "M", 1, 0, ""), (4, ts(30), 1, 5, "M", 1, 0, ""),
         (5, ts(40), 1, 0, "S", 1, 0, ""), (6, ts(50), 1, 0, "S", 1, 1, "Male")],
        EDITS,
    )
    stored = spark.createDataFrame([], "item_id bigint, kind string, specimen_no int, slot int, result string")
    out = {r.seq: r.outcome for r in R.edit_outcomes(edits, stored).collect()}
    assert out == {1: "written", 2: "unchanged", 3: "deleted", 4: "nothing_to_delete", 5: "invalid", 6: "written"}
    final = [(r.item_id, r.slot, r.result, r.last_seq) for r in R.apply_result_edits(edits, stored).collect()]
    assert final == [(0, 1, "Male", 6)]


def test_debounce_keeps_last_of_each_burst(spark):
    edits = spark.createDataFrame(
        [(1, ts(0), 1, 5, "M", 1, 0, "A"), (2, ts(200), 1, 5, "M", 1, 0, "B"), (3, ts(900), 1, 5, "M", 1, 0, "C"),
         (4, ts(1200), 1, 5, "M", 1, 0, "D"), (5, ts(1200), 1, 6, "M", 1, 0, "E")],
        EDITS,
    )
    got = sorted((r.item_id, r.seq, r.result, r.edits) for r in R.debounce_edits(edits).collect())
    # 900 and 1200 are exactly one gap apart, so they share a burst.
    assert got == [(5, 2, "B", 2), (5, 4, "D", 2), (6, 5, "E", 1)]


def replay(edits, stored):
    """Apply the feed one edit at a time.  An empty stored text is no value."""
    state = dict(stored)
    wrote, outcomes = {}, {}
    for e in sorted({e.seq: e for e in edits}.values(), key=lambda e: e.seq):
        k = (e.item_id, e.kind, e.specimen_no, e.slot)
        cur = state.get(k)
        if e.result != "":
            if cur == e.result:
                outcomes[e.seq] = "unchanged"
            else:
                outcomes[e.seq] = "written"
                state[k] = e.result
                wrote[k] = e.seq
        elif e.item_id <= 0:
            outcomes[e.seq] = "invalid"
        elif cur not in (None, ""):
            outcomes[e.seq] = "deleted"
            del state[k]
            wrote.pop(k, None)
        else:
            outcomes[e.seq] = "nothing_to_delete"
    return outcomes, {k: (v, wrote.get(k)) for k, v in state.items() if v != ""}


def test_edit_feed_matches_replay_on_tables(spark, data_dir):
    import os

    from shedlab.sources.store import read_store, read_table

    base = os.path.join(data_dir, "sf0.001")
    stored = R.current_results(read_store(spark, base).itemmeta)
    edits = read_table(spark, base, "result_edits")
    start = {(r.item_id, r.kind, r.specimen_no, r.slot): r.result for r in stored.collect()}
    outcomes, final = replay(edits.collect(), start)
    assert {r.seq: r.outcome for r in R.edit_outcomes(edits, stored).collect()} == outcomes
    got = {(r.item_id, r.kind, r.specimen_no, r.slot): (r.result, r.last_seq) for r in R.apply_result_edits(edits, stored).collect()}
    assert got == final


def test_import_of_one_item_rewrites_one_bucket(spark, tmp_folder):
    rows = [(10 * i + k, i, key, "Negative") for i in range(1, 61) for k, key in enumerate(["_sub_test_result_1_0", "_qty"])]
    published = VersionedStore(spark, tmp_folder)
    before = published.begin({"itemmeta": store(spark, itemmeta=rows).itemmeta}, buckets=16)
    new = spark.createDataFrame([(5, "S", 1, 0, "Homozygous", "upload"), (5, "S", 1, 1, "Negative", "upload"), (6, "S", 1, 0, "Negative", "stored")],
                                "item_id bigint, kind string, specimen_no int, slot int, result string, source string")
    after = typed.save_item_meta(published, R.result_meta_updates(new))
    assert len(set(after.places["itemmeta"].values()) - set(before.places["itemmeta"].values())) == 1
    found = {(r.meta_id, r.order_item_id, r.meta_key, r.meta_value) for r in published.read("itemmeta").collect()}
    assert found == (set(rows) - {(50, 5, "_sub_test_result_1_0", "Negative")}) | {(50, 5, "_sub_test_result_1_0", "Homozygous"), (602, 5, "_sub_test_result_1_1", "Negative")}
