"""Result sheets imported from files as they arrive."""

import os

import pytest
from shedlab.streaming.uploads import SheetImport
from tests.helpers import store

HEAD = "Unique ID,Result\n"


def results_of(sheets_import):
    return {(r.item_id, r.kind, r.specimen_no, r.slot): (r.result, r.source) for r in sheets_import.results().collect()}


def test_a_batch_that_failed_or_is_repeated_counts_once(spark, tmp_folder, monkeypatch):
    sheet_import = SheetImport(spark, tmp_folder, store(spark).itemmeta)
    assert sheet_import.report().count() == 0
    lines = spark.createDataFrame([("a.csv", 0, HEAD.strip()), ("a.csv", 0, "7-M_1_0,Yes")], "file_name string, part bigint, line string").coalesce(1)
    with monkeypatch.context() as broken:
        broken.setattr(sheet_import.store, "apply", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sheet_import.apply_batch(lines, 0)
    assert sheet_import.report().count() == 0 and results_of(sheet_import) == {}
    for _ in range(2):
        sheet_import.apply_batch(lines, 0)
    assert [tuple(r) for r in sheet_import.report().collect()] == [("a.csv", True, 1, 0, 0, 1)]
    assert sheet_import.store.read("itemmeta").count() == 1
