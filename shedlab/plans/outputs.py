"""Where jobs write their outputs: fresh folders in the shared checkpoint area."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from shedlab.operators import typed
from shedlab.session import scratch_path
from shedlab.sources.versions import VersionedStore, buckets_for


def write_and_read(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder and return the written
    table, so callers read the stored result instead of recomputing it."""
    path = os.path.join(folder or scratch_path(df.sparkSession, name), f"{name}.parquet")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_item_meta(itemmeta: DataFrame, updates: DataFrame, folder: str) -> VersionedStore:
    """Begin a store in ``folder`` with ``itemmeta`` and ``updates`` set in it.
    Later updates go through ``typed.save_item_meta``, which rewrites only what they touch."""
    store = VersionedStore(itemmeta.sparkSession, folder)
    store.begin({"itemmeta": typed.set_item_meta(itemmeta, updates)}, buckets_for(itemmeta))
    return store


def output_folder(df: DataFrame, name: str) -> str:
    return scratch_path(df.sparkSession, name)
