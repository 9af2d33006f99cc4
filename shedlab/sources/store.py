"""The order store: four tables as the shop database keeps them."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shedlab.schemas import ITEMMETA, ITEMS, POSTMETA, POSTS

# File names of the store tables inside a store folder.
STORE_FILES = {"posts": "posts", "postmeta": "postmeta", "items": "order_items", "itemmeta": "order_itemmeta"}


@dataclass(frozen=True)
class OrderStore:
    """Posts, post meta, order items and item meta of one store."""

    posts: DataFrame
    postmeta: DataFrame
    items: DataFrame
    itemmeta: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"posts": self.posts, "postmeta": self.postmeta, "items": self.items, "itemmeta": self.itemmeta}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``folder`` (``name.parquet`` file or directory)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_store(spark: SparkSession, folder: str) -> OrderStore:
    """Read the four store tables from ``folder``, selecting the store columns
    so that scans only ever read what a query uses."""
    def load(key, schema):
        return read_table(spark, folder, STORE_FILES[key]).select(*[f.name for f in schema.fields])

    return OrderStore(load("posts", POSTS), load("postmeta", POSTMETA), load("items", ITEMS), load("itemmeta", ITEMMETA))


def write_store(store: OrderStore, folder: str) -> None:
    """Write the four tables under ``folder`` with the same file names the reader uses."""
    for key, df in store.tables().items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, f"{STORE_FILES[key]}.parquet"))
