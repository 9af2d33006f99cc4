"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked where
few bits differ.

The search runs in shards of fingerprints that agree on one block of bits.
Fingerprints that differ in at most r bits agree on at least one of r + 1
blocks, so every link lies in some shard.  Each shard is indexed as a BK-tree,
whose children are keyed by their Hamming distance to the parent: a query at
distance d from a node follows only the edges d - r to d + r.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shedlab.operators.components import connected_components
from shedlab.session import written_table

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
BITS = 64
#: Fingerprints of a tree, and of the queries sent to it at once.
TREE_SIZE = 4096
#: Fingerprint copies that one task searches.
TASK_ROWS = 50_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint as an unsigned integer: a bit is 1 if it is set in over
    half of the shingles' XXH64 hashes.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle;
    a null text or one without words has fingerprint 0.
    """
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in spans), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """:func:`text_fingerprint` of a text column, as a bigint of the same bits."""

    @F.pandas_udf("bigint")
    def of_batch(texts: pd.Series) -> pd.Series:
        made = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(made.view(np.int64))

    return of_batch(text)


def hex_fingerprint(value: str | Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


class BKForest:
    """BK-trees over arrays of distinct fingerprints, one for each value of
    ``tree``, built and searched level by level for all trees together."""

    def __init__(self, prints: np.ndarray, tree: np.ndarray):
        self.prints = prints
        self.names, roots = np.unique(tree, return_index=True)
        self.roots = roots
        parent = roots[np.searchsorted(self.names, tree)]
        left = np.flatnonzero(parent != np.arange(len(prints)))
        parent = parent[left]
        keys, nodes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(left):
            edge = parent * (BITS + 1) + np.bitwise_count(prints[left] ^ prints[parent])
            new, first, where = np.unique(edge, return_index=True, return_inverse=True)
            keys.append(new)
            nodes.append(left[first])
            parent = left[first][where]
            rest = parent != left
            left, parent = left[rest], parent[rest]
        keys, nodes = np.concatenate(keys), np.concatenate(nodes)
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], nodes[order]

    def within(self, prints: np.ndarray, tree: np.ndarray, radius: int, at_once: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (index of the query, index of the tree's fingerprint) at most
        ``radius`` bits apart; a query of an unknown tree finds nothing."""
        at = np.minimum(np.searchsorted(self.names, tree), len(self.names) - 1)
        known = np.flatnonzero(self.names[at] == tree)
        for start in range(0, len(known), at_once):
            query = known[start : start + at_once]
            node = self.roots[at[query]]
            while len(query):
                apart = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
                hit = apart <= radius
                yield query[hit], node[hit]
                steps = np.arange(-radius, radius + 1)
                edge = node[:, None] * (BITS + 1) + np.clip(apart[:, None] + steps, 0, BITS)
                edge[(apart[:, None] + steps < 0) | (apart[:, None] + steps > BITS)] = -1
                found = np.searchsorted(self.keys, edge)
                there = (found < len(self.keys)) & (self.keys[np.minimum(found, len(self.keys) - 1)] == edge) if len(self.keys) else np.zeros(edge.shape, bool)
                query, node = np.repeat(query, there.sum(axis=1)), self.nodes[found[there]]


def spanning_links(prints: np.ndarray, tree: np.ndarray, in_tree: np.ndarray, asks: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the index of the first one that it reaches over
    links of its own tree: as many links as fingerprints, however many pairs
    are close."""
    members, queries = np.flatnonzero(in_tree), np.flatnonzero(asks)
    label = np.arange(len(prints))
    if not len(members):
        return label
    for query, node in BKForest(prints[members], tree[members]).within(prints[queries], tree[queries], radius):
        a, b = queries[query], members[node]
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (further := label[label] != label).any():
                label[further] = label[label[further]]
    return label


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of column ``fp`` whose
    components are those of all pairs at most ``radius`` bits apart.

    A shard with more than TREE_SIZE fingerprints is cut into several trees,
    and the queries of each are dealt over as many tasks.
    """
    cuts = [BITS * i // (radius + 1) for i in range(radius + 2)]
    block = lambda lo, hi: F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) if hi - lo < BITS else F.col("fp")
    shards = prints.select(
        "fp",
        F.explode(F.array(*(F.struct(F.lit(i).alias("block"), block(lo, hi).alias("value")) for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]))))).alias("shard"),
    ).select("fp", "shard.*")
    sizes = shards.groupBy("block", "value").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    mine = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    tiles = (
        shards.join(sizes, ["block", "value"])
        .withColumn("parts", parts)
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("fp", F.xxhash64("block", "value", F.least("mine", "other"), F.greatest("mine", "other")).alias("tile"),
                (F.col("mine") <= F.col("other")).alias("in_tree"), (F.col("mine") >= F.col("other")).alias("asks"))
    )
    tiles = written_table(tiles, "fingerprint-tiles")
    tasks = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), tiles.count() // TASK_ROWS + 1)

    def search(batch: pa.Table) -> pa.Table:
        fp, tile, in_tree, asks = (batch[c].to_numpy() for c in ("fp", "tile", "in_tree", "asks"))
        label = spanning_links(fp.view(np.uint64), tile, in_tree, asks, radius)
        linked = label != np.arange(len(label))
        return pa.table({"a": fp[linked], "b": fp[label[linked]]})

    return tiles.groupBy(F.pmod("tile", F.lit(tasks)).alias("task")).applyInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, radius: int = 2, doc_id: str = "doc_id") -> DataFrame:
    """Groups of near-duplicate rows of ``docs``, by its fingerprint column ``fp``.

    Returns (fp, n, component_id, first_id) for each distinct fingerprint: its
    number of rows, the smallest ``doc_id`` that it reaches over links of at
    most ``radius`` differing bits, and the smallest of its own rows.  Equal
    fingerprints always belong together.  Null ids are passed over; a group
    with null ids only has a null ``component_id``.
    """
    prints = written_table(docs.groupBy("fp").agg(F.min(doc_id).alias("first_id"), F.count("*").alias("n")), "fingerprints")
    roots = connected_components(fingerprint_links(prints, radius))
    rooted = prints.join(roots, prints.fp == roots.node, "left").select("fp", "first_id", "n", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(least, "root").select("fp", "n", "first_id", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id.

    Of repeated rows one stays.  A row without an id goes if its group has a
    row with one, and stays otherwise.  Further columns can have any name.
    """
    row = F.struct(*docs.columns).alias("doc")
    marked = written_table(docs.select(row, F.col(doc_id).alias("id"), fingerprint(text, shingle_words).alias("fp")), "fingerprinted")
    groups = near_duplicates(marked, radius, "id").filter("n > 1 OR NOT (component_id <=> first_id)")
    grouped = written_table(groups.select("fp", "component_id"), "duplicate-groups")
    alone = marked.join(grouped, "fp", "left_anti")
    kept = marked.join(grouped, "fp").filter(F.col("id").eqNullSafe(F.col("component_id")))
    # Repeated rows share id and fingerprint; rows without an id are told apart by their text.
    once = kept.withColumn("version", F.xxhash64(F.when(F.col("id").isNull(), F.col("doc")[text]))).dropDuplicates(["id", "version"])
    return alone.select("doc.*").unionByName(once.select("doc.*"))
