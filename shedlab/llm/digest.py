"""Fingerprints of improbable features, for likeness of whole documents.

Each window of bytes has an entropy, and entropies that are rare in the corpus
mark windows that tell a document apart.  The rarest window of its
neighbourhood is a feature.  Features go into a chain of Bloom filters, and two
documents are alike as far as the bits of their filters overlap (after
Roussev, "Data Fingerprinting with Similarity Digests", 2010).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WINDOW = 16
#: A feature is the rarest of this many windows before and after it.
REACH = 8
#: Texts under SHORT bytes have few such windows, so each run of GRAM bytes is a feature too; the smallest have these only.
SMALLEST, SHORT, GRAM = 32, 128, 4
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 128, 5
LEVELS = 1000
#: Rows compared before their results are passed on.
SLICE_ROWS = 256
#: n * log2(n) as integers, whose sums don't depend on their order.
WEIGHT = np.array([0, *(round(n * np.log2(n) * 65536) for n in range(1, WINDOW + 1))], dtype=np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of each window of ``data``, from 0 (one byte value) to LEVELS - 1.

    The count of a byte value in its window follows from comparing the data
    with itself at each distance, and moving a window by one byte changes two counts.
    """
    if len(data) < WINDOW:
        return np.empty(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = data[d:] == data[:-d]
        before[d:] += same
        after[:-d] += same
    leaves, enters = after[: len(data) - WINDOW], before[WINDOW:]
    steps = (WEIGHT[:-1] - WEIGHT[1:])[leaves] + (WEIGHT[1:] - WEIGHT[:-1])[enters]
    total = np.cumsum(np.concatenate([[WEIGHT[np.bincount(data[:WINDOW])].sum()], steps]))
    return (WEIGHT[-1] - total) * (LEVELS - 1) // WEIGHT[-1]


def entropy_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many windows of all texts have each entropy level."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                data = np.frombuffer((value.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
                seen += np.bincount(entropy_levels(data), minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], names=["level", "n"])

    found = texts.select(text).mapInArrow(count, "level bigint, n bigint").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS, np.int64)
    for row in found:  # at most LEVELS rows
        counts[row["level"]] = row["n"]
    return counts


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each entropy level, the rarest first; windows of one byte value tell nothing and come last."""
    ranks = np.empty(LEVELS, np.int16)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    ranks[0] = LEVELS
    return ranks


def _least_ahead(values: np.ndarray) -> np.ndarray:
    """The least of the REACH values after each one."""
    least = np.concatenate([values[1:], np.full(REACH, LEVELS + 1, values.dtype)])
    step = 1
    while step < REACH:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return least[: len(values)]


def _hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each row of integers."""
    mixed = np.zeros(len(words), np.uint64)
    for column in words.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def features(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows, each once, in their order."""
    if not len(data):
        return np.empty(0, np.uint64)
    found = []
    if len(data) >= SMALLEST:
        rank = ranks[entropy_levels(data)]
        chosen = np.flatnonzero((rank <= _least_ahead(rank)) & (rank < _least_ahead(rank[::-1])[::-1]))
        found.append(_hashes(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].view("<u8")))
    if len(data) < SHORT:
        data = np.pad(data, (0, max(0, GRAM - len(data))))
        found.append(_hashes(np.lib.stride_tricks.sliding_window_view(data, GRAM).copy().view("<u4").astype(np.uint64)))
    mixed = np.concatenate(found)
    first = np.unique(mixed, return_index=True)[1]
    return mixed[np.sort(first)]


def filters(found: np.ndarray) -> bytes:
    """The chain of Bloom filters, each with up to FILTER_FEATURES features."""
    chain = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    for i in range(BITS_PER_FEATURE):
        chain[np.arange(len(found)) // FILTER_FEATURES, (found >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = 1
    return np.packbits(chain, axis=1).tobytes()


def fingerprint(text: str, ranks: np.ndarray) -> str:
    """The filters of a text in base64; empty for an empty text."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return base64.b64encode(filters(features(data, ranks))).decode()


def overlap(a: str, b: str) -> float:
    """Likeness of two fingerprints, 0 to 1.

    Each filter of the shorter chain is compared with the one of the other
    that it overlaps most.  Bits that any two filters share by chance don't
    count, and filters weigh by their bits.
    """
    if a == b:
        return 1.0
    one, two = sorted((np.frombuffer(base64.b64decode(x), "<u8").reshape(-1, FILTER_BITS // 64) for x in (a, b)), key=lambda f: (len(f), np.bitwise_count(f).sum()))
    if not len(one):
        return 0.0
    size_one, size_two = (np.bitwise_count(f).sum(axis=1, dtype=np.int64) for f in (one, two))
    best = np.zeros(len(one))
    for i, bits in enumerate(one):
        common = np.bitwise_count(two & bits).sum(axis=1, dtype=np.int64)
        chance = size_one[i] * size_two / FILTER_BITS
        best[i] = np.max((common - chance) / np.maximum(np.minimum(size_one[i], size_two) - chance, 1e-9))
    return float(np.clip((best.clip(0) * size_one).sum() / size_one.sum(), 0, 1))


def compare_versions(texts: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Replaces the columns ``text``, ``edited_text`` and ``next_text`` by the
    fingerprints of the first two and their likeness to the first:
    ``near_edited`` and ``near_next``.  A null text is an empty one.

    Where a row's next text is the text of the row after it, as in sorted
    tables, it is read once.
    """
    kept = [c for c in texts.columns if c not in ("text", "edited_text", "next_text")]
    schema = StructType([texts.schema[c] for c in kept]).add("fingerprint", "string").add("edited_fingerprint", "string").add("near_edited", "double").add("near_next", "double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ("", "")
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part, rows = batch.slice(start, SLICE_ROWS), []
                for values in zip(*(part.column(c) for c in ("text", "edited_text", "next_text"))):
                    text, edited, following = (v.as_py() or "" for v in values)
                    own = known[1] if text == known[0] else fingerprint(text, ranks)
                    changed = own if edited == text else fingerprint(edited, ranks)
                    known = (following, own if following == text else fingerprint(following, ranks))
                    rows.append((own, changed, overlap(own, changed), overlap(own, known[1])))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *map(pa.array, zip(*rows))], names=schema.names)

    return texts.select(*kept, "text", "edited_text", "next_text").mapInArrow(compare, schema)
