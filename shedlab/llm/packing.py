"""Packing tokenised documents into training sequences by minimum bin slack.

What fits together depends on the lengths alone, and there are at most as many
different lengths as a sequence has places.  So the plan is made from a count
of each length: a subset-sum search over bitsets finds the fullest combination
of the lengths left, which is then used as often as the counts allow.  Every
piece then finds its place in the plan by its number among the pieces of its
length.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedlab.operators.ordered import running_sum

#: How the vocabulary's tokeniser splits text before merging bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
END_OF_TEXT = "<|endoftext|>"
#: White space too long for the tokeniser's search.  Its last character belongs to what follows, so a text can be cut before that.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}(?=.)", re.DOTALL)
BUCKET_ROWS = 4096


@lru_cache(maxsize=4)
def tokeniser(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE whose merge ranks are in ``ranks_file``; its next free id is the end-of-text token."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def token_ids(text: str | None, ranks_file: str) -> list[int]:
    """Ids of a text, none for null.  An end-of-text string in the text is that token."""
    if not text:
        return []
    coder = tokeniser(ranks_file)
    cuts = [0, *(m.end() - 1 for m in LONG_SPACE.finditer(text)), len(text)]
    ids: list[int] = []
    for start, end in zip(cuts, cuts[1:]):
        part = text[start:end]
        ids += coder.encode(part, allowed_special="all") if END_OF_TEXT in part else coder.encode_ordinary(part)
    return ids


def tokenised_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, closing_id: int = 0,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each document and ``closing_id``, in pieces of at most ``capacity``.

    Returns (doc_id, piece, start, length, ids); ``ids`` holds little-endian
    32-bit integers.  Only a longer document is cut: its first piece takes what
    is over, all others are full.  A null text is an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, piece, start, length, ids = [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                tokens = np.array([*token_ids(value.as_py(), ranks_file), closing_id], dtype="<u4")
                edges = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                for n, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    piece.append(n)
                    start.append(a)
                    length.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def fullest(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """Copies of each length whose sum comes nearest to ``room`` without passing it.

    Bit s of a bitset is set if the lengths tried so far can add up to s.
    Longer lengths are tried first, which leaves the short ones for later gaps.
    """
    sums, tried = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left > 0:
            copies = min(copies, left)
            tried.append((length, copies, sums))
            sums |= (sums << (length * copies)) & within
            left, copies = left - copies, copies * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, copies, before in reversed(tried):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(times, copies of each length) of the sequences that hold all pieces.

    Each combination has the longest piece left and the fullest filling for
    the rest of its sequence.
    """
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        others = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest(others, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // c for n, c in chosen.items())
        plan.append((times, chosen))
        for n, c in chosen.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
    return plan


def pack(pieces: DataFrame, order: Sequence[str], capacity: int = 2048, length: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the place of each piece in it.

    Sequences are filled from 0 without gaps, none beyond ``capacity``.
    ``pieces`` is read several times, so pass a stored table; ``order`` must
    tell rows apart unless they are equal.  Lengths must be 1 to ``capacity``.
    An empty table stays empty.
    """
    counts = {r[length]: r["count"] for r in pieces.groupBy(length).count().collect()}  # at most `capacity` rows
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"a piece must have 1 to {capacity} tokens")
    keys, places, used, sequences = [], [], dict.fromkeys(counts, 0), 0
    for times, chosen in plan_sequences(counts, capacity):
        offset = 0
        for n in sorted(chosen, reverse=True):
            keys.append(n << 48 | used[n])
            places.append((used[n], chosen[n], sequences, offset))
            used[n] += chosen[n] * times
            offset += n * chosen[n]
        sequences += times
    by_key = np.argsort(np.array(keys, np.int64))
    keys, places = np.array(keys, np.int64)[by_key], np.array(places, np.int64).reshape(-1, 4)[by_key]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, number = size.to_numpy(np.int64), number.to_numpy(np.int64)
        first, copies, sequence, offset = places[np.searchsorted(keys, size << 48 | number, side="right") - 1].T
        turn, slot = np.divmod(number - first, copies)
        return pd.DataFrame({"sequence_id": sequence + turn, "offset": offset + slot * size})

    steps = sum(counts.values()) // BUCKET_ROWS + 1
    bucket = F.pmod(F.xxhash64(*order), F.lit(steps))
    numbered = running_sum(pieces.withColumn("_one", F.lit(1)), [length], list(order), "_one", bucket, "_number")
    placed = numbered.withColumn("_place", place(F.col(length).cast("bigint"), F.col("_number") - 1))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
