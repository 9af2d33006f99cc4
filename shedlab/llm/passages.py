"""Fuzzy repeated passages by collinear chaining.

Shared runs of words are seeds.  Seeds that lie in the same order in two
documents are chained, with costs for the gaps between them, and each chain is
aligned word by word to find where the passage begins and ends and how much of
it agrees.

A run of words that many documents share is linked to the first document that
has it, not to all others, so the links grow with the text and not with the
square of the copies.  The parts of a passage can stand first in different
documents, so longer runs of seeds are linked too, each to its own first one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shedlab.session import written_table

#: Words of a seed; of so many seeds in a row, the one with the least hash is kept.
SEED_WORDS, SEED_WINDOW = 5, 12
#: Seeds in a row that are linked together, besides single ones; 50 words have some seven.
RUNS = (2, 3, 4, 5, 6, 8)
#: What a seed adds to its chain, and what each word between two seeds costs in either text.
SEED_GAIN, GAP_COST = 40.0, 1.2
#: Equal seeds in a row that make a repetition a passage of its own, of some 50 words.
LONG_REPEAT = 30
#: Characters around a chain that are compared first, and how many times more each time that the texts still agree there.
MARGIN, WIDER = 100, 10
#: Matches that are chained at once, about.
GROUP_ROWS = 50_000
BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A number for each byte, capital and small letters alike.
BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE[ord("A") : ord("Z") + 1] = BYTE[ord("a") : ord("z") + 1]


def text_seeds(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, character and word where it begins) of the seeds of a text.

    A word or phrase said over and over gives equal seeds in a row, which count as one."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    space = np.concatenate([[True], SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < SEED_WORDS:
        return (np.empty(0, np.int64),) * 3
    # Hash of a word: its part of the sum of byte * BASE^place, moved to place 0.
    powers = np.cumprod(np.full(len(data), BASE, np.uint64))
    upto = np.concatenate([[np.uint64(0)], np.cumsum(BYTE[data] * powers)])
    inverse = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64))
    words = (upto[ends] - upto[starts]) * inverse[starts]
    words ^= words >> np.uint64(32)
    count = len(words) - SEED_WORDS + 1
    seeds = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        seeds = (seeds + words[i : i + count]) * np.uint64(0xD6E8FEB86659FD93)
        seeds ^= seeds >> np.uint64(32)
    least = np.lib.stride_tricks.sliding_window_view(seeds, min(SEED_WINDOW, count)).argmin(axis=1)
    chosen = np.unique(least + np.arange(len(least)))
    new = np.flatnonzero(np.concatenate([[True], seeds[chosen[1:]] != seeds[chosen[:-1]]]))
    times = np.diff(np.append(new, len(chosen)))
    # A long repetition is sought among long ones, not where the phrase is first said twice.
    found = np.where(times < LONG_REPEAT, seeds[chosen[new]], ~seeds[chosen[new]])
    characters = np.cumsum((data & 0xC0) != 0x80) - 1
    return found.view(np.int64), characters[starts[chosen[new]]], chosen[new]


def seed_table(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [text_seeds(v.as_py() or "") for v in part.column(1)]
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                columns = [np.concatenate(c) for c in zip(*found)]
                number = np.concatenate([np.arange(len(f[0])) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), part.column(0).take(pa.array(rows)), *(pa.array(c.astype(np.int32)) for c in (*columns[1:], number))], names=["seed", "doc_id", "at", "word", "number"])

    return docs.select("doc_id", "text").mapInArrow(find, f"seed bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, at int, word int, number int")


def split_runs(shared: DataFrame) -> DataFrame:
    """(key, doc_id, at, word) of the RUNS of seeds that don't stand in a row where each seed stands first.

    The others are left out: the document where their seeds stand first is also the first that has the run."""
    in_doc = Window.partitionBy("doc_id").orderBy("number")
    before = lambda c: F.lag(c).over(in_doc)
    follows = (before("source.doc_id") == F.col("source.doc_id")) & (before("source.number") == F.col("source.number") - 1)
    parts = shared.withColumn("follows", follows).withColumn("part", F.count_if(~F.col("follows")).over(in_doc))
    runs = parts.withColumn("next", F.collect_list(F.struct("seed", "number", "part")).over(in_doc.rowsBetween(0, max(RUNS) - 1)))
    last = lambda n: F.get("next", F.lit(n - 1))
    split = lambda n: (last(n)["number"] == F.col("number") + n - 1) & (last(n)["part"] != F.col("part"))
    keys = F.array(*(F.when(split(n), F.xxhash64(F.slice("next.seed", 1, n))) for n in RUNS))
    return runs.select(F.explode(F.array_compact(keys)).alias("key"), "doc_id", "at", "word")


def chains(xs: Sequence[int], ys: Sequence[int], last_xs: Sequence[int] | None = None, last_ys: Sequence[int] | None = None,
           gains: Sequence[float] | None = None) -> list[tuple[int, int]]:
    """Collinear chains of the matches (x, y), in words: the numbers of the first and the last match of each.

    A match continues the best chain that ends before it in both texts, unless
    the gap costs more than the chain is worth.  The gap cost is a sum over both
    texts, so the best chain is a maximum over smaller y, which a Fenwick tree
    keeps while x grows.  A match can be a block of several, which ends at
    ``last_xs`` and ``last_ys`` and is worth its ``gains``.
    """
    last_xs, last_ys = last_xs or xs, last_ys or ys
    gains = gains or [SEED_GAIN] * len(xs)
    # A chain can be continued from the x after the one where it ends.
    order = sorted([(x, 0, i) for i, x in enumerate(xs)] + [(x, 1, i) for i, x in enumerate(last_xs)])
    places = sorted(set(last_ys))
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(places) + 1)
    score, before = [0.0] * len(xs), [-1] * len(xs)
    for _, ended, i in order:
        if not ended:
            at = bisect_left(places, ys[i])
            best = (float("-inf"), -1)
            while at:
                best = max(best, tree[at])
                at &= at - 1
            gained = best[0] - GAP_COST * (xs[i] + ys[i])
            score[i] = gains[i] + max(0.0, gained)
            if gained > 0:
                before[i] = best[1]
            continue
        at = bisect_left(places, last_ys[i]) + 1
        while at < len(tree):
            tree[at] = max(tree[at], (score[i] + GAP_COST * (last_xs[i] + last_ys[i]), i))
            at += at & -at
    used, found = set(), []
    for i in sorted(range(len(xs)), key=score.__getitem__, reverse=True):
        if i in used:
            continue
        first = i
        used.add(i)
        while before[first] >= 0 and before[first] not in used:
            first = before[first]
            used.add(first)
        found.append((first, i))
    return found


def blocks(pair: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first and last match and the worth of each run of matches that follow
    each other at the same distance in both texts, as in an exact copy."""
    step = np.diff(x)
    follows = (pair[1:] == pair[:-1]) & (step == np.diff(y)) & (2 * GAP_COST * step < SEED_GAIN)
    first = np.flatnonzero(np.concatenate([[True], ~follows]))
    last = np.append(first[1:], len(x)) - 1
    return first, last, SEED_GAIN * (last - first + 1) - 2 * GAP_COST * (x[last] - x[first])


def chain_table(matches: DataFrame, groups: int) -> DataFrame:
    """Chains of each document and each earlier one that it shares seeds with.
    The documents are dealt over ``groups``, each of which is worked on at once."""

    def link(part: pa.Table) -> pa.Table:
        # A seed and a run that begins with it can have the same place.
        part = part.drop_columns("group").group_by(places).aggregate([]).sort_by([(c, "ascending") for c in ("doc_id", "source_id", "word", "source_word")])
        doc, source = (part[c].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("doc_id", "source_id"))
        pair = doc * (source.max(initial=0) + 1) + source
        x, y = (part[c].to_numpy().astype(np.int64) for c in ("word", "source_word"))
        first, last, gains = blocks(pair, x, y)
        edges = np.flatnonzero(np.concatenate([[True], np.diff(pair[first]) != 0, [True]]))
        alone = np.diff(edges) == 1
        rows = [np.stack([first, last], axis=1)[edges[:-1][alone]]]
        for a, b in zip(edges[:-1][~alone], edges[1:][~alone]):
            ends = (c[which[a:b]].tolist() for which in (first, last) for c in (x, y))
            rows.append(np.array([(first[a + i], last[a + j]) for i, j in chains(*ends, gains[a:b].tolist())]))
        starts, ends = map(pa.array, np.concatenate(rows).T)
        spans = {name: part[c].take(which) for name, c, which in (("x0", "at", starts), ("y0", "source_at", starts), ("x1", "at", ends), ("y1", "source_at", ends))}
        return pa.table({"doc_id": part["doc_id"].take(starts), "source_id": part["source_id"].take(starts), **spans})

    kind, places = matches.schema["doc_id"].dataType.simpleString(), matches.columns
    dealt = matches.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(link, f"doc_id {kind}, source_id {kind}, x0 int, y0 int, x1 int, y1 int")


def common_words(a: Sequence[str], b: Sequence[str]) -> int:
    """Length of the longest common subsequence; each bit is a word of ``a``."""
    where: dict[str, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for word in b:
        met = row & where.get(word, 0)
        row = (row + met | row - met) & every
    return len(a) - row.bit_count()


def extended(a: Sequence[str], b: Sequence[str], drop: int = 4) -> tuple[int, bool]:
    """How many words two texts go on alike: up to where matches outweigh
    differences most, given up once ``drop`` more differ than agree; and
    whether it was given up before a text ended."""
    score = best = length = 0
    for i, (x, y) in enumerate(zip(a, b), 1):
        score += 1 if x == y else -2
        if score > best:
            best, length = score, i
        elif score < best - 2 * drop:
            return length, True
    return length, False


def align(a: str, b: str, a0: int, b0: int, a1: int, b1: int, cut: Sequence[tuple[bool, bool]] = ((False, False), (False, False)),
          min_words: int = 1) -> tuple[int, int, int, int, int, float] | None:
    """The passage around a chain that leads from characters a0 and b0 to the seeds at a1 and b1.

    Returns its characters (from, to) in ``a`` and in ``b``, its words in ``a``
    and the share of words that agree in order; words and share are 0 if it
    has fewer than ``min_words``.  ``cut`` tells of ``a`` and ``b`` whether
    more text stands before and after.  None means that more of it is needed.
    """
    sides = []
    for text, first, last, (before, after) in ((a, a0, a1, cut[0]), (b, b0, b1, cut[1])):
        head, body, tail = text[:first].split(), text[first:last].split(), text[last:].split()
        # The outermost word may be cut in two.
        head, tail = head[before:], tail[: len(tail) - after]
        sides.append((head, body + tail[:SEED_WORDS], tail[SEED_WORDS:], after and len(tail) < SEED_WORDS))
    (head_a, body_a, tail_a), (head_b, body_b, tail_b) = ([[w.lower() for w in part] for part in side[:3]] for side in sides)
    (left, left_ends), (right, right_ends) = extended(head_a[::-1], head_b[::-1]), extended(tail_a, tail_b)
    more = lambda x, y, end: all(c[end] for part, c in ((x, cut[0]), (y, cut[1])) if len(part) == min(len(x), len(y)))
    if any(side[3] for side in sides) or not left_ends and more(head_a, head_b, 0) or not right_ends and more(tail_a, tail_b, 1):
        return None
    lengths = [left + len(body) + right for body in (body_a, body_b)]
    if lengths[0] < min_words:
        return 0, 0, 0, 0, 0, 0.0
    spans = []
    inside = [h[len(h) - left :] + m + t[:right] for h, m, t in ((head_a, body_a, tail_a), (head_b, body_b, tail_b))]
    for text, (head, *_), size, (before, _) in ((a, sides[0], lengths[0], cut[0]), (b, sides[1], lengths[1], cut[1])):
        places = word_places(text)
        skip = len(head) - left + (before and len(places) > 0)
        spans += [places[skip][0], places[skip + size - 1][1]]
    return *spans, lengths[0], common_words(*inside) / max(lengths)


def word_places(text: str) -> list[tuple[int, int]]:
    places, end = [], 0
    for word in text.split():
        start = text.index(word, end)
        end = start + len(word)
        places.append((start, end))
    return places


def repeated_passages(docs: DataFrame, min_words: int = 50, min_similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages that also stand, as such or with small changes, in an earlier document.

    One row for each: (doc_id, start, length, source_id, source_start,
    source_length, words, similarity), in characters from 0.  Earlier means a
    smaller ``doc_id``.  At least ``min_words`` words are needed, of which
    ``min_similarity`` agree in order.  Letter case and the kind of white space
    don't count.  Rows with a null id or text take no part; rows that share an
    id count as one document, whose text is the one with the least checksum.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter("doc_id IS NOT NULL AND text IS NOT NULL")
    version = F.xxhash64("text")
    several = written_table(docs.groupBy("doc_id").agg(F.min(version).alias("version"), F.max(version).alias("other")).filter("version < other").drop("other"), "versions")
    docs = docs.join(several, "doc_id", "left").filter(F.col("version").isNull() | (F.col("version") == version)).drop("version")
    seeds = written_table(seed_table(docs), "seeds")
    first = lambda rows, key, *place: rows.groupBy(key).agg(F.min(F.struct("doc_id", *place)).alias("source"), F.max("doc_id").alias("last_id")).filter("source.doc_id < last_id").drop("last_id")
    shared = written_table(seeds.join(first(seeds, "seed", "number", "at", "word"), "seed").distinct(), "shared-seeds")
    runs = written_table(split_runs(shared), "runs")
    places = ["doc_id", "at", "word", *(F.col(f"source.{c}").alias(f"source_{n}") for c, n in (("doc_id", "id"), ("at", "at"), ("word", "word")))]
    matches = shared.select(*places).unionByName(runs.join(first(runs, "key", "at", "word"), "key").select(*places)).filter("doc_id != source_id")
    linked = written_table(chain_table(matches, shared.count() // GROUP_ROWS + 1).withColumn("chain", F.monotonically_increasing_id()), "chains")
    margin, found = MARGIN, []
    while True:
        aligned = written_table(aligned_chains(linked, docs, margin, min_words, min_similarity), "aligned")
        found.append(aligned.filter("start IS NOT NULL").drop("chain", "x0", "y0", "x1", "y1"))
        linked = aligned.filter("start IS NULL").select("doc_id", "source_id", "x0", "y0", "x1", "y1", "chain")
        if not linked.head(1):
            break
        margin *= WIDER
    # Two chains of one passage lead to the same rows.
    return reduce(DataFrame.unionByName, found).select("doc_id", "start", "length", "source_id", "source_start", "source_length", "words", "similarity").distinct()


def aligned_chains(linked: DataFrame, docs: DataFrame, margin: int, min_words: int, min_similarity: float) -> DataFrame:
    """The passages of chains, and with a null ``start`` the chains whose
    texts still agree ``margin`` characters away."""

    def side(name: str, of: str, first: str, last: str) -> DataFrame:
        start = F.greatest(F.lit(0), F.col(first) - margin)
        return linked.select("chain", F.lit(name).alias("side"), F.col(of).alias("doc_id"), start.alias("start"), (F.col(last) + margin - start).alias("size"))

    wanted = side("a", "doc_id", "x0", "x1").unionByName(side("b", "source_id", "y0", "y1"))
    part = F.substr("text", F.col("start") + 1, F.col("size"))
    cut = wanted.join(docs, "doc_id").select("chain", "side", part.alias("part"), "start", (F.length("text") > F.col("start") + F.col("size")).alias("after"))
    of = lambda name: F.min(F.when(F.col("side") == name, F.struct("part", "start", "after"))).alias(name)
    pairs = cut.groupBy("chain").agg(of("a"), of("b")).join(linked, "chain")
    kept = ["doc_id", "source_id", "x0", "y0", "x1", "y1", "chain"]
    numbers = ["start", "length", "source_start", "source_length", "words", "similarity"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, r in enumerate(batch.select(["a", "b", "x0", "y0", "x1", "y1"]).to_pylist()):
                (a, a_start, a_after), (b, b_start, b_after) = r["a"].values(), r["b"].values()
                ends = (a_start > 0, a_after), (b_start > 0, b_after)
                passage = align(a, b, r["x0"] - a_start, r["y0"] - b_start, r["x1"] - a_start, r["y1"] - b_start, ends, min_words)
                if passage is None:
                    rows.append((i, *[None] * 6))
                elif passage[4] >= min_words and passage[5] >= min_similarity:
                    a_from, a_to, b_from, b_to, words, alike = passage
                    rows.append((i, a_start + a_from, a_to - a_from, b_start + b_from, b_to - b_from, words, alike))
            which, *values = zip(*rows) if rows else [()] * 7
            known = [batch.column(n).take(pa.array(which, pa.int64())) for n in kept]
            yield pa.RecordBatch.from_arrays([*known, *(pa.array(v, pa.float64() if n == "similarity" else pa.int32()) for n, v in zip(numbers, values))], names=[*kept, *numbers])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, source_id {kind}, x0 int, y0 int, x1 int, y1 int, chain bigint, start int, length int, source_start int, source_length int, words int, similarity double"
    return pairs.mapInArrow(compare, schema)
