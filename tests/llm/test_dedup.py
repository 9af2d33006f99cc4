"""Duplicate finding against brute force.  All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shedlab.llm import line_runs, passages, simhash
from shedlab.operators import components

DOCS = "doc_id bigint, text string, extra string"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}
    assert not components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count()


def test_bk_forest_finds_every_near_fingerprint():
    rng = np.random.default_rng(1)
    prints = np.unique(np.concatenate([rng.integers(0, 1 << 63, 50, dtype=np.uint64), np.uint64(5) ^ (np.uint64(1) << np.arange(60, dtype=np.uint64))]))
    tree = np.arange(len(prints)) % 3
    forest = simhash.BKForest(prints, tree)
    found = {(q, n) for a, b in forest.within(prints, tree, 2) for q, n in zip(a.tolist(), b.tolist())}
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert found == {(i, j) for i, j in np.argwhere((apart <= 2) & (tree[:, None] == tree[None, :])).tolist()}


@pytest.mark.parametrize("text", ["", None, " \t", "One", "one two", "A b\x0bC d a b c", "é É\u00a0x y z", "same " * 9])
def test_fingerprints_equal_a_count_of_every_bit(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", words) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text, 3) == expected


def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)  # several trees for one shard
    rng = random.Random(3)
    prints = [rng.getrandbits(63) for _ in range(40)]
    prints += [prints[0] ^ (1 << i) for i in range(40)] + [prints[1]] * 5 + [0, 0]
    docs = spark.createDataFrame([(1000 - i, p) for i, p in enumerate(prints)], "doc_id bigint, fp bigint")
    found = {r.fp: r.component_id for r in simhash.near_duplicates(docs).collect()}
    group = list(range(len(prints)))
    for _ in group:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    for i, p in enumerate(prints):
        assert found[p] == min(1000 - j for j in range(len(prints)) if group[j] == group[i])


def test_one_document_of_each_near_duplicate_group_stays(spark):
    rows = [(3, "a b c d", "x"), (1, "A b c  d", "y"), (1, "A b c  d", "y"), (2, None, "z"), (4, "", "z"), (None, "q r s t", "z"), (None, "u v w x", "z"), (7, "e f g h", None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(str, (r.doc_id for r in kept))) == ["1", "2", "7", "None", "None"]
    assert simhash.drop_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def without_repeats(docs, min_words):
    seen, out = set(), {}
    for doc_id, text in sorted(docs.items()):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.split()]
        gone = set()
        for a in range(len(filled)):
            for b in range(a, len(filled)):
                run = tuple(lines[i] for i in filled[a : b + 1])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in seen:
                        gone.update(range(filled[a], filled[b] + 1))
                    seen.add(run)
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text
    return out


def test_repeated_line_runs_equal_brute_force(spark):
    rng = random.Random(4)
    pool = [" ".join(words(rng, rng.randrange(0, 6))) for _ in range(12)]
    docs = {i: "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 30))) for i in range(40)} | {50: None, 51: "", 52: "\n\n"}
    for min_words in (1, 7, 25):
        found = line_runs.drop_repeated_runs(spark.createDataFrame([(i, t, "removed") for i, t in docs.items()], DOCS), min_words)
        assert {r.doc_id: r.text for r in found.collect()} == without_repeats(docs, min_words)


def test_short_last_line_of_a_copy_goes_too(spark):
    text = " ".join(f"w{i}" for i in range(30)) + "\nThe end."
    rows = [(1, text, ""), (2, text, ""), (3, text + "\nOr not.", ""), (4, text[:-1], "")]
    found = line_runs.drop_repeated_runs(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id: r.text for r in found.collect()} == {1: text, 2: "", 3: "Or not.", 4: "The end"}


def test_equal_rows_are_one_document_for_line_runs(spark):
    rows = [(1, "a b\nc d", "x")] * 2 + [(None, "a b\ne f", "x")]
    found = line_runs.drop_repeated_runs(spark.createDataFrame(rows, DOCS), 2).collect()
    assert sorted(r.text for r in found) == ["a b\ne f", "c d", "c d"] or sorted(r.text for r in found) == ["a b\nc d", "a b\nc d", "e f"]
    assert line_runs.drop_repeated_runs(spark.createDataFrame([], DOCS), 2).count() == 0


def test_repeated_passages_are_found_and_clean_text_is_not(spark):
    rng = random.Random(5)
    shared = words(rng, 60, 10_000)
    edited = [w if i % 15 else "new" for i, w in enumerate(shared)]
    around = lambda middle: " ".join(words(rng, 80, 10_000) + middle + words(rng, 80, 10_000))
    rows = [(1, around(shared), ""), (2, around(shared), ""), (3, around(edited), ""), (4, around([]), ""), (5, None, ""), (6, "short", ""), (None, around(shared), "")]
    rows += [(7, "ha " * 200, ""), (8, "Ha  " * 90, "")]
    found = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert set(found) == {2, 3, 8} and {found[2].source_id, found[3].source_id} == {1}
    texts = {r[0]: r[1] for r in rows}
    exact = found[2]
    assert texts[2][exact.start : exact.start + exact.length] == " ".join(shared) and exact.similarity == 1
    assert texts[1][exact.source_start : exact.source_start + exact.source_length] == " ".join(shared)


def test_passage_whose_parts_stand_first_elsewhere_is_found(spark):
    for seed in range(3):
        rng = random.Random(seed)
        shared, long = words(rng, 60, 10_000), [f"https://a.test/{'x' * 80}/{i}" for i in words(rng, 60, 10_000)]
        around = lambda middle: " ".join(words(rng, 80, 10_000) + middle + words(rng, 80, 10_000))
        rows = [(i, around(part), "") for i, part in enumerate([shared[:30], shared[30:], shared, shared, long, long], 1)]
        found = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
        assert {i: (r.source_id, r.words) for i, r in found.items()} == {4: (3, 60), 6: (5, 60)}
        for r in found.values():
            assert rows[r.doc_id - 1][1][r.start : r.start + r.length] == " ".join(shared if r.doc_id == 4 else long)


def test_common_words_is_the_longest_common_subsequence():
    assert passages.common_words("a b c d e".split(), "x b d c e".split()) == 3
    assert passages.common_words([], ["a"]) == 0
