"""Formatting, mixing, packing, search and audits: round trips, exact sums and
brute force.  All texts, chats and pages are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shedlab.llm import chat, digest, fixity, langid, mixing, packing, topk
from shedlab.session import written_table

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def test_chat_examples_can_be_read_back(spark):
    tricky = r"<|end|> <\|start|> \\ <\\| |> ###"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, None, None), (1, 3, "assistant", ""), (1, 4, "user", "end"), (2, None, "a<|text|>b", "x")]
    examples = chat.training_examples(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    found = examples.withColumn("turns", chat.read_turns(F.col("text"))).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example) for r in found] == [(1, 1), (1, 3), (1, 4), (2, 0)]
    assert [tuple(t) for t in found[2].turns] == [(r[2] or "", r[3] or "") for r in rows[:5]]
    assert [tuple(t) for t in found[3].turns] == [("a<|text|>b", "x")]
    masked = [r.text[r.loss_start : r.loss_start + r.loss_length] for r in found]
    assert masked == [tricky.replace(r"<\\|", r"<\\\|").replace(r"<\|s", r"<\\|s").replace("<|e", r"<\|e"), "", "", ""]


def test_conversation_digests_equal_the_stored_turns(spark):
    rng = random.Random(5)
    texts = [None, "", "a b", r"<|end|>", r"<\|text|> <|", "\n", "é日", "\\"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(texts)) for c in range(40) for t in range(rng.randrange(1, 7))]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.training_examples(turns.repartition(3))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(found) == set(range(40))
    for c, r in found.items():
        said = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        loss = "".join(text for role, text in said if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said), digest("".join(f"{role}\n{text}\n" for role, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
    assert not chat.conversation_digests(chat.training_examples(turns.limit(0))).count()


def test_mix_takes_exactly_the_budgets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", "é", None]), rng.randrange(0, 50)) for i in range(3000)] + [(9000, "tiny", 10), (9001, "empty", 0), (9002, "a", None)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r["size"] for r in found)
    total = sum(r["size"] for r in found)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(total) and targets["tiny"] == 30
    for source, target in targets.items():
        assert sum(r.taken for r in found if r.source == source) == int(target + 1e-9)
    # In code point order the sources are a, b, c, empty, tiny, é and null.
    level = {targets[s] / w for s, w in {"a": 5, "b": 2, "c": 1, "é": 1, None: 5}.items() if targets[s] < 3 * sum(r["size"] for r in found if r.source == s) - 1}
    assert max(level) == pytest.approx(min(level))


def test_taken_documents_hold_the_words_taken(spark):
    docs = spark.createDataFrame([(1, " a b\nc ", "x"), (2, None, "x"), (3, "d", "x")], "doc_id bigint, text string, source string")
    taken = spark.createDataFrame([(1, 3, 5), (2, 0, 0), (3, 1, 0)], "doc_id bigint, size bigint, taken bigint")
    assert sorted(str(r.text) for r in mixing.take(docs, taken).collect()) == [" a b", " a b\nc ", "None"]


def test_rows_without_an_id_of_their_own_keep_the_budgets(spark):
    rows = [(None if i % 3 else i // 60, " ".join([f"t{i}"] * (1 + i % 7)), f"s{i % 3}", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    sizes = docs.withColumn("size", mixing.word_count("text"))
    targets = {r.source: r.target for r in mixing.mix(sizes).collect()}
    for source, target in targets.items():
        assert sum(len(r.text.split()) for r in mixed if r.source == source) == int(target + 1e-9)
    again = corpus_pipeline.mix_sources(spark, docs.repartition(5, "text"), "").collect()
    assert sorted(r.text for r in again) == sorted(r.text for r in mixed)


@needs_vocabulary
def test_packing_is_gapless_and_keeps_every_token(spark):
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    coder = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["don't", "x1", "é", "\n\n", "日本", "the", "<|endoftext|>"]) for _ in range(rng.randrange(0, 60))) for _ in range(120)] + [None, "", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    pieces = written_table(packing.tokenised_pieces(docs, ranks, capacity=64), "pieces")
    rows = packing.pack(pieces, ["doc_id", "piece", "ids"], capacity=64).collect()
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
        assert ids == coder.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 64 for r in mine[1:])
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:]):
        assert o2 == (o + n if s2 == s else 0)
    assert all(o + n <= 64 for _, o, n in places)
    assert len({s for s, *_ in places}) == -(-sum(n for *_, n in places) // 64)


def test_fullest_combination_equals_brute_force():
    rng = random.Random(3)
    for _ in range(50):
        counts = {rng.randrange(1, 20): rng.randrange(1, 4) for _ in range(4)}
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        chosen = packing.fullest(counts, 30)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= 30)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_language_is_learned_from_samples(spark):
    rng = random.Random(4)
    sound = {"aa": ["lumo", "tari", "veno", "sila"], "bb": ["krag", "dorn", "thul", "grok"]}
    text = lambda lang, n: " ".join("".join(rng.choice(sound[lang]) for _ in range(2)) for _ in range(n))
    learn = spark.createDataFrame([(text(lang, 60), lang) for lang in sound for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = langid.fit_dictionaries(learn)
    asked = [("aa", text("aa", 40)), ("bb", text("bb", 40)), ("und", None), ("und", "12 + 3"), ("und", "")]
    found = spark.createDataFrame(asked, "lang string, text string").select("lang", langid.language("text", model).alias("p")).collect()
    assert all(r.lang == r.p.lang for r in found) and [r.p.rejected for r in found] == [False, False, True, True, True]
    assert langid.fit_dictionaries(learn.limit(0)) == {}


def test_text_in_no_learned_language_is_rejected_at_every_length():
    rng = random.Random(7)
    sound = {"aa": ["lumo", "tari", "veno", "sila"], "bb": ["krag", "dorn", "thul", "grok"], "other": ["quix", "zewp", "yjaf", "phib"]}
    text = lambda lang, n: " ".join("".join(rng.choice(sound[lang]) for _ in range(2)) for _ in range(n))
    model = langid.Classifier({lang: langid.normalised(text(lang, 2000)) for lang in ("aa", "bb")})
    for n in (4, 10, 20, 40, 200):
        assert [model.predict(text(lang, n))[2] for lang in sound] == [False, False, True]


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD", 7)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 3)
    monkeypatch.setattr(topk, "FAN_IN", 2)
    # Without this all tiles of so few rows would share a task.
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    rng = random.Random(5)
    rows = [(i, [float(rng.randrange(-3, 4)) / 64 for _ in range(4)]) for i in range(60)]
    odd = [(100, None), (101, [None, 1.0, 1.0, 1.0]), (102, [float("nan")] * 4), (103, [float("inf")] * 4)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, e array<float>").select("vec_id", topk.quantised("e").alias("vector"))
    try:
        found = sorted(tuple(r) for r in topk.top_k(df, F.col("vec_id") % 20 == 0, k=5).collect())
    finally:
        spark.conf.unset(coalesce)
    whole = {i: [int(64 * x) for x in v] for i, v in rows}
    expected = []
    for q in (0, 20, 40):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert found == expected


def test_entropy_of_each_window():
    data = np.frombuffer(b"aaaaaaaaaaaaaaaaaaaabcdefghijklmnopqrstuvwxyz" * 2, np.uint8)
    found = digest.entropy_levels(data)
    for i, level in enumerate(found):
        counts = np.unique(data[i : i + digest.WINDOW], return_counts=True)[1] / digest.WINDOW
        assert abs(level - -(counts * np.log2(counts)).sum() / np.log2(digest.WINDOW) * (digest.LEVELS - 1)) <= 1.5


def test_edited_text_stays_alike(spark):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdefghij klm") for _ in range(n))
    one, other = text(4000), text(4000)
    df = spark.createDataFrame([(one, one[:3000] + other[:1000], other), (None, "", "x"), ("ab", "ab", "cd")], "text string, edited_text string, next_text string")
    ranks = digest.rarity_ranks(digest.entropy_counts(df))
    long_, empty, short = digest.compare_versions(df, ranks).collect()
    assert long_.near_edited > 0.6 and long_.near_next < 0.1
    assert (empty.near_edited, empty.near_next, short.near_edited, short.near_next) == (1, 0, 1, 0)


def test_audit_finds_exactly_the_damaged_records(spark):
    rows = [(i, f"http://a/{i}", "x" * (i % 90)) for i in range(3000)] + [(5, None, None), (5, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = fixity.archive_index(pages, 20)
    other = pages.withColumn("html", F.when(F.col("page_id") == 89 + 90, F.lit("y" * 89)).otherwise(F.col("html"))).filter("page_id != 2999")
    found = {(r.page_id, r.fault) for r in fixity.audit(index, fixity.archive_index(other, 20)).collect() if r.fault != "moved"}
    assert found == {(179, "damaged"), (2999, "missing")}
    assert fixity.audit(index, index).count() == 0
