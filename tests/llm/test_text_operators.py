"""Toxic passages, fill-in-the-middle and conversation repair: brute force,
round trips and held-out accuracy.  All texts and chats are made up for the tests."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shedlab.llm import digest, infill, langid, packing, repair, toxicity

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def test_infill_cuts_at_lines_and_can_be_undone(spark):
    texts = ["a\nb\nc", "", None, "\n", "\n\n\n", "no break", "é\n日本\n" * 5, "has <M> in it", "a\r\nb<\n<P\n>"] * 8
    rows = [(n, t) for n, t in enumerate(texts)] + [(None, "x\ny")]
    df = spark.createDataFrame(rows, "output bigint, text string")
    found = df.select("text", infill.fill_in_middle("text", "output").alias("cut")).select("text", "cut.*")
    found = found.withColumn("restored", infill.restored("output", "form")).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = r.text or ""
        assert (r.restored, r.units) == (text, len(LINE.findall(text)))
        assert (r.form == "plain") == (not text or "<M>" in text)
        if r.form == "plain":
            assert (r.output, r.prefix_chars, r.middle_chars) == (text, None, None)
            continue
        ends = {0, *itertools.accumulate(map(len, LINE.findall(text)))}
        cuts = r.prefix_chars, r.prefix_chars + r.middle_chars
        assert set(cuts) <= ends
        prefix, middle, suffix = text[: cuts[0]], text[cuts[0] : cuts[1]], text[cuts[1] :]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")


def test_only_the_wanted_share_of_texts_is_cut(spark):
    df = spark.range(2000).select("id", F.lit("a\nb\nc").alias("text"))
    form = lambda **kw: {r["form"]: r["count"] for r in df.select(infill.fill_in_middle("text", "id", **kw)["form"].alias("form")).groupBy("form").count().collect()}
    found = form(percent=30, suffix_first_percent=0)
    assert set(found) == {"plain", "psm"} and 500 < found["psm"] < 700
    assert form(percent=0) == {"plain": 2000}
    assert df.limit(0).select(infill.fill_in_middle("text", "id")).count() == 0


def every_repair(codes):
    """(cost, letters) of all ways to edit the turns, with at most two inserts in a row."""
    def after(i, roles, cost, letters, inserts):
        if i == len(codes):
            yield cost, letters, roles
        else:
            truncated = 3 * codes[i].isupper()
            yield from after(i + 1, roles, cost + 4, letters + "D", 0)
            if codes[i] != "x":
                yield from after(i + 1, roles + codes[i].lower(), cost + truncated, letters + "K", 0)
                for role in "ua":
                    yield from after(i + 1, roles + role, cost + 3 + truncated, letters + "R", 0)
        if inserts < 2:
            for role in "ua":
                yield from after(i, roles + role, cost + 3, letters + "I", inserts + 1)

    return min((c, w) for c, w, roles in after(0, "", 0, "", 0) if re.fullmatch("(s?(ua)+)?", roles))


def test_cheapest_edits_equal_brute_force():
    longer = random.Random(7).sample(list(itertools.product("suaoxUAS", repeat=3)), 40)
    for codes in [(), *itertools.product("suaoxUAS", repeat=1), *itertools.product("suaoxUAS", repeat=2), *longer]:
        assert repair.cheapest_edits("".join(codes)) == every_repair(codes)


def test_repaired_conversation(spark):
    rows = [(1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes"), (1, 5, "assistant", " \n"), (1, None, "system", "Be kind."), (2, 1, None, None), (3, 1, "user", "lost")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    whole = df.groupBy("conv_id").agg(repair.turns_in_order(kept=F.col("text").isNull() | (F.col("text") != "lost")).alias("turns"))
    one, two, three = [r.found for r in whole.orderBy("conv_id").select(repair.repaired("turns").alias("found")).collect()]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 2, 11, "KKDKD")
    assert [tuple(t) for t in one.turns] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Yes")]
    assert (two.blank, two.audit, two.turns) == (1, "D", [])
    assert (three.gaps, three.cost, three.audit, three.turns) == (0, 0, "", [])
    assert whole.limit(0).select(repair.repaired("turns")).count() == 0


def test_edited_turns_follow_each_other():
    rng = random.Random(8)
    for _ in range(200):
        rows = [{"turn": i, "role": rng.choice(["user", "assistant", "system", "tool", ""]), "text": rng.choice(["a.", "b!", "c", "", "d?"])} for i in range(rng.randrange(12))]
        found = repair.repair(rows)
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in found["turns"]))
        assert len(found["audit"].replace("I", "")) == len(rows)


def test_segments_equal_brute_force():
    def brute(scores):
        """The best stretch, the shortest if several, and then those on both sides of it."""
        sums = [0, *itertools.accumulate(scores)]
        options = [(sums[a] - sums[b], b - a, a) for a in range(len(sums)) for b in range(a + 1, len(sums))]
        if not options or min(options)[0] >= 0:
            return []
        total, length, a = min(options)
        b = a + length
        return brute(scores[:a]) + [(a, b, -total)] + [(x + b, y + b, s) for x, y, s in brute(scores[b:])]

    rng = random.Random(9)
    for _ in range(400):
        scores = [rng.choice([-3, -2, -1, 1, 2, 4]) + rng.random() / 64 for _ in range(rng.randrange(14))]
        found, expected = toxicity.segments(scores), brute(scores)
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert all(abs(f[2] - e[2]) < 1e-9 for f, e in zip(found, expected))


def test_toxic_passages_are_found_in_texts_not_learned_from(spark):
    rng = random.Random(10)
    syllables = ["lu", "mo", "ta", "ri", "ve", "no", "si", "la", "ke", "pu"]
    clean = lambda n: ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n)]
    insults = ["grumbok", "grumbaz", "zwarfel", "knattik"]

    def text(toxic):
        words = clean(rng.randrange(60, 400))
        if toxic:
            at = rng.randrange(len(words))
            words[at:at] = [w for _ in range(4) for w in (rng.choice(insults), *clean(2))]
        return " ".join(words)

    rows = [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(1600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 1000] + [(None, 1), (3, None), (9000, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels))
    found = docs.select("doc_id", "text", toxicity.toxicity("text", model).alias("found")).filter("doc_id >= 1000").collect()
    wrong = [r for r in found if (r.found.score >= 0.3) != (r.doc_id % 8 == 0 and r.doc_id < 9000)]
    assert len(wrong) <= len(found) * 0.02
    for r in found:
        for p in r.found.passages:
            assert any(w in r.text[p.start : p.end] for w in insults)
    assert toxicity.Detector(toxicity.fit(docs.limit(0).select("text", F.lit(0).alias("label")))).score("grumbok")[0] < 0.01


def test_language_sample_counts_a_common_text_once(spark):
    rng = random.Random(11)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(50)]
    df = spark.createDataFrame([(t, "aa") for t in texts] + [("one common text", "aa")] * 700, "text string, lang string")
    assert len(langid.fit_dictionaries(df)["aa"]) > 5000


def test_short_texts_keep_their_likeness_at_every_length():
    ranks = digest.rarity_ranks(np.arange(digest.LEVELS))
    text = "".join(random.Random(12).choices("abcdefghijklmnopqrstuvwxyz ", k=200))
    for n in range(20, 200):
        assert digest.overlap(digest.fingerprint(text[:n], ranks), digest.fingerprint(text[: n + 1], ranks)) > 0.7


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_very_long_white_space_is_tokenised():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for text in ("a" + " " * 12000 + "b c", "\n" * 11000 + "b", "a" + " \n" * 6000, " " * 10500 + "\n" + "x"):
        assert packing.token_ids(text, ranks) == packing.tokeniser(ranks).encode_ordinary(text)
    found = packing.token_ids(" " * 1_000_000 + "a", ranks)
    assert packing.tokeniser(ranks).decode(found) == " " * 1_000_000 + "a"


def test_whole_pipeline_with_clashing_columns_and_no_labels(spark, tmp_path):
    rng = random.Random(13)
    text = lambda: "\n".join(" ".join("".join(rng.choices("aeioulmnrst", k=4)) for _ in range(14)) for _ in range(4))
    texts = [text() for _ in range(40)]
    rows = [(i, t, None, f"s{i % 3}", len(t), 7, "x", 1) for i, t in enumerate([*texts, *texts[:10]])] + [(None, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, fp int, component_id string, removed_runs int")
    for name, stage in corpus_pipeline.STAGES[:4]:
        path = str(tmp_path / name)
        stage(spark, docs, "").write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        assert docs.columns == before.columns, name
    assert docs.filter("fp = 7 AND component_id = 'x' AND removed_runs = 1").count() >= 30
