"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before
it are context, and only its text is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` without "<|", with which every control string begins: a
    backslash goes between, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def training_examples(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Examples of all conversations: (conv_id, example, text, loss_start, loss_length).

    ``text`` holds the turns up to the target, and the mask covers
    ``loss_length`` characters of it after the first ``loss_start``: exactly the
    target's text.  Turns after the last target form an example without a
    target, so the last example of a conversation always holds all of it.
    Turns are ordered by ``turn`` (null first), then role and text; a null role
    or text is an empty one.  A conversation must fit into a row, as its last
    example does.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit(TEXT))
    written = whole.select("conv_id", "turns", F.transform("turns", lambda t: F.concat(head(t), escaped(t["text"]), F.lit(END))).alias("written"))
    target = F.col("turn.role") == target_role
    last = F.col("place") == F.size("turns") - 1
    return (
        written.select("*", F.posexplode("turns").alias("place", "turn"))
        .filter(target | last)
        .withColumn("text", F.array_join(F.slice("written", F.lit(1), F.col("place") + 1), ""))
        .withColumn("loss_length", F.when(target, F.length(escaped(F.col("turn.text")))).otherwise(0))
        .select("conv_id", F.col("place").alias("example"), "text", (F.length("text") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length")
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as array<struct<role, text>>."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda p: p != "")
    role = lambda p: F.substring_index(p, TEXT, 1)
    return F.transform(
        parts,
        lambda p: F.struct(
            unescaped(F.substr(role(p), F.lit(len(START) + 1))).alias("role"),
            unescaped(F.substr(p, F.length(role(p)) + len(TEXT) + 1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text,
    to compare with the stored conversations: its turns, the text under the
    loss mask, and the characters written."""
    masked = unescaped(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("last"),
        F.sort_array(F.collect_list(F.struct("example", masked.alias("loss")))).alias("losses"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.transform(read_turns(F.col("last")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("losses.loss", "")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return whole.withColumn("turns", turns).withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), digest(F.array_join("turns", "")).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"), "formatted_chars",
    )
