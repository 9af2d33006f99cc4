"""Whole jobs over the stored tables: f(spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shedlab.llm import infill, langid, line_runs, mixing, packing, passages, simhash, topk, toxicity
from shedlab.session import written_table

RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_file() -> str:
    """The merge ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def held_out() -> Column:
    """A quarter of the documents, chosen by a checksum of their id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with a quarter held out to measure accuracy."""
    docs = table(spark, folder, "documents")
    dictionaries = langid.fit_dictionaries(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), langid.language("text", dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("score"), "found.rejected")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document has too, exactly or nearly."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that stood in an earlier one."""
    return line_runs.drop_repeated_runs(table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = table(spark, folder, "documents").select("doc_id", simhash.fingerprint("text", shingle_words=3).alias("fp"))
    docs = written_table(docs, "fingerprinted")
    groups = simhash.near_duplicates(docs, radius=2).select("fp", "component_id")
    return docs.join(groups, "fp").select("doc_id", simhash.hex_fingerprint("fp").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in the training sequences, with a
    checksum of the token ids to compare exports by."""
    pieces = packing.tokenised_pieces(table(spark, folder, "documents"), ranks_file())
    pieces = written_table(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(pieces, order=["doc_id", "piece", "start", "ids_crc32"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector, by integer inner product."""
    vectors = table(spark, folder, "embeddings").select("vec_id", topk.quantised("embedding", 64).alias("vector"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, with a quarter held out to measure accuracy."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(toxicity.labelled_sample(docs, table(spark, folder, "labels").filter(~held_out())))
    found = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.passages")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for learning to fill in its middle, with
    checksums of the result and of the text rebuilt from it."""
    docs = table(spark, folder, "documents").select("doc_id", infill.fill_in_middle("text", "doc_id").alias("cut")).select("doc_id", "cut.*")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return docs.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(infill.restored("output", "form")).alias("restored_sha256"),
    )
