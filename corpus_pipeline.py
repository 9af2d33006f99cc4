"""From raw documents to packed training sequences.

``run(spark, folder)`` applies the STAGES in order.  Each is a function of the
session, the documents that its predecessor kept and the folder of the stored
tables; what it returns is written as Parquet and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shedlab.llm import langid, line_runs, mixing, packing, simhash
from shedlab.llm.jobs import ranks_file, table
from shedlab.session import written_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told.  Where no document has a
    label, no language is known and all stay."""
    dictionaries = langid.fit_dictionaries(docs)
    return docs.filter(~langid.language("text", dictionaries)["rejected"]) if dictionaries else docs


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes runs of lines that stood in an earlier document, and documents of which nothing is left."""
    removed = "_".join(["removed", *docs.columns])  # no column of the documents has this name
    shorter = line_runs.drop_repeated_runs(docs, removed=removed)
    shorter = shorter.withColumn("n_chars", F.when(F.col(removed).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return shorter.filter(F.col(removed).isNull() | F.col("text").rlike(mixing.WORD)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes from each source the words that its weight asks for."""
    rows = mixing.numbered(docs)
    mixed = mixing.take(rows, mixing.mix(rows.withColumn("size", mixing.word_count("text"))), key="_row")
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in the training sequences."""
    pieces = written_table(packing.tokenised_pieces(docs, ranks_file()), "pieces")
    return packing.pack(pieces, order=["doc_id", "piece", "start", "ids"])


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, folder), name)
    return docs
