"""Language identification by compression.

Text compresses best with a dictionary of its own language.  Each learned
language has a raw-content zstandard dictionary of sample text; a text is cut
into segments, every segment is compressed with every dictionary, and the
language with the smallest total wins.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bytes compressed at once.  Longer pieces would mostly refer to themselves, not to the dictionary.
SEGMENT = 1024
LEVEL = 6
#: Least margin of a text of fewer than so many bytes.  Measured on labelled texts of each length, with and
#: without their own language among the dictionaries; in a few words, one byte is already a margin of 0.03 or more.
MARGINS = ((40, 0.03), (160, 0.1), (float("inf"), 0.06))
NO_LETTERS = re.compile(r"[\W\d_]+")


def normalised(text: str) -> bytes:
    """What is compressed: the words in lower case, with one space before each."""
    return NO_LETTERS.sub(" ", " " + text.lower()).encode("utf-8", "replace")


def fit_dictionaries(texts: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = 600, dictionary_bytes: int = 1 << 17) -> dict[str, bytes]:
    """Dictionary content of each language, from rows with a text and a label.

    The sample is bounded: at most ``sample_rows`` texts of each language, the
    first by a hash of the text, each adding an equal share of the
    ``dictionary_bytes``.  Repeated texts count once.  The commonest language
    comes first.  A table without labelled text gives {}.
    """
    share = max(64, dictionary_bytes // sample_rows)
    labelled = texts.filter(F.col(lang).isNotNull() & (F.length(text) > 0))
    keys = labelled.groupBy(F.col(lang).alias("lang"), F.xxhash64(text).alias("key")).agg(F.count("*").alias("n"))
    sizes = {r["lang"]: r for r in keys.groupBy("lang").agg(F.count("*").alias("texts"), F.sum("n").alias("rows")).collect()}
    # A threshold leaves some twice as many texts as are wanted, so that no task ranks all texts of a language.
    rate = reduce(lambda other, r: F.when(F.col("lang") == r["lang"], 2 * sample_rows / r["texts"]).otherwise(other), sizes.values(), F.lit(1.0))
    few = keys.filter(F.col("key") / 2.0**64 + 0.5 <= rate)
    chosen = few.withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("key"))).filter(F.col("at") <= sample_rows)
    hashed = labelled.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("key"), F.substring(text, 1, dictionary_bytes).alias("sample"))
    rows = hashed.join(F.broadcast(chosen.select("lang", "key")), ["lang", "key"]).groupBy("lang", "key").agg(F.min("sample").alias("sample")).collect()
    found: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["key"])):
        found.setdefault(row["lang"], []).append(normalised(row["sample"]))
    return {name: _fill(found[name], share, dictionary_bytes) for name in sorted(found, key=lambda n: (-sizes[n]["rows"], n))}


def _fill(samples: list[bytes], share: int, size: int) -> bytes:
    """An equal share of each sample, and more of the long ones while there is room."""
    out, start = bytearray(), 0
    while len(out) < size and any(len(s) > start for s in samples):
        for s in samples:
            out += s[start : start + share]
        start += share
    return bytes(out[:size])


class Classifier:
    """Chooses among the languages of ``dictionaries``; of equals, the first.

    A prediction is rejected if the text has no letter, or if its margin is
    below that of its length in ``margins``: (bytes, margin) in rising order.
    Two languages that fit equally well are no answer, however short the text.
    """

    def __init__(self, dictionaries: Mapping[str, bytes], margins: Sequence[tuple[float, float]] = MARGINS):
        self.margins = margins
        self.names = list(dictionaries)
        self.coders = []
        for name in self.names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self.coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, **options))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, margin, rejected): the margin is the share of its size
        that the best dictionary saves over the second best; 1 with one language."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        data = normalised(text)
        parts = [data[i : i + SEGMENT] for i in range(0, len(data), SEGMENT)]
        sizes = np.array([sum(len(c.compress(p)) for p in parts) for c in self.coders])
        order = np.argsort(sizes, kind="stable")
        margin = float(1 - sizes[order[0]] / sizes[order[1]]) if len(order) > 1 else 1.0
        return self.names[order[0]], margin, margin < next(least for size, least in self.margins if len(data) < size)


def language(text: str | Column, dictionaries: Mapping[str, bytes]) -> Column:
    """struct(lang, margin, rejected) of each text; ``und``, margin 0 and
    rejected for a null text or one without a letter."""
    model: list[Classifier] = []

    @F.pandas_udf("lang string, margin double, rejected boolean")
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        if not model:
            model.append(Classifier(dictionaries))
        return pd.DataFrame([model[0].predict(t) for t in texts], columns=["lang", "margin", "rejected"])

    return of_batch(text)
