"""Fill-in-the-middle examples: a text is cut at two line starts and its middle
moved to the end, so that a model learns to write what stands between.

Each Arrow batch is one chain of column operations: all texts are split into
one list of lines, each line gets its number within its text and from that its
part, and the lines of each part are joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
RESULT = "units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def draws(key: Column, seed: int, count: int = 4) -> list[Column]:
    """Unsigned 32-bit numbers that depend on the key and the seed only.  A null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(count)]


def fill_in_middle(text: str | Column, key: str | Column, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7) -> Column:
    """struct(units, form, prefix_chars, middle_chars, output) of each text.

    ``units`` counts its lines.  ``percent`` of the texts are rearranged, and
    ``suffix_first_percent`` of these begin with the suffix; cuts and forms are
    drawn by ``key``, so reruns agree and rows with equal keys are cut alike.
    A text that is empty or holds a marker stays as it is, with null lengths.
    A null text is an empty one.
    """
    col = lambda c: F.col(c) if isinstance(c, str) else c
    one, other, use, order = draws(col(key), seed)
    wanted = F.when(use % 100 >= percent, PLAIN).when(order % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    return F.arrow_udf(rearranged, RESULT)(F.coalesce(col(text), F.lit("")), one, other, wanted)


def rearranged(text: pa.Array, one: pa.Array, other: pa.Array, wanted: pa.Array) -> pa.Array:
    """One batch: texts, two numbers to draw the cuts from, and the form wanted."""
    lines = pc.split_pattern(text, "\n")
    pieces = pc.list_value_length(lines)
    owner, line = pc.list_parent_indices(lines), pc.list_flatten(lines)
    first = pc.subtract(pc.cumulative_sum(pieces), pieces)
    ordinal = pc.subtract(pa.array(np.arange(len(line))), pc.take(first, owner))
    # What follows the last line break is a line only if there is something.
    final = pc.equal(ordinal, pc.subtract(pc.take(pieces, owner), 1))
    line = pc.binary_join_element_wise(line, pc.if_else(final, "", "\n"), "")
    units = pc.subtract(pieces, pc.cast(pc.or_(pc.equal(text, ""), pc.ends_with(text, "\n")), pa.int32()))

    places = pc.add(pc.cast(units, pa.int64()), 1)
    cuts = [pc.subtract(draw, pc.multiply(pc.divide(draw, places), places)) for draw in (one, other)]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    after_low, after_high = (pc.greater_equal(ordinal, pc.take(cut, owner)) for cut in (low, high))
    prefix = joined(line, owner, pc.invert(after_low), len(text))
    middle = joined(line, owner, pc.and_not(after_low, after_high), len(text))
    suffix = joined(line, owner, after_high, len(text))

    marked = [pc.match_substring(text, marker) for marker in (PREFIX, SUFFIX, MIDDLE)]
    form = pc.if_else(pc.or_(pc.equal(text, ""), pc.or_(marked[0], pc.or_(*marked[1:]))), PLAIN, wanted)
    plain = pc.equal(form, PLAIN)
    in_order = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    suffix_first = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    output = pc.if_else(plain, text, pc.if_else(pc.equal(form, SUFFIX_FIRST), suffix_first, in_order))
    length = lambda part: pc.if_else(plain, pa.scalar(None, pa.int64()), pc.cast(pc.utf8_length(part), pa.int64()))
    columns = [pc.cast(units, pa.int64()), form, length(prefix), length(middle), output]
    return pa.StructArray.from_arrays(columns, names=["units", "form", "prefix_chars", "middle_chars", "output"])


def joined(line: pa.Array, owner: pa.Array, chosen: pa.Array, texts: int) -> pa.Array:
    """The chosen lines of each text in one string; an empty one where none is chosen."""
    counts = np.bincount(pc.filter(owner, chosen).to_numpy(zero_copy_only=False), minlength=texts)
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(line, chosen)), "")


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that :func:`fill_in_middle` was given, rebuilt from its output."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]))
    prefix, suffix = (F.when(form == PREFIX_FIRST, parts[a]).otherwise(parts[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, parts[3], suffix))
