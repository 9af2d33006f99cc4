"""Reading the rows of ``INSERT`` statements in a SQL dump as data.

Dump text is never executed.  One strict reader serves both loading and
reporting: a statement is read in full, or it can't be read and says why.
Runs on Arrow batches inside executor tasks.
"""

from __future__ import annotations

import re
import sys
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

_ESCAPES = {"0": "\x00", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}
_ESCAPED = re.compile(r"\\(.)|''", re.DOTALL)
_INSERT = re.compile(r"\s*INSERT\b", re.IGNORECASE)
_HEAD = re.compile(r"\s*INSERT\s+(?:IGNORE\s+)?INTO\b\s*(?:`[^`]+`|[^\s`(]+)\s*(?:\((?P<columns>[^()]*)\))?\s*\bVALUES\b", re.IGNORECASE)
_TAIL = re.compile(r"\s*(?:;?\s*\Z|ON\s+DUPLICATE\s+KEY\s+UPDATE\b)", re.IGNORECASE)
_VALUE = r"(?:NULL|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)|'(?:[^'\\]++|\\.|'')*+')"
_VALUES = re.compile(_VALUE, re.IGNORECASE | re.DOTALL)
_KEY = re.compile(r"(')?([+-]?)0*([0-9]{1,19})(?(1)')")


class DumpFormatError(ValueError):
    """An INSERT statement that can't be read in full."""


def strip_leading_comments(text: str) -> str:
    """Drop whitespace, '-- ' line comments and '/* */' blocks before a statement."""
    pos = 0
    n = len(text)
    while pos < n:
        if text[pos].isspace():
            pos += 1
        elif text.startswith("--", pos) or text.startswith("#", pos):
            end = text.find("\n", pos)
            pos = n if end < 0 else end + 1
        elif text.startswith("/*", pos) and not text.startswith("/*!", pos):
            end = text.find("*/", pos)
            pos = n if end < 0 else end + 2
        else:
            break
    return text[pos:]


@lru_cache(maxsize=64)
def _row(count: int) -> re.Pattern:
    return re.compile(rf"\s*\(\s*({_VALUE})(?:\s*,\s*{_VALUE}){{{count - 1}}}\s*\)\s*", re.IGNORECASE | re.DOTALL)


def _plain(value: str) -> str | None:
    """The text of a value: unquoted and unescaped, None for NULL."""
    if value[0] != "'":
        return None if value.upper() == "NULL" else value
    return _ESCAPED.sub(lambda m: "'" if m[1] is None else _ESCAPES.get(m[1], m[1]), value[1:-1])


def read_insert(text: str, width: int) -> tuple[list[str] | None, list[list[str | None]]]:
    """(columns if listed, rows) of an INSERT statement, or a DumpFormatError.

    Each row needs a value per listed column, or else ``width`` values, of
    which the first is a 64-bit key.  Width 0 means that no table is known."""
    if not width:
        raise DumpFormatError("the file's name matches no table")
    head = _HEAD.match(text)
    if not head:
        raise DumpFormatError("expected INSERT INTO a table, its columns if any, and VALUES")
    columns = None if head["columns"] is None else [c.strip().strip("`") for c in head["columns"].split(",")]
    row, rows = _row(len(columns or range(width))), []
    at, more = head.end(), True
    while more:
        found = row.match(text, at)
        if not found:
            raise DumpFormatError(f"expected a row of {len(columns or range(width))} values at character {at}")
        key = _KEY.fullmatch(found[1])
        if not key or not -(1 << 63) <= int(key[2] + key[3]) < 1 << 63:
            raise DumpFormatError(f"the row at character {at} has no integer key")
        rows.append([_plain(v) for v in _VALUES.findall(text, found.start(1), found.end())])
        at = found.end()
        more = text.startswith(",", at)
        at += more
    if not _TAIL.match(text, at):
        raise DumpFormatError(f"unexpected text at character {at}")
    return columns, rows


def insert_error(text: str, width: int) -> str | None:
    """Why an INSERT statement can't be read in full, or None if it can."""
    try:
        read_insert(text, width)
    except DumpFormatError as error:
        return str(error)
    return None


def insert_errors(texts: pd.Series, widths: pd.Series) -> pd.Series:
    return pd.Series([insert_error(t, w) for t, w in zip(texts, widths)], dtype=object)


TUPLE_SCHEMA = (
    "file_name string, stmt_no bigint, tuple_no int, columns array<string>, fields array<string>, error string"
)


#: Characters of statements whose rows are handed back at once.
OUTPUT_CHARS = 1 << 20


def tuple_batches(batches):
    """mapInArrow body: one output row per tuple of every INSERT statement;
    a statement that cannot be read gives one row carrying the error.

    Statements are read one at a time and their rows handed back in small
    batches: as Python objects they take many times the memory of the text."""
    names = ["file_name", "stmt_no", "tuple_no", "columns", "fields", "error"]
    types = [pa.string(), pa.int64(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string()]
    cols, chars = [[] for _ in names], 0

    def rows_so_far():
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(cols, types)], names=names)

    for batch in batches:
        for statement in zip(*(batch.column(c) for c in ("file_name", "stmt_no", "text", "width"))):
            f, s, text, width = (v.as_py() for v in statement)
            text = strip_leading_comments(text or "")
            if not _INSERT.match(text):
                continue
            try:
                columns, rows = read_insert(text, width)
                found = [(f, s, i, columns, row, None) for i, row in enumerate(rows)]
            except DumpFormatError as exc:
                found = [(f, s, 0, None, None, str(exc))]
            for row in found:
                for c, v in zip(cols, row):
                    c.append(v)
            chars += len(text)
            if chars >= OUTPUT_CHARS:
                yield rows_so_far()
                cols, chars = [[] for _ in names], 0
    yield rows_so_far()


# Executors receive this module's code with the functions that use it, so
# the package need not be installed where the tasks run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
