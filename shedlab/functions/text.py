"""String rules of the shop expressed as Spark column expressions (JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shedlab.config import TRIM_CHARS


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def php_trim(c, chars: str = TRIM_CHARS) -> Column:
    """Trim space, tab, LF, CR, NUL and VT (or ``chars``) from both ends."""
    return F.btrim(col_(c), F.lit(chars))


def php_empty(c) -> Column:
    """True for null, '' and '0', the values the shop treats as empty."""
    c = col_(c)
    return c.isNull() | c.isin("", "0")


def strip_trailing_number(c) -> Column:
    """Remove one whitespace character plus trailing digits at the end: '(Albino) 30' -> '(Albino)'."""
    return F.regexp_replace(col_(c), r"\s\d+$", "")


def strip_price_parts(c) -> Column:
    """Remove '[$...]' and '($...)' price annotations (shortest match)."""
    return F.regexp_replace(col_(c), r"\[\$.*?\]|\(\$.*?\)", "")


def remove_parentheses(c) -> Column:
    return F.regexp_replace(col_(c), r"[()]", "")


def sanitize_text(c) -> Column:
    """Storefront text cleaning: drop tags and percent-encoded octets, collapse
    whitespace runs to one space and trim the ends."""
    c = F.regexp_replace(col_(c), r"<[^>]*>", "")
    # Removing one octet can expose another ('%%2020'), so this goes on until
    # none is left.  A pass takes three characters at least.
    octet = r"%[0-9A-Fa-f]{2}"
    once = F.regexp_replace(c, octet, "")
    passes = F.sequence(F.lit(0), F.floor(F.length(once) / 3).cast("int"))
    until_clean = F.aggregate(passes, once, lambda text, _: F.when(text.rlike(octet), F.regexp_replace(text, octet, "")).otherwise(text))
    c = F.when(once.rlike(octet), until_clean).otherwise(once)
    c = F.regexp_replace(c, r"[\r\n\t ]+", " ")
    return php_trim(c)


def leading_int(c) -> Column:
    """Leading decimal digits as bigint, 0 if there are none ('77x' -> 77)."""
    digits = F.regexp_extract(col_(c), r"^(\d+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def int_or_null(c, type_: str = "bigint") -> Column:
    """The value as an integer if it is exactly an optionally signed decimal integer, else null."""
    c = col_(c)
    return F.when(c.rlike(r"^[+-]?\d+$"), c.try_cast(type_))


def decimal_or_null(c, precision: int = 12, scale: int = 2) -> Column:
    """The value as a decimal if it is a plain number, else null."""
    c = col_(c)
    return F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"), F.trim(c).try_cast(f"decimal({precision},{scale})"))
