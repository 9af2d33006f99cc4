"""Column string rules and the two per-value decoders."""

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shedlab.functions import text
from shedlab.functions.sqldump import DumpFormatError, read_insert


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first().x


def test_php_trim_and_empty(spark):
    assert one(spark, text.php_trim(F.lit("\x00\t A1 \r\n\x0b"))) == "A1"
    assert one(spark, text.php_empty(F.lit("0"))) is True
    assert one(spark, text.php_empty(F.lit(" 0"))) is False


def test_strip_trailing_number_and_prices(spark):
    assert one(spark, text.strip_trailing_number(F.lit("(Albino) 30"))) == "(Albino)"
    assert one(spark, text.strip_trailing_number(F.lit("(Albino)30"))) == "(Albino)30"
    assert one(spark, text.strip_price_parts(F.lit("(Pied) ($10.00) [$5]"))) == "(Pied)  "


def test_sanitize_text(spark):
    raw = "  <b>Het</b>%20 Pied \t\n  x%2Fy  "
    assert one(spark, text.sanitize_text(F.lit(raw))) == "Het Pied xy"


def test_leading_int(spark):
    assert one(spark, text.leading_int(F.lit("77x"))) == 77
    assert one(spark, text.leading_int(F.lit("x77"))) == 0


names = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


def test_parse_insert_unescapes_values():
    sql = "INSERT INTO `wp_x` VALUES (1,'it''s','a\\\\b\\nc',NULL),(2,'',' x ',0);"
    cols, rows = read_insert(sql, 4)
    assert cols is None
    assert rows == [["1", "it's", "a\\b\nc", None], ["2", "", " x ", "0"]]


def test_only_whole_inserts_are_read():
    assert read_insert("INSERT INTO t (`a`,`b`) VALUES (1,'x');", 4)[0] == ["a", "b"]
    for text in ("DROP TABLE x;", "INSERT LOW_PRIORITY INTO t VALUES (1,2,3,4);", "INSERT INTO t SET a = 1;"):
        with pytest.raises(DumpFormatError):
            read_insert(text, 4)
