"""Money and numeral rules against a plain Python statement of the same rules, on generated text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions import parse_money, parse_money_decimal_comma, truncate_numeral

NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
WHITE = re.compile("[ \t\n\x0b\f\r\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
SYMBOLS = ["$", "R$", "€", "£", "¥", "₹"]
TEXT = st.text(alphabet="0123456789.,-+ $R€£¥₹eabc\u00a0\u202f", max_size=14)


def decimal_value(text):
    if not NUMERAL.fullmatch(text):
        return None
    value = Decimal(text).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 14 else None


def money(text, symbol):
    if text is None:
        return Decimal(0)
    for ch in symbol + " ,":
        text = text.replace(ch, "")
    return decimal_value(text)


def money_comma(text, symbol):
    if text is None:
        return Decimal(0)
    for ch in symbol:
        text = text.replace(ch, "")
    text = WHITE.sub("", text).replace(".", "").replace(",", ".")
    return decimal_value(text)


def truncated(text):
    if text is None or not NUMERAL.fullmatch(text):
        return None
    sign = -1 if text.startswith("-") else 1
    whole = text.lstrip("+-").split(".")[0] or "0"
    value = sign * int(whole)
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.sampled_from(SYMBOLS)), min_size=1, max_size=60))
def test_rules_match_their_statement(spark, rows):
    df = spark.createDataFrame(rows, "t STRING, s STRING")
    got = df.select(
        parse_money(F.col("t"), F.col("s")).alias("m"),
        parse_money_decimal_comma(F.col("t"), F.col("s")).alias("c"),
        truncate_numeral(F.col("t")).alias("n"),
    ).collect()
    for (text, symbol), r in zip(rows, got):
        assert r.m == money(text, symbol), (text, symbol)
        assert r.c == money_comma(text, symbol), (text, symbol)
        assert r.n == truncated(text), text


@settings(max_examples=6, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, width=32, allow_nan=False), min_size=1, max_size=80))
def test_floats_read_as_their_shortest_decimal(spark, values):
    import numpy as np

    from marketlens.functions import float_to_decimal

    df = spark.createDataFrame([(v,) for v in values], "f FLOAT")
    got = [r.d for r in df.select(float_to_decimal(F.col("f")).alias("d")).collect()]
    for value, decimal_value_read in zip(values, got):
        shortest = Decimal(np.format_float_positional(np.float32(value), unique=True, trim="-"))
        expected = shortest.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        assert decimal_value_read == expected, value
