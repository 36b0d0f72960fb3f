"""Column rules on hand-made values, including odd ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions import (
    drop_keys,
    float_to_decimal,
    normalise_title,
    numeral_to_decimal,
    parse_money,
    parse_money_decimal_comma,
    truncate_numeral,
)
from marketlens.operators.reports import min_price_by_prefix_case_insensitive


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_truncation_and_numerals(spark):
    values = ["4.7", "-0.5", ".5", "5.", "5.0", "1e3", "4,5", "", " 4", None, "+12", "99999999999999999999"]
    df = one_column(spark, values, "t STRING")
    got = df.select(truncate_numeral(F.col("t"), "int").alias("i"), numeral_to_decimal(F.col("t")).alias("d")).collect()
    ints = [r.i for r in got]
    assert ints == [4, 0, 0, 5, 5, None, None, None, None, None, 12, None]
    assert got[0].d == Decimal("4.7") and got[5].d is None


def test_money_rules(spark):
    # Made-up price texts in the markets' formats: text, symbol, plain rule, comma rule.
    rows = [
        ("R$ 4.299,00", "R$", "4.299", "4299"),
        ("R$ 999,90", "R$", "99990", "999.90"),
        ("$1,099.99", "$", "1099.99", "1.09999"),
        ("R$\u00a0128,84", "R$", None, "128.84"),
        ("1 099,99 €", "€", "109999", "1099.99"),
        ("1.099,99 €", "€", "1.09999", "1099.99"),
        ("1\u202f099,99 €", "€", None, "1099.99"),
        ("CA$899.00", "$", None, None),
        ("see options", "$", None, None),
        ("", "$", None, None),
        (None, "$", "0", "0"),
    ]
    df = spark.createDataFrame([(t, s) for t, s, _, _ in rows], "t STRING, s STRING")
    got = df.select(
        parse_money(F.col("t"), F.col("s")).alias("p"), parse_money_decimal_comma(F.col("t"), F.col("s")).alias("c")
    ).collect()
    for (text, _, plain, comma), r in zip(rows, got):
        assert r.p == (None if plain is None else Decimal(plain)), text
        assert r.c == (None if comma is None else Decimal(comma)), text


def test_float_reads_as_shortest_decimal(spark):
    df = one_column(spark, [28.38, 4.285, 1099.99, 7.299, 0.0, None, 16777216.0, 0.1], "f FLOAT")
    got = [r.d for r in df.select(float_to_decimal(F.col("f")).alias("d")).collect()]
    assert got == [Decimal(x) if x is not None else None for x in
                   ("28.38", "4.285", "1099.99", "7.299", "0", None, "16777216", "0.1")]


def test_drop_keys_keeps_nulls_and_unknown_keys(spark):
    import json

    doc = '{"asin": "a1", "is_prime": true, "delivery": "x", "unit_count": 12, "product_badge": null, "c": null}'
    out = one_column(spark, [doc], "d STRING").select(drop_keys(F.col("d")).alias("d")).first().d
    assert json.loads(out) == {"asin": "a1", "unit_count": 12, "c": None}


def test_title_normalisation(spark):
    # Made-up titles with fullwidth letters, no-break spaces and edge spaces.
    titles = ["  Apple\u00a0iPhone  15 ", "ＡＰＰＬＥ iPhone 15", "apple\tiphone 15", None]
    got = [r.n for r in one_column(spark, titles, "t STRING").select(normalise_title(F.col("t")).alias("n")).collect()]
    assert got == ["apple iphone 15", "apple iphone 15", "apple iphone 15", None]


def test_case_and_accent_insensitive_prefixes(spark):
    rows = [
        ("APPLE IPHONE 15 Pro", 5.0),
        ("apple iphone 15", 3.0),
        ("Apple iPhone 15 Plus", 4.0),
        ("Apple\u00a0iPhone 15", 1.0),
        ("Äpple phone", 7.0),
        ("apple phone", 6.0),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "title STRING, p DOUBLE").select(
        "title", F.coalesce(F.col("p"), F.lit(0)).cast("decimal(20,6)").alias("price")
    )
    got = {r.title_prefix: r.min_price for r in min_price_by_prefix_case_insensitive(df).collect()}
    assert got == {
        "APPLE IPHONE 15": Decimal("3"),
        "Apple\u00a0iPhone 15": Decimal("1"),
        "apple phone": Decimal("6"),
        None: Decimal("0"),
    }
