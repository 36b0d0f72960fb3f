"""Operators on raw product documents (one JSON object per row in ``doc``).

Each operator parses the document once (``with_fields``) and works from the
parsed struct, so the text is scanned a single time whatever the number of
fields read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.json_fields import doc_entries, drop_keys, product_fields
from marketlens.functions.money import parse_money_for_market
from marketlens.functions.numerals import truncate_numeral
from marketlens.schema import ARCHIVE_ROW_KEY, MONEY_FIELDS, OPTIONAL_FIELDS

FIELDS = "_fields"


def distinct_rows(df: DataFrame, key=ARCHIVE_ROW_KEY) -> DataFrame:
    """Drop exact copies. Rows equal on ``key`` are copies, so deduplicating on
    the key (a narrow hash) is enough and avoids comparing whole documents."""
    return df.dropDuplicates(list(key))


def with_fields(df: DataFrame, doc: str = "doc") -> DataFrame:
    return df.withColumn(FIELDS, product_fields(F.col(doc)))


def parsed_distinct_rows(df: DataFrame, key=ARCHIVE_ROW_KEY, doc: str = "doc", fields=None) -> DataFrame:
    """``key`` plus the parsed ``_fields`` of each distinct row.

    Parsing comes before dropping copies, so the deduplicating shuffle moves
    the narrow parsed fields instead of whole documents.
    """
    parsed = product_fields(F.col(doc)) if fields is None else product_fields(F.col(doc), fields)
    return df.select(*key, parsed.alias(FIELDS)).dropDuplicates(list(key))


def field(name: str) -> Column:
    return F.col(f"{FIELDS}.{name}")


def money_columns(decimal_comma: bool = False, prefix: str = "") -> list[Column]:
    """price, original_price, min_offer_price of rows carrying market rules."""
    out = []
    for raw, name in zip(MONEY_FIELDS, ("price", "original_price", "min_offer_price")):
        value = parse_money_for_market(
            field(raw), F.col("currency_symbol"), F.col("country"), F.col("decimal_mark"), decimal_comma
        )
        out.append(value.alias(prefix + name if prefix else name))
    return out


def parse_prices(df: DataFrame, decimal_comma: bool = False, keep=ARCHIVE_ROW_KEY) -> DataFrame:
    """The three money texts as decimals; input rows carry market rules and ``_fields``."""
    return df.select(*keep, *money_columns(decimal_comma))


def star_rating(text: Column) -> Column:
    return truncate_numeral(text, "int")


def count_value(text: Column) -> Column:
    return truncate_numeral(text, "bigint")


def truncate_star_rating(df: DataFrame, keep=ARCHIVE_ROW_KEY) -> DataFrame:
    return df.select(*keep, star_rating(field("product_star_rating")).alias("star_rating"))


def cast_listing_counts(df: DataFrame, keep=ARCHIVE_ROW_KEY) -> DataFrame:
    return df.select(
        *keep,
        count_value(field("product_num_ratings")).alias("num_ratings"),
        count_value(field("product_num_offers")).alias("num_offers"),
    )


def title_rule(title: Column, required_prefix: Column) -> Column:
    """True when the market has no required prefix or the title starts with it exactly."""
    return required_prefix.isNull() | F.coalesce(title.startswith(required_prefix), F.lit(False))


def filter_title_prefix(df: DataFrame) -> DataFrame:
    """Keep rows passing their market's title rule; rows carry ``required_prefix``."""
    return df.where(title_rule(field("product_title"), F.col("required_prefix")))


def tag_country(df: DataFrame, market: str) -> DataFrame:
    """Set ``country`` to ``market`` on every row, replacing any country the row had."""
    return df.withColumn("country", F.lit(market))


def drop_optional_fields(df: DataFrame, doc: str = "doc", fields=OPTIONAL_FIELDS) -> DataFrame:
    return df.withColumn(doc, drop_keys(F.col(doc), fields))


def quarantine_bad_fields(df: DataFrame, keep=ARCHIVE_ROW_KEY) -> DataFrame:
    """One row per present-but-unreadable money or rating field, with its raw text.

    Input rows carry market rules and ``_fields``.
    """
    checks = [
        (raw, field(raw), value)
        for raw, value in zip(MONEY_FIELDS, money_columns())
    ]
    checks.append(("product_star_rating", field("product_star_rating"), star_rating(field("product_star_rating"))))
    bad = F.array(
        *[
            F.when(text.isNotNull() & value.isNull(), F.struct(F.lit(name).alias("field"), text.alias("raw")))
            for name, text, value in checks
        ]
    )
    return (
        df.select(*keep, F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("bad"))
        .select(*keep, "bad.field", "bad.raw")
    )


def raw_field_inventory(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Per country and top-level key: documents having the key, and those where it is not null.

    Aggregation is partial per task before the shuffle, so a hot country only
    ever ships one small row per key and task.
    """
    entries = df.select("country", F.explode(doc_entries(F.col(doc))).alias("field", "value"))
    return entries.groupBy("country", "field").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("value").alias("non_null"),
    )
