"""Field access on raw JSON documents and landed response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schema import MONEY_FIELDS, OPTIONAL_FIELDS, PRODUCT_FIELDS

# Fields that hold a JSON number in some documents and text in others.
NUMERIC_FIELDS = (*MONEY_FIELDS, "product_star_rating", "product_num_ratings", "product_num_offers")
BODY_END = "end of the body"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _numeral(value: Column) -> Column:
    """A field that holds a number or text, as text; a JSON number is written out without exponent."""
    text = F.try_variant_get(value, "$", "string")
    written_out = F.try_variant_get(value, "$", "decimal(38,10)").cast("string")
    is_number = F.schema_of_variant(value) != "STRING"
    return F.when(text.rlike("[0-9.]E[-+]?[0-9]") & is_number, F.coalesce(written_out, text)).otherwise(text)


def product_fields(doc: Column, fields=PRODUCT_FIELDS) -> Column:
    """Parse a product document once into a struct of text fields.

    Every field is read as text: a JSON string gives its value, a JSON number
    its numeral without exponent, a missing key or JSON null gives NULL. Parsing
    once per row and reading fields from the struct keeps it to one pass over the
    text.
    """
    schema = T.StructType(
        [T.StructField(name, T.VariantType() if name in NUMERIC_FIELDS else T.StringType()) for name in fields]
    )
    return _let(
        F.from_json(doc, schema),
        lambda parsed: F.struct(
            *[(_numeral(parsed[n]) if n in NUMERIC_FIELDS else parsed[n]).alias(n) for n in fields]
        ),
    )


def doc_entries(doc: Column) -> Column:
    """Top-level entries of a JSON object as a map of key -> value text (JSON null -> NULL)."""
    return F.from_json(doc, T.MapType(T.StringType(), T.StringType()))


def drop_keys(doc: Column, keys=OPTIONAL_FIELDS) -> Column:
    """The document without the given top-level keys, values kept exactly (re-serialised compactly)."""
    entries = F.from_json(doc, T.MapType(T.StringType(), T.VariantType()))
    kept = F.map_filter(entries, lambda k, v: ~k.isin(*keys))
    return F.to_json(kept)


def parsed_body(body: Column) -> Column:
    """A response body as a variant; NULL unless it is one complete JSON value.

    The parser ignores what follows a complete value, so the body is parsed as the
    first of two elements, and the second must be there too.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{BODY_END}"]')))

    def first_if_whole(parts: Column) -> Column:
        end = F.try_variant_get(F.get(parts, F.lit(1)), "$", "string")
        return F.when((F.size(parts) == 2) & (end == BODY_END), F.get(parts, F.lit(0)))

    return _let(F.try_variant_get(pair, "$", "array<variant>"), first_if_whole)


def products_array(parsed: Column) -> Column:
    """``data.products`` of a parsed body when it is an array, else NULL."""
    return F.try_variant_get(parsed, "$.data.products", "array<variant>")
