"""Column expressions used by the operators; all but title normalisation run in the JVM."""

from marketlens.functions.floats import float_to_decimal, float_to_long, round_half_up
from marketlens.functions.json_fields import (
    doc_entries,
    drop_keys,
    parsed_body,
    product_fields,
    products_array,
)
from marketlens.functions.money import (
    parse_money,
    parse_money_decimal_comma,
    parse_money_for_market,
)
from marketlens.functions.numerals import is_plain_numeral, numeral_to_decimal, truncate_numeral
from marketlens.functions.text import case_accent_key, normalise_title, title_prefix

__all__ = [
    "case_accent_key",
    "doc_entries",
    "drop_keys",
    "float_to_decimal",
    "float_to_long",
    "is_plain_numeral",
    "normalise_title",
    "numeral_to_decimal",
    "parse_money",
    "parse_money_decimal_comma",
    "parse_money_for_market",
    "parsed_body",
    "product_fields",
    "products_array",
    "round_half_up",
    "title_prefix",
    "truncate_numeral",
]
