"""Value rules written as DuckDB SQL, used to build the reference SQL of the jobs.

The reference SQL restates what each job returns in plain SQL over the input
tables (registered as views under their names), independently of the Spark
code, so tests can compare the two.
"""

from __future__ import annotations

# A plain decimal numeral: optional sign, digits, at most one dot.
NUMERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
MONEY = "DECIMAL(20,6)"
DOC_KEY_COLUMNS = "run_id, search_id, country, page, position, loaded_at"


def field(name: str, doc: str = "doc") -> str:
    return f"json_extract_string({doc}, '$.{name}')"


def numeral_value(text: str, type_: str = MONEY) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{NUMERAL}') THEN TRY_CAST({text} AS {type_}) END"


def truncated(text: str, type_: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '{NUMERAL}') "
        f"THEN TRY_CAST(trunc(TRY_CAST({text} AS DECIMAL(38,18))) AS {type_}) END"
    )


def money(text: str, symbol: str = "currency_symbol") -> str:
    stripped = f"translate({text}, {symbol} || ' ,', '')"
    return f"CASE WHEN {text} IS NULL THEN CAST(0 AS {MONEY}) ELSE {numeral_value(stripped)} END"


def money_decimal_comma(text: str, symbol: str = "currency_symbol") -> str:
    stripped = f"replace(regexp_replace(translate({text}, {symbol}, ''), '[\\s\\pZ.]', '', 'g'), ',', '.')"
    return f"CASE WHEN {text} IS NULL THEN CAST(0 AS {MONEY}) ELSE {numeral_value(stripped)} END"


def money_with_option(text: str) -> str:
    return (
        f"CASE WHEN decimal_mark = ',' OR country = 'BR' THEN {money_decimal_comma(text)} "
        f"ELSE {money(text)} END"
    )


def float_money(column: str) -> str:
    """A stored float read as its shortest decimal numeral."""
    return f"TRY_CAST(CAST({column} AS VARCHAR) AS {MONEY})"


def cents(value: str) -> str:
    return f"CAST(round({value}, 2) AS {MONEY})"


def utc_day(ts: str) -> str:
    return f"CAST(({ts}) AT TIME ZONE 'UTC' AS DATE)"


DISTINCT_ARCHIVE = f"SELECT DISTINCT {DOC_KEY_COLUMNS}, doc FROM product_archive"

KNOWN_DISTINCT_ARCHIVE = (
    "SELECT a.*, m.currency_symbol, m.default_currency, m.required_prefix, m.decimal_mark "
    f"FROM ({DISTINCT_ARCHIVE}) a JOIN markets m USING (country)"
)

CLEAN_SELECT = f"""
  {field('asin')} AS asin,
  {field('currency')} AS currency,
  {money(field('product_minimum_offer_price'))} AS product_minimum_offer_price,
  {truncated(field('product_num_offers'), 'BIGINT')} AS product_num_offers,
  {truncated(field('product_num_ratings'), 'BIGINT')} AS product_num_ratings,
  {money(field('product_original_price'))} AS product_original_price,
  {field('product_photo')} AS product_photo,
  {money(field('product_price'))} AS product_price,
  {truncated(field('product_star_rating'), 'INTEGER')} AS product_star_rating,
  {field('product_title')} AS product_title,
  {field('product_url')} AS product_url,
  {field('sales_volume')} AS sales_volume,
  country"""

TITLE_RULE = (
    f"(required_prefix IS NULL OR ({field('product_title')} IS NOT NULL "
    f"AND starts_with({field('product_title')}, required_prefix)))"
)

STAGED = """SELECT asin AS product_id, currency, product_minimum_offer_price AS min_offer_price,
  product_num_offers AS num_offers, product_num_ratings AS num_ratings,
  product_original_price AS original_price, product_photo AS photo_url, product_price AS price,
  product_star_rating AS star_rating, product_title AS title, product_url, sales_volume, country
FROM warehouse_listings"""

ENRICHED = f"""SELECT product_id,
  COALESCE(s.currency, m.default_currency) AS currency,
  COALESCE({cents(float_money('min_offer_price'))}, CAST(0 AS {MONEY})) AS min_offer_price,
  CAST(num_offers AS BIGINT) AS num_offers,
  CAST(num_ratings AS BIGINT) AS num_ratings,
  {float_money('original_price')} AS original_price,
  COALESCE({cents(float_money('price'))}, CAST(0 AS {MONEY})) AS price,
  CASE WHEN {float_money('original_price')} = 0 OR {float_money('price')} = 0 THEN {float_money('original_price')}
       ELSE {cents(f"{float_money('original_price')} - {float_money('price')}")} END AS price_gap,
  title, photo_url, star_rating, product_url, sales_volume, s.country AS country
FROM ({STAGED}) s LEFT JOIN markets m ON s.country = m.country"""

VALID_FETCH = (
    "(COALESCE(status_code BETWEEN 200 AND 299, FALSE) AND COALESCE(CASE WHEN json_valid(body) "
    "THEN json_type(body, '$.data.products') = 'ARRAY' END, FALSE))"
)

FETCH_STATUS = """CASE WHEN NOT json_valid(body) THEN 'malformed'
  WHEN status_code IS NULL OR status_code < 200 OR status_code > 299 THEN 'failed'
  WHEN json_type(body, '$.data.products') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
  WHEN json_array_length(body, '$.data.products') = 0 THEN 'empty'
  ELSE 'ok' END"""

DISTINCT_FETCHES = (
    "SELECT DISTINCT search_id, run_id, country, page, fetched_at, landed_at, status_code, error, body "
    "FROM search_responses"
)

LATEST_PAGES = f"""SELECT * FROM ({DISTINCT_FETCHES}) f
QUALIFY row_number() OVER (PARTITION BY search_id, country, page ORDER BY fetched_at DESC, run_id DESC) = 1"""

REQUESTS = """SELECT s.search_id, c.country, CAST(p.page AS INTEGER) AS page, s.endpoint, s.query
FROM searches s,
  (SELECT search_id, unnest(list_distinct(COALESCE(markets, ['US', 'BR', 'CA']))) AS country FROM searches) c,
  (SELECT search_id, unnest(range(1, pages + 1)) AS page FROM searches WHERE pages >= 1) p
WHERE s.search_id = c.search_id AND s.search_id = p.search_id
  AND s.endpoint IN ('products', 'category') AND s.pages >= 1
  AND c.country IN (SELECT country FROM markets)"""


def unnested(fetches: str, keep: str) -> str:
    """One row per product of the valid fetches in ``fetches``, with position and doc."""
    return f"""SELECT {keep}, CAST(i AS INTEGER) AS position,
  json_extract(body, '$.data.products[' || i || ']')::VARCHAR AS doc
FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data.products') AS BIGINT))) AS i
      FROM ({fetches}) WHERE {VALID_FETCH})"""


OBSERVATIONS = f"""SELECT {field('asin')} AS asin, country, loaded_at, run_id, search_id, page, position,
  {field('product_title')} AS product_title, {money(field('product_price'))} AS price
FROM ({KNOWN_DISTINCT_ARCHIVE}) WHERE {field('asin')} IS NOT NULL"""
