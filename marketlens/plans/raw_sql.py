"""Reference SQL (DuckDB) for the jobs in ``plans.raw``."""

from marketlens.plans.sql_rules import (
    CLEAN_SELECT,
    DISTINCT_ARCHIVE,
    DOC_KEY_COLUMNS,
    KNOWN_DISTINCT_ARCHIVE,
    TITLE_RULE,
    field,
    money,
    money_with_option,
    truncated,
)
from marketlens.schema import OPTIONAL_FIELDS

PARSED_PRICES_SQL = f"""SELECT {DOC_KEY_COLUMNS},
  {money(field('product_price'))} AS price,
  {money(field('product_original_price'))} AS original_price,
  {money(field('product_minimum_offer_price'))} AS min_offer_price
FROM ({KNOWN_DISTINCT_ARCHIVE})"""

PARSED_PRICES_DECIMAL_COMMA_SQL = f"""SELECT {DOC_KEY_COLUMNS},
  {money_with_option(field('product_price'))} AS price,
  {money_with_option(field('product_original_price'))} AS original_price,
  {money_with_option(field('product_minimum_offer_price'))} AS min_offer_price
FROM ({KNOWN_DISTINCT_ARCHIVE})"""

STAR_RATINGS_SQL = f"""SELECT {DOC_KEY_COLUMNS},
  {truncated(field('product_star_rating'), 'INTEGER')} AS star_rating
FROM ({DISTINCT_ARCHIVE})"""

LISTING_COUNTS_SQL = f"""SELECT {DOC_KEY_COLUMNS},
  {truncated(field('product_num_ratings'), 'BIGINT')} AS num_ratings,
  {truncated(field('product_num_offers'), 'BIGINT')} AS num_offers
FROM ({DISTINCT_ARCHIVE})"""

BR_TAGGED_PRODUCTS_SQL = f"""SELECT run_id, search_id, page, position, loaded_at, {field('asin')} AS asin, 'BR' AS country
FROM ({DISTINCT_ARCHIVE}) WHERE country = 'BR'"""

TITLE_PREFIX_SURVIVORS_SQL = f"""SELECT {DOC_KEY_COLUMNS}, {field('product_title')} AS product_title
FROM ({KNOWN_DISTINCT_ARCHIVE}) WHERE {TITLE_RULE}"""

ROWS_WITH_MARKET_RULES_SQL = f"""SELECT {DOC_KEY_COLUMNS}, currency_symbol, default_currency, required_prefix, decimal_mark
FROM ({KNOWN_DISTINCT_ARCHIVE})"""

CLEANED_LISTINGS_SQL = f"""SELECT {CLEAN_SELECT}
FROM (SELECT a.*, m.currency_symbol, m.required_prefix, m.decimal_mark
      FROM product_archive a JOIN markets m USING (country))
WHERE {TITLE_RULE}"""

US_PREVIEW_SQL = f"""SELECT * FROM ({CLEANED_LISTINGS_SQL}) WHERE country = 'US'
ORDER BY asin NULLS FIRST, currency NULLS FIRST, product_minimum_offer_price NULLS FIRST,
  product_num_offers NULLS FIRST, product_num_ratings NULLS FIRST, product_original_price NULLS FIRST,
  product_photo NULLS FIRST, product_price NULLS FIRST, product_star_rating NULLS FIRST,
  product_title NULLS FIRST, product_url NULLS FIRST, sales_volume NULLS FIRST, country NULLS FIRST
LIMIT 5"""

_CHECKED_FIELDS = " UNION ALL ".join(
    [
        f"SELECT {DOC_KEY_COLUMNS}, '{name}' AS field, {field(name)} AS raw, {money(field(name))} AS value FROM k"
        for name in ("product_price", "product_original_price", "product_minimum_offer_price")
    ]
    + [
        f"SELECT {DOC_KEY_COLUMNS}, 'product_star_rating' AS field, {field('product_star_rating')} AS raw, "
        f"{truncated(field('product_star_rating'), 'INTEGER')} AS value FROM k"
    ]
)

UNREADABLE_FIELDS_SQL = f"""WITH k AS ({KNOWN_DISTINCT_ARCHIVE})
SELECT {DOC_KEY_COLUMNS}, field, raw FROM ({_CHECKED_FIELDS}) WHERE raw IS NOT NULL AND value IS NULL"""

FIELD_PRESENCE_SQL = """SELECT country, key AS field, count(*) AS documents,
  count(*) FILTER (WHERE json_type(doc, '$."' || key || '"') <> 'NULL') AS non_null
FROM (SELECT country, doc, unnest(json_keys(doc)) AS key FROM product_archive)
GROUP BY country, key"""

# A merge patch whose members are null removes those keys and leaves every
# other key, null-valued ones included, as it was.
_REMOVAL_PATCH = "{" + ", ".join(f'"{name}": null' for name in OPTIONAL_FIELDS) + "}"

DOCS_WITHOUT_OPTIONAL_FIELDS_SQL = f"""SELECT {DOC_KEY_COLUMNS}, json_merge_patch(doc, '{_REMOVAL_PATCH}')::VARCHAR AS doc
FROM ({DISTINCT_ARCHIVE})"""
