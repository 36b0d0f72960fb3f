"""Reference SQL (DuckDB) for the jobs in ``plans.warehouse``."""

from marketlens.plans.sql_rules import ENRICHED, MONEY, STAGED, cents, float_money

STAGED_LISTINGS_SQL = STAGED

ENRICHED_LISTINGS_SQL = ENRICHED

DEFAULTED_CURRENCY_SQL = """SELECT w.asin AS product_id, w.country, COALESCE(w.currency, m.default_currency) AS currency
FROM warehouse_listings w LEFT JOIN markets m ON w.country = m.country"""

ROUNDED_PRICES_SQL = f"""SELECT asin AS product_id, country,
  COALESCE({cents(float_money('product_price'))}, CAST(0 AS {MONEY})) AS price,
  COALESCE({cents(float_money('product_minimum_offer_price'))}, CAST(0 AS {MONEY})) AS min_offer_price,
  {float_money('product_original_price')} AS original_price
FROM warehouse_listings"""

PRICE_GAPS_SQL = f"""SELECT product_id, country, o AS original_price, p AS price,
  CASE WHEN o = 0 OR p = 0 THEN o ELSE {cents('o - p')} END AS price_gap
FROM (SELECT asin AS product_id, country, {float_money('product_original_price')} AS o,
             {float_money('product_price')} AS p FROM warehouse_listings)"""

RATINGS_BY_COUNTRY_SQL = """SELECT country, CAST(sum(CAST(product_num_ratings AS BIGINT)) AS BIGINT) AS total_ratings
FROM warehouse_listings GROUP BY country"""

RATINGS_SHARE_SQL = f"""SELECT country, total_ratings,
  CAST(total_ratings AS DOUBLE) / sum(total_ratings) OVER () AS share
FROM ({RATINGS_BY_COUNTRY_SQL})"""

MIN_PRICE_BY_TITLE_PREFIX_SQL = f"""SELECT substring(title, 1, 15) AS title_prefix, min(price) AS min_price
FROM ({ENRICHED}) GROUP BY 1"""

MIN_PRICE_BY_PREFIX_AND_CURRENCY_SQL = f"""SELECT substring(title, 1, 15) AS title_prefix, currency,
  min(price) FILTER (WHERE price > 0) AS min_price
FROM ({ENRICHED}) GROUP BY 1, 2"""

# Groups prefixes equal after removing accents and lower-casing; on the Latin
# text of the listings this is what the root collation ignoring case and
# accents decides, while spaces and no-break spaces stay distinct.
MIN_PRICE_BY_FOLDED_PREFIX_SQL = f"""SELECT min(p) AS title_prefix, min(price) AS min_price
FROM (SELECT substring(title, 1, 15) AS p, price FROM ({ENRICHED}))
GROUP BY lower(strip_accents(p))"""

TITLE_PREFIX_SPREAD_SQL = f"""SELECT substring(title, 1, 15) AS title_prefix, country, count(*) AS listings,
  min(price) AS min_price, max(price) AS max_price, avg(CAST(price AS DOUBLE)) AS avg_price
FROM ({ENRICHED}) GROUP BY 1, 2"""

RATINGS_DENSE_RANK_SQL = """SELECT country, product_id, num_ratings,
  CAST(dense_rank() OVER (PARTITION BY country ORDER BY num_ratings DESC) AS INTEGER) AS rank
FROM (SELECT country, asin AS product_id, max(CAST(product_num_ratings AS BIGINT)) AS num_ratings
      FROM warehouse_listings GROUP BY 1, 2)
WHERE num_ratings IS NOT NULL"""

STAR_RATING_COUNTS_SQL = """SELECT country, product_star_rating AS star_rating, count(*) AS listings
FROM warehouse_listings GROUP BY 1, 2"""

CURRENCY_MISMATCHES_SQL = """SELECT w.country, w.currency, count(*) AS listings
FROM warehouse_listings w JOIN markets m ON w.country = m.country
WHERE m.default_currency IS NOT NULL AND w.currency IS NOT NULL AND w.currency <> m.default_currency
GROUP BY 1, 2"""

REPEATED_LISTINGS_SQL = """SELECT asin, country, sum(n) AS appearances, sum(n) - count(*) AS exact_repeats
FROM (SELECT *, count(*) AS n FROM warehouse_listings GROUP BY ALL)
GROUP BY asin, country HAVING sum(n) > 1"""

LOWEST_OFFER_PER_PREFIX_SQL = f"""SELECT title_prefix, product_id, country, currency, price FROM (
  SELECT substring(title, 1, 15) AS title_prefix, product_id, country, currency, price,
    row_number() OVER (PARTITION BY substring(title, 1, 15)
                       ORDER BY price, product_id, country, currency NULLS FIRST) AS rn
  FROM ({ENRICHED}) WHERE title IS NOT NULL)
WHERE rn = 1"""

TOP_PRICE_GAPS_SQL = f"""SELECT country, CAST(rank AS INTEGER) AS rank, product_id, price_gap FROM (
  SELECT country, product_id, price_gap,
    row_number() OVER (PARTITION BY country ORDER BY price_gap DESC, product_id) AS rank
  FROM (SELECT country, product_id, max(price_gap) AS price_gap FROM ({ENRICHED})
        WHERE price_gap IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

CROSS_MARKET_LOWEST_PRICES_SQL = f"""SELECT product_id, country, currency, min_price, markets FROM (
  SELECT product_id, country, min(currency) AS currency, min(price) FILTER (WHERE price > 0) AS min_price,
    count(*) OVER (PARTITION BY product_id) AS markets
  FROM ({ENRICHED}) GROUP BY product_id, country)
WHERE markets >= 2"""

WAREHOUSE_ROWS_SQL = "SELECT * FROM warehouse_listings"

VIEW_ROW_COUNTS_SQL = f"""SELECT 'stg_produtos' AS view_name, count(*) AS rows FROM warehouse_listings
UNION ALL SELECT 'int_produtos', count(*) FROM warehouse_listings
UNION ALL SELECT 'mts_avaliacoes_paises', count(DISTINCT country) FROM warehouse_listings
UNION ALL SELECT 'mts_menor_preco_iphone', count(*) FROM ({MIN_PRICE_BY_TITLE_PREFIX_SQL})"""

TOTALS_AT_ALL_LEVELS_SQL = f"""SELECT grouping(country) = 0 AS by_country, grouping(currency) = 0 AS by_currency,
  grouping(star_rating) = 0 AS by_stars, country, currency, star_rating, count(*) AS listings,
  count(DISTINCT product_id) AS products, CAST(sum(num_ratings) AS BIGINT) AS total_ratings
FROM ({ENRICHED}) GROUP BY CUBE (country, currency, star_rating)"""

SUSPICIOUS_PRICES_SQL = f"""WITH l AS (
  SELECT country, substring(title, 1, 15) AS title_prefix, product_id, price FROM ({ENRICHED}) WHERE price > 0 AND title IS NOT NULL),
m AS (SELECT *, CAST(median(CAST(price AS DOUBLE)) OVER (PARTITION BY country, title_prefix) AS {MONEY}) AS median_price FROM l),
d AS (SELECT *, CAST(median(CAST(abs(price - median_price) AS DOUBLE)) OVER (PARTITION BY country, title_prefix) AS {MONEY}) AS usual_distance FROM m)
SELECT * FROM d WHERE abs(price - median_price) > 5 * usual_distance"""
