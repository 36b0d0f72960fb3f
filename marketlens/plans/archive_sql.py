"""Reference SQL (DuckDB) for the jobs in ``plans.archive``."""

from marketlens.plans.sql_rules import (
    DISTINCT_FETCHES,
    OBSERVATIONS,
    field,
    money,
    money_with_option,
    unnested,
    utc_day,
)

DEDUPLICATED_ARCHIVE_SQL = """SELECT run_id, search_id, country, page, position, loaded_at, doc FROM product_archive
QUALIFY row_number() OVER (PARTITION BY run_id, search_id, country, page, position ORDER BY loaded_at, doc) = 1"""

LOAD_COUNTS_SQL = """SELECT run_id, country, count(*) AS documents,
  count(DISTINCT (search_id, page, loaded_at)) AS batches
FROM product_archive GROUP BY 1, 2"""

DAILY_COUNTS_SQL = f"""SELECT country, {utc_day('loaded_at')} AS day, count(*) AS documents,
  count(DISTINCT {field('asin')}) AS products
FROM product_archive GROUP BY 1, 2"""

COVERAGE_SQL = f"""SELECT search_id, country, count(DISTINCT {field('asin')}) AS products,
  count(DISTINCT run_id) AS runs, count(DISTINCT page) AS pages, count(*) AS documents
FROM product_archive GROUP BY 1, 2"""

POSITION_DRIFT_SQL = f"""SELECT search_id, country, asin, count(DISTINCT run_id) AS runs,
  min({{'page': page, 'position': position}}).page AS best_page,
  min({{'page': page, 'position': position}}).position AS best_position,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT *, {field('asin')} AS asin FROM product_archive) WHERE asin IS NOT NULL GROUP BY 1, 2, 3"""

LATEST_OBSERVATIONS_SQL = f"""SELECT asin, country, loaded_at, run_id, product_title, price FROM ({OBSERVATIONS})
QUALIFY row_number() OVER (PARTITION BY asin, country
  ORDER BY loaded_at DESC, run_id DESC, search_id, page, position) = 1"""

PRICE_VERSIONS_SQL = f"""WITH o AS (
  SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn FROM ({OBSERVATIONS})
  WINDOW w AS (PARTITION BY asin, country ORDER BY loaded_at, run_id, search_id, page, position)),
v AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM price)
SELECT asin, country,
  CAST(row_number() OVER w AS INTEGER) AS seq, loaded_at AS valid_from,
  lead(loaded_at) OVER w AS valid_to, price
FROM v WINDOW w AS (PARTITION BY asin, country ORDER BY loaded_at, run_id, search_id, page, position)"""

PRICE_DROPS_SQL = f"""SELECT asin, country, loaded_at, run_id, search_id, page, position,
  prev AS previous_price, price, CAST((prev - price) / prev * 100 AS DOUBLE) AS drop_pct
FROM (SELECT *, lag(price) OVER (PARTITION BY asin, country
        ORDER BY loaded_at, run_id, search_id, page, position) AS prev FROM ({OBSERVATIONS}))
WHERE price > 0 AND prev > 0 AND price <= prev * 0.9"""

_LANDING_UPDATES = f"""SELECT {field('asin')} AS asin, country, fetched_at AS observed_at,
  {field('product_title')} AS product_title, {money(field('product_price'))} AS price, 'landing' AS source
FROM ({unnested(DISTINCT_FETCHES, "search_id, run_id, country, page, fetched_at")}) u
  JOIN markets m USING (country)
WHERE {field('asin')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {field('asin')}, country
  ORDER BY fetched_at DESC, search_id, page, position) = 1"""

MERGED_SNAPSHOT_SQL = f"""WITH b AS (SELECT asin, country, loaded_at AS observed_at, product_title, price,
  'archive' AS source FROM ({LATEST_OBSERVATIONS_SQL})),
u AS ({_LANDING_UPDATES})
SELECT COALESCE(u.asin, b.asin) AS asin, COALESCE(u.country, b.country) AS country,
  CASE WHEN b.asin IS NULL OR u.observed_at > b.observed_at THEN u.observed_at ELSE b.observed_at END AS observed_at,
  CASE WHEN b.asin IS NULL OR u.observed_at > b.observed_at THEN u.product_title ELSE b.product_title END AS product_title,
  CASE WHEN b.asin IS NULL OR u.observed_at > b.observed_at THEN u.price ELSE b.price END AS price,
  CASE WHEN b.asin IS NULL OR u.observed_at > b.observed_at THEN u.source ELSE b.source END AS source
FROM b FULL OUTER JOIN u ON b.asin = u.asin AND b.country = u.country"""

_PRICED = f"""SELECT asin, country, loaded_at, price FROM (
  SELECT {field('asin')} AS asin, country, loaded_at, {money_with_option(field('product_price'))} AS price
  FROM ({DEDUPLICATED_ARCHIVE_SQL}) JOIN markets USING (country)) WHERE asin IS NOT NULL AND price > 0"""

MONTHLY_PRICE_CHANGES_SQL = f"""WITH p AS (
  SELECT country, asin, CAST(date_trunc('month', {utc_day('loaded_at')}) AS DATE) AS month, avg(CAST(price AS DOUBLE)) AS price
  FROM ({_PRICED}) GROUP BY ALL),
m AS (SELECT country, month, (SELECT max(e.month) FROM p e WHERE e.country = p.country AND e.month < p.month) AS previous_month
      FROM p GROUP BY country, month)
SELECT m.country, m.month, m.previous_month, count(*) AS products, exp(avg(ln(p.price / q.price))) AS price_change
FROM m JOIN p USING (country, month)
JOIN p q ON q.country = m.country AND q.month = m.previous_month AND q.asin = p.asin GROUP BY 1, 2, 3"""

# Both sums are taken over distances from the product's means.
PRICE_TRENDS_SQL = f"""WITH o AS (
  SELECT asin, country, CAST(price AS DOUBLE) AS price, epoch_us(loaded_at) AS us,
    min(epoch_us(loaded_at)) OVER (PARTITION BY asin, country) AS first_us FROM ({_PRICED})),
d AS (SELECT asin, country, price - avg(price) OVER w AS p, (us - first_us) / 86400e6 - avg((us - first_us) / 86400e6) OVER w AS t
      FROM o WINDOW w AS (PARTITION BY asin, country))
SELECT asin, country, count(*) AS observations, sum(p * t) / sum(t * t) AS change_per_day
FROM d GROUP BY 1, 2 HAVING min(t) < max(t)"""

LISTING_PERIODS_SQL = f"""WITH a AS (
  SELECT search_id, country, run_id, page, loaded_at, {field('asin')} AS asin FROM ({DEDUPLICATED_ARCHIVE_SQL})),
r AS (SELECT search_id, country, run_id, row_number() OVER (PARTITION BY search_id, country ORDER BY min(loaded_at), run_id) AS n,
        min(loaded_at) AS t FROM a GROUP BY search_id, country, run_id),
l AS (SELECT search_id, country, asin, n, t, min(page) AS page, lead(n) OVER (PARTITION BY search_id, country, asin ORDER BY n) AS next
      FROM a JOIN r USING (search_id, country, run_id) WHERE asin IS NOT NULL GROUP BY search_id, country, asin, n, t),
p AS (SELECT DISTINCT search_id, country, page, n FROM a JOIN r USING (search_id, country, run_id)),
e AS (SELECT *, EXISTS (SELECT 1 FROM p WHERE p.search_id = l.search_id AND p.country = l.country AND p.page = l.page
                          AND p.n > l.n AND p.n < COALESCE(l.next, 1000000000)) AS missed FROM l),
g AS (SELECT *, 1 + COALESCE(sum(CAST(missed AS INTEGER)) OVER (PARTITION BY search_id, country, asin ORDER BY n
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS period FROM e)
SELECT search_id, country, asin, CAST(period AS INTEGER) AS period, min(t) AS listed_from, max(t) AS listed_until,
  count(*) AS runs, bool_or(missed) AS ended
FROM g GROUP BY search_id, country, asin, period"""
