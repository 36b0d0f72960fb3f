"""Reference SQL (DuckDB) for the jobs in ``plans.landing``."""

from marketlens.plans.sql_rules import (
    DISTINCT_FETCHES,
    FETCH_STATUS,
    LATEST_PAGES,
    REQUESTS,
    VALID_FETCH,
    unnested,
    utc_day,
)

PAGE_REQUESTS_SQL = f"""SELECT search_id, country, page, endpoint,
  MAP {{(CASE WHEN endpoint = 'products' THEN 'query' ELSE 'category_id' END): query,
       'page': CAST(page AS VARCHAR), 'country': country, 'sort_by': 'RELEVANCE',
       'product_condition': 'ALL', 'is_prime': 'false', 'deals_and_discounts': 'NONE'}} AS params
FROM ({REQUESTS})"""

LATEST_PAGE_VERSIONS_SQL = f"""SELECT search_id, country, page, run_id, fetched_at, status_code, error, body
FROM ({LATEST_PAGES})"""

FETCH_STATUSES_SQL = f"""SELECT search_id, run_id, country, page, fetched_at, {FETCH_STATUS} AS status,
  CASE WHEN {VALID_FETCH} THEN CAST(json_array_length(body, '$.data.products') AS INTEGER) END AS product_count
FROM ({DISTINCT_FETCHES})"""

VALID_FETCH_PRODUCTS_SQL = unnested(DISTINCT_FETCHES, "search_id, run_id, country, page, fetched_at")

LATEST_PAGE_PRODUCT_LINES_SQL = f"""SELECT search_id, country, page, position, doc AS line
FROM ({unnested(LATEST_PAGES, "search_id, country, page")})"""

ARCHIVED_PRODUCTS_SQL = f"""SELECT run_id, search_id, country, page, fetched_at, position, doc
FROM ({unnested(DISTINCT_FETCHES, "run_id, search_id, country, page, fetched_at")})"""

DAILY_FETCH_HEALTH_SQL = f"""SELECT country, {utc_day('fetched_at')} AS day, count(*) AS fetches,
  count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'empty') AS empty,
  count(*) FILTER (WHERE status = 'no_data') AS no_data, count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status = 'malformed') AS malformed
FROM (SELECT *, {FETCH_STATUS} AS status FROM ({DISTINCT_FETCHES})) GROUP BY 1, 2"""

RUN_PAGE_SUMMARY_SQL = f"""WITH f AS ({DISTINCT_FETCHES}),
latest AS (SELECT * FROM f QUALIFY row_number() OVER (
  PARTITION BY run_id, search_id, country, page ORDER BY fetched_at DESC) = 1),
pages AS (SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE {VALID_FETCH}) AS valid_pages
          FROM latest GROUP BY run_id),
fetches AS (SELECT run_id, count(*) AS fetches FROM f GROUP BY run_id)
SELECT r.run_id, r.state, r.finished_at, COALESCE(fetches, 0) AS fetches, COALESCE(pages, 0) AS pages,
  COALESCE(valid_pages, 0) AS valid_pages, COALESCE(pages, 0) - COALESCE(valid_pages, 0) AS invalid_pages
FROM load_runs r LEFT JOIN fetches USING (run_id) LEFT JOIN pages USING (run_id)"""

PAGES_TO_REFETCH_SQL = f"""SELECT q.search_id, q.country, q.page,
  CASE WHEN l.search_id IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM ({REQUESTS}) q LEFT JOIN ({LATEST_PAGES}) l
  ON q.search_id = l.search_id AND q.country = l.country AND q.page = l.page
WHERE l.search_id IS NULL OR NOT COALESCE({VALID_FETCH.replace('status_code', 'l.status_code').replace('body', 'l.body')}, FALSE)"""

STALE_PAGES_SQL = f"""SELECT search_id, country, page, max(fetched_at) AS latest_fetched_at
FROM search_responses l
WHERE NOT EXISTS (SELECT 1 FROM ({REQUESTS}) q
                  WHERE q.search_id = l.search_id AND q.country = l.country AND q.page = l.page)
GROUP BY 1, 2, 3"""

_HOUR = "to_timestamp(floor(epoch(fetched_at) / 3600) * 3600)"
_DELAYS = f"""SELECT DISTINCT search_id, run_id, country, page, fetched_at, landed_at,
  {_HOUR} AS window_start,
  (epoch_us(landed_at) - epoch_us(fetched_at)) AS delay_us,
  landed_at > {_HOUR} + INTERVAL 1 HOUR + INTERVAL 14 DAY AS too_late
FROM search_responses"""

LATE_LANDED_FETCHES_SQL = f"""SELECT search_id, run_id, country, page, fetched_at, landed_at, window_start,
  delay_us / 86400000000.0 AS days_late
FROM ({_DELAYS}) WHERE too_late"""

LANDING_DELAY_SQL = f"""SELECT country, {utc_day('fetched_at')} AS day, count(*) AS fetches,
  avg(delay_us) / 1000000.0 AS mean_delay_seconds, max(delay_us) / 1000000.0 AS max_delay_seconds,
  count(*) FILTER (WHERE too_late) AS too_late
FROM ({_DELAYS}) GROUP BY 1, 2"""
