"""Reference SQL (DuckDB) for the final state of the streaming jobs.

A stream over a whole table ends where a batch job over that table ends, so
the deduplication, latest-listing and warehouse streams share the batch jobs'
SQL; the two below have no batch twin.
"""

from marketlens.plans.sql_rules import DISTINCT_FETCHES, FETCH_STATUS, field, truncated

ARCHIVE_RATINGS_SQL = f"""SELECT country, sum(r) AS total_ratings, count(*) AS documents
FROM (SELECT country, {truncated(field('product_num_ratings'), 'BIGINT')} AS r FROM product_archive
      QUALIFY row_number() OVER (PARTITION BY run_id, search_id, country, page, position
                                 ORDER BY loaded_at, doc) = 1)
GROUP BY country"""

_HOUR = "to_timestamp(floor(epoch(fetched_at) / 3600) * 3600)"

HOURLY_FETCH_STATUS_SQL = f"""SELECT country, {_HOUR} AS window_start, count(*) AS fetches,
  count(*) FILTER (WHERE status IN ('ok', 'empty')) AS valid,
  count(*) FILTER (WHERE status NOT IN ('ok', 'empty')) AS invalid
FROM (SELECT *, {FETCH_STATUS} AS status FROM ({DISTINCT_FETCHES}))
WHERE landed_at <= {_HOUR} + INTERVAL 1 HOUR + INTERVAL 14 DAY
GROUP BY 1, 2"""
