"""Reference SQL (DuckDB) for the jobs in ``plans.etl``."""

from marketlens.plans.sql_rules import CLEAN_SELECT, LATEST_PAGES, MONEY, TITLE_RULE, unnested

LOADED_WAREHOUSE_SQL = f"""SELECT {CLEAN_SELECT}
FROM (SELECT p.*, m.currency_symbol, m.required_prefix, m.decimal_mark
      FROM ({unnested(LATEST_PAGES, "search_id, run_id, country, page, fetched_at")}) p
      JOIN markets m USING (country))
WHERE {TITLE_RULE}"""

REFRESHED_MIN_PRICE_BY_PREFIX_SQL = f"""SELECT substring(product_title, 1, 15) AS title_prefix,
  min(COALESCE(CAST(round(product_price, 2) AS {MONEY}), CAST(0 AS {MONEY}))) AS min_price
FROM ({LOADED_WAREHOUSE_SQL}) GROUP BY 1"""

REBUILT_WAREHOUSE_SQL = f"""SELECT {CLEAN_SELECT}
FROM (SELECT a.*, m.currency_symbol, m.required_prefix, m.decimal_mark
      FROM (SELECT DISTINCT a.run_id, a.search_id, a.country, a.page, a.position, a.loaded_at, a.doc
            FROM product_archive a
            JOIN (SELECT search_id, country, page, loaded_at, run_id FROM product_archive
                  QUALIFY row_number() OVER (PARTITION BY search_id, country, page
                                             ORDER BY loaded_at DESC, run_id DESC) = 1) b
              ON a.search_id = b.search_id AND a.country = b.country AND a.page = b.page
             AND a.loaded_at = b.loaded_at AND a.run_id = b.run_id) a
      JOIN markets m USING (country))
WHERE {TITLE_RULE}"""
