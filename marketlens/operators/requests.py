"""Saved searches to page requests for the remote search service.

A search asks for ``pages`` pages in each of its markets (NULL markets means
the default three). Each request carries seven text parameters: ``query`` (for
the ``products`` endpoint) or ``category_id`` (for ``category``) holding the
search text unchanged, ``page``, ``country``, and four fixed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.markets import market_rules

ENDPOINT_KEYS = {"products": "query", "category": "category_id"}
DEFAULT_SEARCH_MARKETS = ("US", "BR", "CA")
# Fixed request filters: sort order, condition, prime-only flag, deals filter.
FIXED_PARAMS = (
    ("sort_by", "RELEVANCE"),
    ("product_condition", "ALL"),
    ("is_prime", "false"),
    ("deals_and_discounts", "NONE"),
)


def _accepted(searches: DataFrame) -> DataFrame:
    return searches.where(F.col("endpoint").isin(*ENDPOINT_KEYS) & (F.col("pages") >= 1))


def rejected_searches(searches: DataFrame) -> DataFrame:
    """Searches that yield no requests, with the reason."""
    endpoint_ok = F.coalesce(F.col("endpoint").isin(*ENDPOINT_KEYS), F.lit(False))
    pages_ok = F.coalesce(F.col("pages") >= 1, F.lit(False))
    reason = F.when(~endpoint_ok, "endpoint").otherwise("pages")
    return searches.where(~(endpoint_ok & pages_ok)).select("search_id", "endpoint", "pages", reason.alias("reason"))


def _search_markets(searches: DataFrame, default_markets=DEFAULT_SEARCH_MARKETS) -> DataFrame:
    codes = F.coalesce(F.col("markets"), F.array(*[F.lit(m) for m in default_markets]))
    return searches.select("*", F.explode(F.array_distinct(codes)).alias("country"))


def unknown_market_codes(searches: DataFrame, markets: DataFrame) -> DataFrame:
    """(search, market code) pairs whose code has no markets row."""
    return (
        _search_markets(_accepted(searches))
        .join(market_rules(markets).select("country"), "country", "left_anti")
        .select("search_id", "country")
    )


def request_params(endpoint, query, page, country):
    """The seven-parameter map of one request."""
    first_key = F.when(endpoint == "products", F.lit("query")).otherwise(F.lit("category_id"))
    pairs = [first_key, query, F.lit("page"), page.cast("string"), F.lit("country"), country]
    for key, value in FIXED_PARAMS:
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def build_page_requests(searches: DataFrame, markets: DataFrame, default_markets=DEFAULT_SEARCH_MARKETS) -> DataFrame:
    """One request per accepted search, known market and page 1..pages."""
    known = market_rules(markets).select("country")
    per_market = _search_markets(_accepted(searches), default_markets).join(known, "country")
    paged = per_market.select(
        "search_id", "country", "endpoint", "query", F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page")
    )
    return paged.select(
        "search_id",
        "country",
        F.col("page").cast("int").alias("page"),
        "endpoint",
        request_params(F.col("endpoint"), F.col("query"), F.col("page"), F.col("country")).alias("params"),
    )
