"""Column layouts shared by the jobs."""

from __future__ import annotations

MONEY = "decimal(20,6)"

# Raw product keys the cleaned warehouse row keeps, in warehouse column order.
PRODUCT_FIELDS = (
    "asin",
    "currency",
    "product_minimum_offer_price",
    "product_num_offers",
    "product_num_ratings",
    "product_original_price",
    "product_photo",
    "product_price",
    "product_star_rating",
    "product_title",
    "product_url",
    "sales_volume",
)

MONEY_FIELDS = ("product_price", "product_original_price", "product_minimum_offer_price")

# Optional display fields removed from raw products before loading.
OPTIONAL_FIELDS = (
    "is_best_seller",
    "is_editors_choice",
    "is_prime",
    "product_badge",
    "climate_pledge_friendly",
    "product_availability",
    "delivery",
    "has_variations",
    "coupon_text",
    "book_format",
    "product_byline",
)

# Cleaned warehouse rows: name and Spark SQL type, in table order.
CLEAN_COLUMNS = (
    ("asin", "string"),
    ("currency", "string"),
    ("product_minimum_offer_price", MONEY),
    ("product_num_offers", "bigint"),
    ("product_num_ratings", "bigint"),
    ("product_original_price", MONEY),
    ("product_photo", "string"),
    ("product_price", MONEY),
    ("product_star_rating", "int"),
    ("product_title", "string"),
    ("product_url", "string"),
    ("sales_volume", "string"),
    ("country", "string"),
)

# Staging layer: warehouse column -> staged name, in staging order.
STAGING_RENAMES = (
    ("asin", "product_id"),
    ("currency", "currency"),
    ("product_minimum_offer_price", "min_offer_price"),
    ("product_num_offers", "num_offers"),
    ("product_num_ratings", "num_ratings"),
    ("product_original_price", "original_price"),
    ("product_photo", "photo_url"),
    ("product_price", "price"),
    ("product_star_rating", "star_rating"),
    ("product_title", "title"),
    ("product_url", "product_url"),
    ("sales_volume", "sales_volume"),
    ("country", "country"),
)

# Enriched layer: name and type, in layer order.
ENRICHED_COLUMNS = (
    ("product_id", "string"),
    ("currency", "string"),
    ("min_offer_price", MONEY),
    ("num_offers", "bigint"),
    ("num_ratings", "bigint"),
    ("original_price", MONEY),
    ("price", MONEY),
    ("price_gap", MONEY),
    ("title", "string"),
    ("photo_url", "string"),
    ("star_rating", "int"),
    ("product_url", "string"),
    ("sales_volume", "string"),
    ("country", "string"),
)

# Identity of one archived document row (exact copies share it).
ARCHIVE_ROW_KEY = ("run_id", "search_id", "country", "page", "position", "loaded_at")
# Identity of one archived document regardless of retries.
ARCHIVE_DOC_KEY = ("run_id", "search_id", "country", "page", "position")
# Identity of one landed fetch (exact copies share it).
FETCH_KEY = ("search_id", "run_id", "country", "page", "fetched_at")
# Identity of one requested page.
PAGE_KEY = ("search_id", "country", "page")

MARKET_RULES = ("currency_symbol", "default_currency", "required_prefix", "decimal_mark")


def ddl(columns) -> str:
    """Spark DDL string for a ((name, type), ...) layout."""
    return ", ".join(f"{name} {typ}" for name, typ in columns)


def names(columns) -> list[str]:
    return [name for name, _ in columns]
