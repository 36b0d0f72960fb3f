"""Which products searches find together, and how few searches find nearly all of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.archive import asin_of
from marketlens.sources.tables import checkpointed

PAGE = ["run_id", "search_id", "country", "page"]
PRODUCT = ["country", "asin"]


def products_found_together(archive: DataFrame, min_share: float = 0.005, min_pages: int = 5) -> DataFrame:
    """Sets of two or more products that at least ``min_share`` of all pages, and ``min_pages`` pages, hold together.

    Left out are sets to which a product could be added without losing a page. Sets
    grow by one product at a time, in the order of their asins, and at once take in
    every product that all their pages hold. A set that would thereby take in an
    earlier product has been reached from that one already, so each is found once.
    Pages with the same frequent products are counted together throughout.
    """
    found = checkpointed(archive.select(*PAGE, asin_of().alias("asin")).distinct())
    all_pages = found.select(*PAGE).distinct().count()
    enough = max(min_pages, min_share * all_pages - 1e-9)
    products = found.where("asin IS NOT NULL")
    frequent = products.groupBy("asin").count().where(F.col("count") >= enough).select("asin")
    held = products.join(frequent, "asin").groupBy(*PAGE).agg(F.array_sort(F.collect_list("asin")).alias("held"))
    # Products on every page belong to every set.
    everywhere = sorted(r.asin for r in products.groupBy("asin").count().where(F.col("count") == all_pages).collect())
    levels = [archive.sparkSession.createDataFrame([(everywhere, all_pages)], "products array<string>, pages long")]
    pages = checkpointed(held.groupBy("held").agg(F.count("*").alias("n")).select(
        F.array(*map(F.lit, everywhere)).cast("array<string>").alias("products"), F.lit(None).cast("string").alias("last"), "held", "n"
    ))
    while not pages.isEmpty():
        more = F.filter("held", lambda p: (F.col("last").isNull() | (p > F.col("last"))) & ~F.array_contains("products", p))
        grown = pages.select("products", "held", "n", F.explode(more).alias("added"))
        counts = grown.groupBy("products", "added").agg(F.sum("n").alias("pages")).where(F.col("pages") >= enough)
        grown = checkpointed(grown.join(counts, ["products", "added"]))
        common = (
            grown.select("products", "added", "pages", "n", F.explode("held").alias("asin"))
            .groupBy("products", "added", "pages", "asin").agg(F.sum("n").alias("n")).where("n = pages")
            .groupBy("products", "added", "pages").agg(F.array_sort(F.collect_list("asin")).alias("closed"))
            .where(F.forall("closed", lambda p: (p >= F.col("added")) | F.array_contains("products", p)))
        )
        common = checkpointed(common)
        levels.append(common.select(F.col("closed").alias("products"), "pages"))
        pages = checkpointed(
            grown.drop("pages").join(common, ["products", "added"])
            .select(F.col("closed").alias("products"), F.col("added").alias("last"), "held", "n")
        )
    return reduce(DataFrame.unionByName, levels).where((F.size("products") > 1) & (F.col("pages") >= enough)).select(
        "products", "pages", (F.col("pages") / all_pages).alias("share")
    )


def fewest_searches(archive: DataFrame, coverage: float = 0.95, tolerance: float = 1.25) -> DataFrame:
    """Searches, in the order of choice, that together find at least ``coverage`` of all products.

    Each adds so many new products that no other would have added more than
    ``tolerance`` times as many. Many are chosen at once: all searches near the best
    line up, each product goes to the first that finds it, and those still near the
    best by what they got are chosen. The first in line always is.
    """
    left = checkpointed(archive.select("search_id", "country", asin_of().alias("asin")).where("asin IS NOT NULL").distinct())
    total = left.select(*PRODUCT).distinct().count()
    covered, steps, chosen = 0, 0, []
    while total and covered < coverage * total:
        sizes = checkpointed(left.groupBy("search_id").agg(F.count("*").alias("n")))
        needed = sizes.agg(F.max("n")).first()[0] / tolerance
        place = F.struct((-F.col("n")).alias("n"), "search_id").alias("place")
        lined_up = left.join(sizes.where(F.col("n") >= needed), "search_id").select(*PRODUCT, place)

        def gains(searches: DataFrame) -> DataFrame:
            first = searches.groupBy(*PRODUCT).agg(F.min("place").alias("place"))
            return first.groupBy("place").agg(F.count("*").alias("new_products"))

        taken = gains(lined_up).where(F.col("new_products") >= needed).select("place")
        found = checkpointed(lined_up.join(taken, "place", "left_semi"))
        in_turn = Window.orderBy("place").partitionBy(F.lit(len(chosen)))
        turn = checkpointed(gains(found).select(
            (F.row_number().over(in_turn) + steps).alias("step"), "place.search_id", "new_products",
            (F.sum("new_products").over(in_turn) + covered).alias("covered"),
        ))
        chosen.append(turn)
        covered, steps = turn.agg(F.max("covered"), F.max("step")).first()
        left = checkpointed(left.join(found.select(*PRODUCT).distinct(), PRODUCT, "left_anti"))
    if not chosen:
        return archive.sparkSession.createDataFrame([], "step int, search_id long, new_products long, covered_share double")
    return (
        reduce(DataFrame.unionByName, chosen).where((F.col("covered") - F.col("new_products")) / total < coverage)
        .select("step", "search_id", "new_products", (F.col("covered") / total).alias("covered_share"))
    )
