"""What the archive says about searches from run to run: when products were listed, and how their order changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.archive import first_loads
from marketlens.operators.raw_products import field
from marketlens.sources.tables import checkpointed

SEARCH = ["search_id", "country"]


def page_entries(archive: DataFrame) -> DataFrame:
    """Per search, market, run, page and product (null: documents without asin) its first position, and the run's time.

    ``run`` orders the runs of a search in a market: by the first load of their pages, then run_id.
    """
    found = first_loads(archive, ("asin",)).groupBy(*SEARCH, "run_id", "page", field("asin").alias("asin")).agg(
        F.min("position").alias("position"), F.min("loaded_at").alias("loaded_at")
    )
    times = found.groupBy(*SEARCH, "run_id").agg(F.min("loaded_at").alias("time"))
    return found.drop("loaded_at").join(times, [*SEARCH, "run_id"]).select(
        *SEARCH, F.struct("time", "run_id").alias("run"), "page", "asin", "position"
    )


def listing_periods(archive: DataFrame) -> DataFrame:
    """Unbroken periods in which a search listed a product in a market.

    A period ends with the next run that has the page on which the product was last
    seen but doesn't list the product at all. Runs that lack that page say nothing.
    """
    entries = checkpointed(page_entries(archive))
    by_page = Window.partitionBy(*SEARCH, "page").orderBy("run")
    pages = entries.select(*SEARCH, "page", "run").distinct().withColumn("next_with_page", F.lead("run").over(by_page))
    listed = entries.where("asin IS NOT NULL").groupBy(*SEARCH, "asin", "run").agg(F.min("page").alias("page"))
    by_product = Window.partitionBy(*SEARCH, "asin").orderBy("run")
    missed = F.col("next_with_page").isNotNull() & (F.col("next_run").isNull() | (F.col("next_with_page") < F.col("next_run")))
    return (
        listed.join(pages, [*SEARCH, "page", "run"])
        .withColumn("next_run", F.lead("run").over(by_product)).withColumn("missed", missed)
        .withColumn("starts", F.lag("missed", 1, True).over(by_product).cast("int"))
        .withColumn("period", F.sum("starts").over(by_product).cast("int"))
        .groupBy(*SEARCH, "asin", "period").agg(
            F.min("run.time").alias("listed_from"), F.max("run.time").alias("listed_until"),
            F.count("*").alias("runs"), F.max("missed").alias("ended"),
        )
    )


def result_order_change(archive: DataFrame, persistence: float = 0.9) -> DataFrame:
    """How alike the product order of each run and the one before is, from 0 to 1, the first places weighing most.

    Compared are the products on pages that both runs have, each at its first place.
    The result is the rank-biased overlap down to the shorter list's end.
    """
    entries = checkpointed(page_entries(archive))
    runs = entries.select(*SEARCH, "run").distinct().withColumn(
        "previous", F.lag("run").over(Window.partitionBy(*SEARCH).orderBy("run"))
    ).where("previous IS NOT NULL")
    pages = entries.select(*SEARCH, "run", "page").distinct()
    both = runs.join(pages, [*SEARCH, "run"]).join(pages.withColumnRenamed("run", "previous"), [*SEARCH, "previous", "page"])
    products = entries.where("asin IS NOT NULL")
    now = both.join(products, [*SEARCH, "run", "page"]).withColumn("now", F.lit(True))
    before = both.join(products.withColumnRenamed("run", "previous"), [*SEARCH, "previous", "page"]).withColumn("now", F.lit(False))
    pair = [*SEARCH, "run", "previous"]
    places = (
        now.unionByName(before).groupBy(*pair, "now", "asin").agg(F.min(F.struct("page", "position")).alias("first"))
        .withColumn("place", F.row_number().over(Window.partitionBy(*pair, "now").orderBy("first", "asin")))
    )
    depths = places.groupBy(*pair, "asin").agg(
        F.count_if("now").alias("now"), F.count_if(~F.col("now")).alias("before"), F.max("place").alias("depth")
    )
    shared = F.collect_list(F.when((F.col("now") == 1) & (F.col("before") == 1), F.col("depth")))

    def weights(first, last, value):
        """Sum of ``value`` over the depths from first to last, each weighted."""
        depth = F.filter(F.sequence(F.lit(1), last), lambda d: d >= first)
        return F.aggregate(depth, F.lit(0.0), lambda total, d: total + F.pow(F.lit(persistence), d - 1) * value(d))

    total = F.col("places").cast("int")
    agreement = F.aggregate("shared", F.lit(0.0), lambda sum_, depth: sum_ + weights(depth, total, lambda d: 1 / d))
    return (
        depths.groupBy(*pair).agg(F.least(F.sum("now"), F.sum("before")).alias("places"), shared.alias("shared"))
        .where("places > 0")
        .select(
            *SEARCH, "run.run_id", F.col("previous.run_id").alias("previous_run_id"), "places",
            (agreement / weights(F.lit(1), total, lambda d: F.lit(1.0))).alias("similarity"),
        )
    )
