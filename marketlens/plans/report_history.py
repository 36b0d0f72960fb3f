"""Both reports as they stood at the end of every past month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.text import title_prefix
from marketlens.operators.archive import utc_day
from marketlens.operators.markets import attach_market
from marketlens.operators.models import zero_filled_cents
from marketlens.operators.raw_products import count_value, field, money_columns, parsed_distinct_rows, title_rule
from marketlens.plans.common import Inputs

PAGE = ["search_id", "country", "page"]
FIELDS = ("product_title", "product_price", "product_num_ratings")


def report_history(archive: DataFrame, markets: DataFrame) -> DataFrame:
    """(month, report, label, value) of the reports on the warehouse as of the end of each month with loads.

    A page's last batch of a month counts until the month in which the page is loaded
    again. So each batch is read and summed once, together with those that count
    for the same months, and only the sums are repeated for every month.
    """
    month = F.trunc(utc_day("loaded_at"), "month")
    batches = archive.groupBy(*PAGE, month.alias("month")).agg(F.max(F.struct("loaded_at", "run_id")).alias("b"))
    months = archive.select(month.alias("month")).distinct()
    last = months.agg(F.max("month")).first()[0]
    next_load = F.lead("month").over(Window.partitionBy(*PAGE).orderBy("month"))
    counted = batches.select(
        *PAGE, "b.loaded_at", "b.run_id", F.col("month").alias("since"),
        F.coalesce(F.add_months(next_load, -1), F.lit(last).cast("date")).alias("until"),
    )
    rows = parsed_distinct_rows(archive, fields=FIELDS).join(counted, [*PAGE, "loaded_at", "run_id"])
    listings = attach_market(rows, markets).where(title_rule(field("product_title"), F.col("required_prefix")))
    listings = listings.select(
        "since", "until", "country", title_prefix(field("product_title")).alias("prefix"),
        count_value(field("product_num_ratings")).cast("long").alias("ratings"),
        zero_filled_cents(money_columns()[0]).alias("price"),
    )

    def over_time(report: str, label: str, value: str, combine) -> DataFrame:
        sums = listings.groupBy("since", "until", F.col(label).alias("label")).agg(combine(value).alias("value"))
        monthly = sums.withColumn("month", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))))
        return monthly.join(months, "month", "left_semi").groupBy("month", F.lit(report).alias("report"), "label").agg(
            combine("value").cast("decimal(38,6)").alias("value")
        )

    return over_time("total_ratings", "country", "ratings", F.sum).unionByName(over_time("min_price", "prefix", "price", F.min))


def report_history_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reports for every past month; the warehouse is neither read nor written."""
    t = Inputs(spark, tables_dir)
    return report_history(t.product_archive, t.markets)
