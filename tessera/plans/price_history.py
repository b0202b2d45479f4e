"""Price history of every ad: each asking price with the time it held.

The stored history has one row per period, a run of neighbouring scrapes with
the same price, and keeps the times of its scrapes.  New scrapes are merged in
as periods of one scrape each.  Periods are then cut anew from all their scrape
times, so a late scrape splits, joins or extends the periods around it, and one
that is known already changes nothing.  The result doesn't depend on how
scrapes are ordered, split into batches or repeated.

An ad has at most one scrape per scrape time, which bounds the windows below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.listing_fields import price_value
from tessera.runtime import new_run_dir
from tessera.sources.readers import read_table
from tessera.sources.store import VersionedTable


def scraped_prices(listings: DataFrame) -> DataFrame:
    """Each scraped row as a period of its own: ``listing_id, price, scraped``."""
    return listings.select("listing_id", price_value(F.col("price")).alias("price"), F.array("scraped_at").alias("scraped"))


def join_periods(periods: DataFrame) -> DataFrame:
    """Cut periods anew from all scrape times; neighbours with the same price (or none) form one."""
    scrapes = periods.select("listing_id", "price", F.explode("scraped").alias("scraped_at"))
    # Copies of a scrape count once; should they disagree, the higher price stands.
    scrapes = scrapes.groupBy("listing_id", "scraped_at").agg(F.max("price").alias("price"))
    in_time = Window.partitionBy("listing_id").orderBy("scraped_at")
    changed = ~F.col("price").eqNullSafe(F.lag("price").over(in_time))
    runs = scrapes.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(in_time))
    return runs.groupBy("listing_id", "_run").agg(
        F.max("price").alias("price"), F.sort_array(F.collect_list("scraped_at")).alias("scraped")
    ).drop("_run")


def merge_scrapes(spark: SparkSession, listings: DataFrame, table_path: str, batch_id: str) -> DataFrame:
    """Merge raw scraped rows into the history stored at ``table_path``; returns its periods."""
    table = VersionedTable(spark, table_path, join_periods)
    table.merge(scraped_prices(listings), batch_id, join_periods)
    return table.read()


def price_history(periods: DataFrame) -> DataFrame:
    """Numbered periods with the time each price held and its change from the one before."""
    in_time = Window.partitionBy("listing_id").orderBy("valid_from")
    dated = periods.select("listing_id", "price", F.get("scraped", F.lit(0)).alias("valid_from"),
                           F.size("scraped").cast("long").alias("scrapes"))
    return dated.select(
        "listing_id",
        F.row_number().over(in_time).alias("period_no"),
        "price",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        "scrapes",
        (F.col("price") - F.lag("price").over(in_time)).alias("change"),
    )


def run_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    path = new_run_dir(spark, "listing_price_history") + "/periods"
    return price_history(merge_scrapes(spark, read_table(spark, base_dir, "listings"), path, "listings-initial"))
