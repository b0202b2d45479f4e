"""Keep daily figures of the valuation service per city current as requests arrive.

Requests are priced with the saved model.  A retry repeats its request_id, so
the stream is de-duplicated on it in Structured Streaming's state store, with no
watermark: a request counts in the day it was submitted, however late it comes.

Each micro-batch is reduced to sums per day and city, and only these are merged
into the stored figures.  The merge is keyed by the micro-batch, so a batch that
was stored but not yet marked done is not added again after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import trim_ws
from tessera.operators.linalg import predict_expr
from tessera.plans.pricing import TrainedModel, load_model, load_statistics, request_features, train_and_save
from tessera.runtime import new_run_dir
from tessera.sources.readers import read_table_stream
from tessera.sources.store import VersionedTable


def demand_sums(priced: DataFrame) -> DataFrame:
    """Priced requests as rows of the stored figures, one each."""
    estimate = F.col("price_estimate")
    return priced.select(
        F.to_date("submitted_at").alias("day"),
        trim_ws(F.col("city")).alias("city"),
        F.lit(1).cast("long").alias("requests"),
        estimate.isNotNull().cast("long").alias("priced"),
        F.coalesce(estimate, F.lit(0.0)).alias("estimate_sum"),
    )


def add_up(sums: DataFrame) -> DataFrame:
    """One row per day and city; requests without a city are a group of their own."""
    return sums.groupBy("day", "city").agg(*[F.sum(c).alias(c) for c in ("requests", "priced", "estimate_sum")])


def daily_demand(sums: DataFrame) -> DataFrame:
    return sums.select(
        "day",
        "city",
        "requests",
        (F.col("requests") - F.col("priced")).alias("unpriced"),
        F.try_divide("estimate_sum", "priced").alias("mean_estimate"),
    )


def stream_demand(
    spark: SparkSession,
    base_dir: str,
    trained: TrainedModel,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add every request file available now to the figures at ``table_path``; returns the figures."""
    model = load_model(spark, trained.model_dir)
    stats = load_statistics(spark, trained.stats_dir)
    requests = read_table_stream(spark, base_dir, "listing_requests", max_files_per_trigger).dropDuplicates(["request_id"])
    features = request_features(requests, stats, carry=["submitted_at", "city"])
    priced = features.select("submitted_at", "city", predict_expr(model).alias("price_estimate"))
    table = VersionedTable(spark, table_path, add_up)

    def update(batch: DataFrame, batch_id: int) -> None:
        if not table.merge(batch, f"{checkpoint_path}#{batch_id}", add_up):
            # Added before a stop: only the ids seen have to reach the state store again.
            batch.write.format("noop").mode("overwrite").save()

    query = (
        demand_sums(priced)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return daily_demand(table.read())


def run_demand_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "request_demand")
    trained = train_and_save(spark, base_dir, f"{out}/training")
    return stream_demand(spark, base_dir, trained, f"{out}/demand", f"{out}/checkpoint")
