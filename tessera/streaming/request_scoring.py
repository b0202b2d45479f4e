"""Score valuation requests as they arrive.

The saved model is loaded once, before the query starts, and becomes a
column expression; the saved location statistics are static tables joined to
each micro-batch.  A retried request repeats its request_id, so the stream is
de-duplicated on request_id with Structured Streaming's state store.  No
watermark is set: a request arriving days after submission is still scored,
and the state keeps every id seen (one small entry per request, spread over
the state partitions).  The Parquet sink and the checkpoint together give
exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.pricing import (
    TrainedModel,
    load_model,
    load_statistics,
    request_features,
    score_requests,
    train_and_save,
)
from tessera.runtime import new_run_dir
from tessera.sources.readers import read_table_stream


def stream_scores(
    spark: SparkSession,
    base_dir: str,
    trained: TrainedModel,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score every request file available now; returns the scored table."""
    model = load_model(spark, trained.model_dir)
    stats = load_statistics(spark, trained.stats_dir)
    requests = read_table_stream(spark, base_dir, "listing_requests", max_files_per_trigger).dropDuplicates(
        ["request_id"]
    )
    scored = score_requests(request_features(requests, stats), model)
    query = (
        scored.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output_path)


def run_request_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "request_stream")
    trained = train_and_save(spark, base_dir, f"{out}/training")
    return stream_scores(spark, base_dir, trained, f"{out}/scored", f"{out}/checkpoint")
