"""Keep the listing snapshot current from a stream of scraped rows.

Each micro-batch is merged into the versioned snapshot table with the same
latest-scrape rule as the batch job.  The merge is keyed by the micro-batch
id, and Structured Streaming's checkpoint records which batches finished, so
after a stop the query resumes where it was: a batch that was merged but not
yet marked done is skipped when replayed, and nothing is lost.  No watermark
is used, so a late row is never dropped; it simply loses to a newer scrape of
the same ad if one is already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.housing import latest_scrape
from tessera.runtime import new_run_dir
from tessera.sources.readers import read_table_stream
from tessera.sources.store import VersionedTable


def stream_snapshot(
    spark: SparkSession,
    base_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every listing file available now into the snapshot at ``table_path``."""
    table = VersionedTable(spark, table_path, latest_scrape)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Batch numbers start anew with every checkpoint, so the name holds both.
        table.merge(batch, f"{checkpoint_path}#{batch_id}", latest_scrape)

    query = (
        read_table_stream(spark, base_dir, "listings", max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()


def run_snapshot_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "listing_snapshot_stream")
    return stream_snapshot(spark, base_dir, f"{out}/snapshot", f"{out}/checkpoint")
