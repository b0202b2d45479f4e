"""Prepare a session for Python workers that read whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tessera.runtime import ship_package

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1000
BYTES_AT_ONCE = 1 << 19


def prepare_text_workers(spark: SparkSession) -> None:
    """Ship the package, and let at most ``TEXTS_AT_ONCE`` rows travel to a worker together.

    Spark's default of 10,000 rows suits numbers; with texts, one batch takes
    tens of MB in both the executor and its workers.  A smaller setting of the
    session is kept.
    """
    ship_package(spark)
    current = int(spark.conf.get(BATCH_SETTING))
    if not 0 < current <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_SETTING, TEXTS_AT_ONCE)


def by_size(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``most`` bytes of text, or one longer text.

    What a worker works out for a text takes many times its size, so a batch of
    long texts would fill it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.cast(pc.binary_length(batch.column(column)), "int64"), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // most, prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
