"""Writing result tables, and a versioned Parquet table that supports upserts.

``VersionedTable`` keeps its rows in a few Parquet folders ("parts").  A merge
writes only its batch as a new part, and folds older parts into it as long as
they are not much larger.  So the parts stay few, and a row is rewritten about
as often as the table doubles, not once per batch.  Reading collapses the rows
of all parts.

A commit record per version names its batch and the parts that are current.  A
version counts only once that record exists, so a job stopped half-way through
a merge leaves the table at its previous version.  A batch named in any record
is not applied again.

Nothing is ever deleted or overwritten: old versions stay readable until an
operator of the storage decides to expire them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "version long, batch string, parts array<struct<folder: string, rows: long>>"
# An older part is folded into a new one that has at least this share of its rows.
FOLD_SHARE = 0.5


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a reader over the written files.

    Rows of one ``partition_by`` folder are brought together first, so that there
    is about one file a folder, not one for every task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A Parquet table updated by merging batches into a new committed version.

    ``resolve`` collapses rows of the same key.  It must give the same result
    whether applied to all rows at once or part by part.
    """

    def __init__(self, spark: SparkSession, path: str, resolve: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._resolve = resolve

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.path}/_commits/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)  # nothing has been committed yet

    def _current(self) -> tuple[int, list[tuple[str, int]]]:
        """The latest version and its parts, oldest first."""
        last = self._commits().orderBy(F.desc("version")).first()
        return (last.version, [(p.folder, p.rows) for p in last.parts]) if last else (0, [])

    def current_version(self) -> int:
        return self._current()[0]

    def _read_parts(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame | None:
        _, parts = self._current()
        if not parts:
            return None
        rows = self._read_parts([folder for folder, _ in parts])
        if len(parts) == 1:
            return rows
        if self._resolve is None:
            raise ValueError("the table has several parts; name the function that collapses their rows")
        return self._resolve(rows)

    def _write_part(self, rows: DataFrame, version: int) -> tuple[str, int]:
        folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{folder}")
        return folder, self._read_parts([folder]).count()

    def merge(self, batch: DataFrame, batch_id: str, resolve: Callable[[DataFrame], DataFrame]) -> bool:
        """Merge ``batch`` into the table; ``resolve`` collapses old and new rows.

        Returns False, and writes nothing, when ``batch_id`` was applied before.
        """
        self._resolve = resolve
        if not self._commits().filter(F.col("batch") == batch_id).isEmpty():
            return False
        version, parts = self._current()
        version += 1
        new = self._write_part(resolve(batch), version)
        folded, rows = [new[0]], new[1]
        while parts and rows >= FOLD_SHARE * parts[-1][1]:
            folder, count = parts.pop()
            folded.append(folder)
            rows += count
        if len(folded) > 1:
            new = self._write_part(resolve(self._read_parts(folded)), version)
        record = self.spark.createDataFrame([(version, batch_id, [*parts, new])], _COMMIT_SCHEMA)
        record.coalesce(1).write.json(f"{self.path}/_commits/c{version:08d}-{uuid.uuid4().hex[:12]}")
        return True


def write_metrics(spark: SparkSession, path: str, metrics: dict[str, int | float | None]) -> DataFrame:
    """Write a small (metric, value) table of run figures, such as kept and rejected row counts."""
    rows = [(k, None if v is None else float(v)) for k, v in metrics.items()]
    df = spark.createDataFrame(rows, "metric string, value double")
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return df
