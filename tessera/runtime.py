"""Session-level helpers: where jobs write, and how long lineages are cut.

Jobs never use a machine-local temporary folder.  Outputs and lineage cuts go
under ``spark.checkpoint.dir`` (the shared folder a cluster names for reliable
checkpoints).  When that setting is absent the session warehouse folder is used
instead, which on a cluster is also shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "tessera"


def work_root(spark: SparkSession) -> str:
    """Shared base folder for job outputs of this session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/" + _WORK_SUBDIR


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared checkpoint folder if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = work_root(spark) + "/checkpoints"
        sc.setCheckpointDir(base)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return it.

    Iterative jobs call this each round so that a lost executor recomputes
    from the last checkpoint rather than from the first round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def rows_per_batch(spark: SparkSession, most: int) -> Iterator[None]:
    """Send at most ``most`` rows at once to Python workers, for jobs that run inside the block.

    Spark's default of 10,000 rows suits numbers, not rows of many kilobytes.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


_shipped_contexts: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Operators that run Python on executors call this before building their
    plan.  The package is zipped into a fresh run folder and added with
    ``addPyFile``, the same way code is shipped with ``--py-files``.  When the
    work folder is not on the local file system (a cluster store) the package
    is expected to be installed on the executors already.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _shipped_contexts:
        return
    folder = new_run_dir(spark, "pyfiles")
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    if "://" in folder:
        _shipped_contexts.add(key)
        return
    os.makedirs(folder, exist_ok=True)
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(folder, "tessera.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _shipped_contexts.add(key)
