"""Readers for the raw tables, batch and streaming, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a stream of its files, oldest first.

    A table stored as a folder of files is streamed as that folder.  A table
    stored as one file is streamed from its parent folder, filtered to the
    file's name, because the file source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file rather than a folder (checked through Spark's file listing)."""
    files = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(files) == 1 and files[0].path.rstrip("/").endswith(path.rstrip("/").split("/")[-1])


#: Written and read alike: quotes doubled, line breaks and outer white space kept, null written as \N.
CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "escape": '"', "multiLine": "true", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N", "maxCharsPerColumn": "-1",
}


def _texts(df: DataFrame, change) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[change(F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files that ``read_csv`` turns back into the same rows.

    A text that begins with a backslash gets a second one, so that none is taken for null.
    """
    kept = _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    kept.write.mode("overwrite").options(**CSV_OPTIONS, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the CSV files of ``write_csv`` with a declared schema; columns are matched by position."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="").csv(path)
    return _texts(rows, lambda c: F.when(c.startswith("\\\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))
