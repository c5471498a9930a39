"""Readers for the input tables, as batch tables or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its explicit schema.

    Tables without a schema here are read with the schema stored in Parquet.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
    schema_of: str | None = None,
) -> DataFrame:
    """Read Parquet files landing in ``folder`` as a stream.

    ``name`` picks one table of several in ``folder``: the part files in
    ``<name>.parquet`` if that is a folder, as Spark writes tables, else the
    file of that name.  Without it every Parquet file in the folder is read.
    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    """
    key = schema_of or name
    schema = TABLE_SCHEMAS[key]
    reader = spark.readStream.schema(schema)
    if name is not None:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path) and files.getFileStatus(path).isDirectory():
            folder = table_path(folder, name)
        else:
            reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
