"""Lakehouse layer I/O: append, replace, publish to the catalog, and exports."""

from __future__ import annotations

import uuid
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curata.sources.artifacts import ArtifactSource

#: Partitions that one catalog statement names.
PARTITIONS_AT_ONCE = 500


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a whole Parquet layer (with its schema, so partition values keep their type)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_layer(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 max_records_per_file: int = 5_000_000) -> None:
    """Append a batch to a layer; earlier batches stay.  Each task writes its own files."""
    writer = df.write.mode("append").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def insert_new(df: DataFrame, path: str, key: str, partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` the layer does not hold yet; the first call creates it."""
    if layer_exists(df.sparkSession, path):
        df = df.join(read_layer(df.sparkSession, path).select(key), key, "left_anti")
    append_layer(df, path, partition_by)


def layer_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def replace_table(df: DataFrame, root: str, namespace: str, table: str, files: int | None = None) -> str:
    """Write a complete new copy in its own folder under ``root``, then point the table at it.

    Readers see the old rows until the new ones are all there, and a failed write changes
    nothing.  Earlier copies stay for whoever still reads them.  Returns the new folder.
    """
    path = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    write_new(df, path, files)
    publish_table(df.sparkSession, namespace, table, path)
    return path


def write_new(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write to a new directory; fails rather than overwrite an existing one."""
    if files:
        df = df.repartition(int(files))
    df.write.mode("errorifexists").parquet(path)


def publish_table(spark: SparkSession, namespace: str, table: str, path: str,
                  schema: T.StructType | None = None, partition_by: list[str] | None = None) -> str:
    """Create the namespace if needed, then (re)point the named table at ``path``.

    With a schema the table keeps declared types (partition values stay strings);
    partitioned tables then register the partitions found under ``path``.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    name = f"`{namespace}`.`{table}`"
    if not partition_by and schema is None and spark.catalog.tableExists(name) \
            and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
        return f"{namespace}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = f"({schema.toDDL()})" if schema is not None else ""
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} {columns} USING parquet {parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.sql(f"REFRESH TABLE {name}")
    return f"{namespace}.{table}"


def change_partitions(parts: DataFrame, name: str, change: str) -> None:
    """Apply ``change``, 'ADD IF NOT EXISTS' or 'DROP IF EXISTS', to the partitions of table ``name``.

    parts: one row per partition, with its columns.  Only the catalog changes: files stay where they are.
    """
    quoted = lambda value: "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    specs = (f"({', '.join(f'`{k}` = {quoted(v)}' for k, v in row.asDict().items())})" for row in parts.toLocalIterator())
    separator = " " if change.startswith("ADD") else ", "
    while some := list(islice(specs, PARTITIONS_AT_ONCE)):
        parts.sparkSession.sql(f"ALTER TABLE {name} {change} " + separator.join(f"PARTITION {spec}" for spec in some))


def export_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header and no index column, in a new folder (one part file per task)."""
    df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)


def export_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """JSON Lines keeping non-ASCII text as is, in a new folder, with one inside per value of ``partition_by``."""
    df.write.mode("errorifexists").partitionBy(*partition_by or []).option("ignoreNullFields", False).json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines with an explicit schema (no inference pass); a missing path is an error."""
    return spark.read.schema(schema).json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw non-blank lines with the file they came from."""
    from pyspark.sql import functions as F
    from curata.functions.text import is_unicode_blank

    lines = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))
    return lines.filter(~is_unicode_blank(F.col("line")))


def scan_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """``path`` (relative to ``root``), ``size`` and ``sha256`` of each model file at any depth.

    A folder that is missing gives no rows.
    """
    spark.dataSource.register(ArtifactSource)
    return spark.read.format(ArtifactSource.name()).load(root)
