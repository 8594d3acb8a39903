"""Lakehouse jobs: Bronze ingestion, Silver gate, Gold snapshots, retention and health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import audit as A
from curata.operators import datasets as D
from curata.operators import medallion as M
from curata.plans.clock import AS_OF
from curata.schemas import BRONZE, TABLES
from curata.sources import layers
from curata.sources.tables import Tables


def bronze_ingest(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Bronze rows of every train dataset's landed JSON-object lines, stamped with lineage."""
    t = Tables(spark, data_dir)
    return M.bronze_records(t.qa_lines, t.datasets, now)


def run_bronze_ingest(spark: SparkSession, qa_lines: DataFrame, datasets: DataFrame, bronze_path: str,
                      now: dt.datetime, namespace: str = "bronze", table: str = "rag_qa") -> DataFrame:
    """Append the batch to Bronze (partitioned by source and batch), publish the table, and
    return rejected-line counts per source and batch."""
    records, batch = M.bronze_records(qa_lines, datasets, now), ["source_id", "batch_id"]
    layers.append_layer(records, bronze_path, batch)
    name = f"`{namespace}`.`{table}`"
    if spark.catalog.tableExists(name):
        layers.change_partitions(records.select(*batch).distinct(), name, "ADD IF NOT EXISTS")
    else:
        layers.publish_table(spark, namespace, table, bronze_path, BRONZE, batch)
    return M.rejected_lines(qa_lines, datasets)


def retention_cleanup(spark: SparkSession, data_dir: str, now=AS_OF, days: int = 30) -> DataFrame:
    """The Bronze rows that stay once the batches past the retention period are gone."""
    expired = expired_batches(spark, data_dir, now, days).select("source_id", "batch_id")
    return bronze_ingest(spark, data_dir, now).drop("ingestion_ts").join(expired, ["source_id", "batch_id"], "left_anti") \
        .select("line_id", "question", "answer", "context", "source_id", "batch_id")


def run_retention_cleanup(qa_lines: DataFrame, datasets: DataFrame, now: dt.datetime, days: int = 30, namespace: str = "bronze",
                          table: str = "rag_qa") -> DataFrame:
    """Take expired batches out of the Bronze table and return them, one row each.

    Their files are no longer read and are left for the storage's owner to remove; a later ingest does not
    bring them back.
    """
    expired = M.expired_batches(qa_lines, datasets, now, days)
    layers.change_partitions(expired.select("source_id", "batch_id"), f"`{namespace}`.`{table}`", "DROP IF EXISTS")
    return expired


def silver_transform(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Silver rows trimmed from Bronze, or no rows when the quality gate fails."""
    return M.gated_silver(bronze_ingest(spark, data_dir, now))


def run_silver_transform(spark: SparkSession, bronze_path: str, silver_root: str, files: int | None = None,
                         namespace: str = "silver", table: str = "rag_qa") -> dict[str, int]:
    """Check the gate on Bronze in one pass, then replace the Silver table by a new copy under
    ``silver_root``; raises and writes nothing on failure."""
    bronze = layers.read_layer(spark, bronze_path, BRONZE)
    silver = M.silver_records(bronze)
    counts = M.assert_silver_quality(silver)
    layers.replace_table(silver, silver_root, namespace, table, files)
    return counts


def gold_materialize(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Gold question/answer rows of the current Silver (none when Silver fails its gate)."""
    return M.gold_records(silver_transform(spark, data_dir, now))


def run_gold_materialize(spark: SparkSession, silver: DataFrame, gold_root: str, manifest_path: str,
                         now: dt.datetime, files: int | None = None,
                         namespace: str = "gold", table: str = "rag_qa_train_ready") -> DataFrame:
    """Write Gold to a new snapshot directory, publish it, then append its manifest row."""
    M.assert_silver_quality(silver)
    path = f"{gold_root.rstrip('/')}/{M.snapshot_id_for(now)}"
    layers.write_new(M.gold_records(silver), path, files)
    layers.publish_table(spark, namespace, table, path)
    manifest = M.manifest_row(spark, now, path)
    manifest.write.mode("append").parquet(manifest_path)
    return manifest


def medallion_refresh(spark: SparkSession, data_dir: str, now=AS_OF, files: int = 4) -> DataFrame:
    """Compaction: Silver then Gold rebuilt in full from Bronze; rows are Gold's."""
    return gold_materialize(spark, data_dir, now)


def run_medallion_refresh(spark: SparkSession, bronze_path: str, silver_root: str, gold_root: str,
                          manifest_path: str, now: dt.datetime, files: int,
                          silver: tuple[str, str] = ("silver", "rag_qa"),
                          gold: tuple[str, str] = ("gold", "rag_qa_train_ready")) -> DataFrame:
    """Replace Silver and write a new Gold snapshot, each with ``files`` files; nothing if the gate fails.

    silver, gold: namespace and name of the two tables.
    """
    run_silver_transform(spark, bronze_path, silver_root, files, *silver)
    return run_gold_materialize(spark, spark.table(".".join(silver)), gold_root, manifest_path, now, files, *gold)


def map_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of train and eval sources in the text columns of Bronze."""
    t = Tables(spark, data_dir)
    return M.map_source_columns(t.qa_lines, t.datasets)


def source_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared Bronze field contract checked per train source and field."""
    t = Tables(spark, data_dir)
    return M.contract_violations(t.qa_lines, t.datasets)


def silver_quality_report(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    """Blank counts per Bronze source and batch: the figures the Silver gate judges."""
    return M.silver_quality_report(bronze_ingest(spark, data_dir, now))


def expired_batches(spark: SparkSession, data_dir: str, now=AS_OF, days: int = 30) -> DataFrame:
    """Bronze batches past the retention period."""
    t = Tables(spark, data_dir)
    return M.expired_batches(t.qa_lines, t.datasets, now, days)


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.dataset_row_counts(t.datasets, t.qa_lines)


def register_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset registry after inserting export files not registered yet."""
    t = Tables(spark, data_dir)
    return D.register_datasets(t.datasets, t.snapshots, t.qa_lines)


def run_register_datasets(spark: SparkSession, registry_path: str, snapshots: DataFrame,
                          qa_lines: DataFrame, now: dt.datetime) -> None:
    """Insert the export files not registered yet into the registry; a rerun inserts nothing."""
    registry = layers.read_layer(spark, registry_path, TABLES["datasets"])
    new = D.new_datasets(registry, snapshots, qa_lines).withColumn("created_at", F.lit(now))
    layers.append_layer(new.select(*[(F.col(f.name) if f.name in new.columns else F.lit(None)).cast(f.dataType)
                                     .alias(f.name) for f in TABLES["datasets"].fields]), registry_path)


def dataset_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset of the registry with the version and the seed list that added it."""
    t = Tables(spark, data_dir)
    start = D.first_version(t.datasets)
    return start.unionByName(D.seeded_datasets(start, t.dataset_seeds, D.rows_by_path(t.datasets, t.qa_lines)))


def run_registry_history(spark: SparkSession, data_dir: str, history_path: str) -> None:
    """Keep the versions of the registry, one folder each; a rerun without new names writes none."""
    t = Tables(spark, data_dir)
    layers.insert_new(D.first_version(t.datasets), history_path, "name", ["version"])
    registry = layers.read_layer(spark, history_path)
    layers.append_layer(D.seeded_datasets(registry, t.dataset_seeds, D.rows_by_path(t.datasets, t.qa_lines)),
                        history_path, ["version"])


def list_datasets(spark: SparkSession, data_dir: str, dataset_type: str | None = None) -> DataFrame:
    return D.list_datasets(Tables(spark, data_dir).datasets, dataset_type)


def dataset_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 fingerprint of each landed dataset file."""
    return D.dataset_fingerprints(Tables(spark, data_dir).qa_lines)


def dataset_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health line per registered dataset."""
    t = Tables(spark, data_dir)
    return D.dataset_health(t.datasets, t.qa_lines, A.dataset_audit(t.qa_lines, t.datasets))
