"""What becomes of trained models: release stages of registered versions, and one record per version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.text import strip_unicode
from curata.operators.ledger import ML_SCORE_THRESHOLD, refresh_runs
from curata.operators.lineage import effective_run_fields, resolve_run_datasets
from curata.operators.monitoring import release_decisions

STAGES = {"go_prod": "Production", "rejected": "Archived"}


def versioned_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """``run_id`` with the ``model_name`` and ``version`` that it registered, after all its events."""
    name, version = "mlflow_model_name", "mlflow_model_version"
    return refresh_runs(runs, events).where(f"{name} <> '' and {version} <> ''").select(
        "run_id", F.col(name).alias("model_name"), F.col(version).alias("version"))


def release_models(runs: DataFrame, events: DataFrame, results: DataFrame, threshold: float = ML_SCORE_THRESHOLD) -> DataFrame:
    """The stage of each registered version, from the latest of its runs that was released or rejected.

    A run that still waits does not undo an earlier decision.  Without a decision the stage is 'None'.
    """
    decisions = release_decisions(results, events, threshold).select("run_id", "decision")
    decided = F.when(F.col("decision").isin(*STAGES), F.col("run_id"))
    latest = versioned_runs(runs, events).join(decisions, "run_id", "left").groupBy("model_name", "version").agg(
        F.max_by("decision", decided).alias("deployment_status"), F.max(decided).alias("run_id"))
    stage = F.coalesce(*[F.when(F.col("deployment_status") == decision, stage) for decision, stage in STAGES.items()], F.lit("None"))
    return latest.select("model_name", "version", stage.alias("stage"), "deployment_status", "run_id")


def release_tags(released: DataFrame, versions: DataFrame) -> DataFrame:
    """The deployment tag that the version of each of ``versions``' runs must carry; none without a decision."""
    return versions.join(released.where("deployment_status is not null").drop("run_id"), ["model_name", "version"]).select(
        "run_id", F.lit("model_version").alias("target"), F.lit("deployment_status").alias("key"),
        F.col("deployment_status").alias("value"))


def model_cards(versions: DataFrame, runs: DataFrame, datasets: DataFrame, snapshots: DataFrame, audit: DataFrame,
                training: DataFrame, decisions: DataFrame) -> DataFrame:
    """One record per model version: its training data, how safe that is, how training went, its release.

    versions, audit, training, decisions: rows of ``model_versions``, ``data_audit``, ``training_metrics``
    and ``release_decisions``.  What is unknown stays null; every version has its row.
    """
    references = effective_run_fields(runs).select(
        "run_id", strip_unicode(F.col("train_lakehouse_ref.snapshot_id")).alias("_snapshot"))
    trained = resolve_run_datasets(runs, datasets, snapshots).where("role = 'train'").join(references, "run_id").select(
        "run_id", F.col("path").alias("train_path"),
        F.when((F.col("source") == "snapshot") & F.col("path").isNotNull(), F.col("_snapshot")).alias("snapshot_id"))
    names = datasets.groupBy(F.col("file_path").alias("train_path")).agg(F.min_by("name", "dataset_id").alias("train_dataset"))
    safety = audit.select(F.col("source_id").alias("train_dataset"), "sec_data_poisoning")
    return (versions.select("run_id", "model_name", "version", "domain").join(trained, "run_id", "left")
            .join(names, "train_path", "left").join(safety, "train_dataset", "left")
            .join(training.select("run_id", "train_loss", "perplexity"), "run_id", "left")
            .join(decisions.select("run_id", "ml_score", "decision"), "run_id", "left")
            .select("run_id", "model_name", "version", "domain", "train_path", "snapshot_id", "train_dataset", "sec_data_poisoning",
                    "train_loss", "perplexity", "ml_score", "decision"))
