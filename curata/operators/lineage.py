"""Dataset lineage: snapshot references, run datasets and reproducibility checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions import jsonline as J
from curata.functions.text import is_empty, nonempty_or_null, strip_unicode
from curata.operators.ranking import with_previous
from curata.schemas import REF

DEFAULT_CATALOG = "nessie"
DEFAULT_REFERENCE = "main"

_REF_DDL = "struct<catalog:string,namespace:string,table:string,reference:string,snapshot_id:string>"


def _clean(col: Column) -> Column:
    return strip_unicode(col)


def _with_default(col: Column, default: str) -> Column:
    cleaned = _clean(col)
    return F.when(is_empty(cleaned), F.lit(default)).otherwise(cleaned)


def resolve_references(refs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Resolve ``(run_id, role, ref)`` rows against snapshot manifests.

    Adds ``verdict`` (first failure wins: incomplete, no_manifest, snapshot_mismatch,
    catalog_mismatch, reference_mismatch, no_path; else ok) and ``path``.  The
    manifest table is small and fixed; the planner broadcasts it from its size.
    """
    r = F.col("ref")
    prepared = refs.select(
        "*",
        _with_default(r["catalog"], DEFAULT_CATALOG).alias("_catalog"),
        _clean(r["namespace"]).alias("_namespace"),
        _clean(r["table"]).alias("_table"),
        _with_default(r["reference"], DEFAULT_REFERENCE).alias("_reference"),
        _clean(r["snapshot_id"]).alias("_snapshot_id"),
    ).withColumn("_table_name", F.concat_ws(".", "_namespace", "_table"))

    tables = snapshots.select(F.col("table_name").alias("_table_name")).distinct() \
        .withColumn("_table_known", F.lit(True))
    manifests = snapshots.select(
        F.col("table_name").alias("_table_name"),
        F.col("snapshot_id").alias("_snapshot_id"),
        _with_default(F.col("catalog"), DEFAULT_CATALOG).alias("_m_catalog"),
        _with_default(F.col("reference"), DEFAULT_REFERENCE).alias("_m_reference"),
        nonempty_or_null(F.col("path")).alias("_m_path"),
        nonempty_or_null(F.col("training_export_path")).alias("_m_train"),
        nonempty_or_null(F.col("evaluation_export_path")).alias("_m_eval"),
        F.lit(True).alias("_snapshot_known"),
    )
    joined = (prepared.join(tables, "_table_name", "left")
              .join(manifests, ["_table_name", "_snapshot_id"], "left"))
    path = F.when(F.col("role") == "train", F.coalesce("_m_train", "_m_path")) \
        .otherwise(F.coalesce("_m_eval", "_m_train", "_m_path"))
    verdict = (F.when(is_empty(F.col("_namespace")) | is_empty(F.col("_table"))
                      | is_empty(F.col("_snapshot_id")), F.lit("incomplete"))
               .when(F.col("_table_known").isNull(), F.lit("no_manifest"))
               .when(F.col("_snapshot_known").isNull(), F.lit("snapshot_mismatch"))
               .when(F.col("_catalog") != F.col("_m_catalog"), F.lit("catalog_mismatch"))
               .when(F.col("_reference") != F.col("_m_reference"), F.lit("reference_mismatch"))
               .when(path.isNull(), F.lit("no_path"))
               .otherwise(F.lit("ok")))
    keep = [c for c in refs.columns if c != "ref"]
    return joined.select(*keep, verdict.alias("verdict"),
                         F.when(verdict == "ok", path).alias("path"))


def run_references(runs: DataFrame) -> DataFrame:
    """``(run_id, role, ref)`` for each non-null train or eval reference column of a run."""
    train = runs.select("run_id", F.lit("train").alias("role"), F.col("train_lakehouse_ref").alias("ref"))
    evals = runs.select("run_id", F.lit("eval").alias("role"), F.col("eval_lakehouse_ref").alias("ref"))
    return train.unionByName(evals).filter(F.col("ref").isNotNull())


def resolve_snapshot_paths(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per run and role with a reference: the resolved path or the first failing check."""
    return resolve_references(run_references(runs), snapshots).select("run_id", "role", "verdict", "path")


def _snapshot_config() -> Column:
    return J.parse(F.col("config_snapshot"))


def effective_run_fields(runs: DataFrame) -> DataFrame:
    """Dataset ids and references from the run's columns, else from its ``config_snapshot``."""
    cfg = _snapshot_config()

    def from_cfg(key: str, ddl: str) -> Column:
        return F.try_variant_get(cfg, f"$.{key}", ddl)

    return runs.select(
        "run_id", "task_type",
        F.coalesce("train_dataset_id", from_cfg("train_dataset_id", "bigint")).alias("train_dataset_id"),
        F.coalesce("eval_dataset_id", from_cfg("eval_dataset_id", "bigint")).alias("eval_dataset_id"),
        F.coalesce("train_lakehouse_ref", from_cfg("train_lakehouse_ref", _REF_DDL).cast(REF))
        .alias("train_lakehouse_ref"),
        F.coalesce("eval_lakehouse_ref", from_cfg("eval_lakehouse_ref", _REF_DDL).cast(REF))
        .alias("eval_lakehouse_ref"),
    )


# Dataset roles per task type: (role, is_audit).  Other task types have none.
TASK_ROLES = {
    "finetune": [("train", False), ("eval", False)],
    "eval_only": [("eval", False)],
    "security_eval": [("train", True)],
}


def resolve_run_datasets(runs: DataFrame, datasets: DataFrame, snapshots: DataFrame,
                         lakehouse: bool = True) -> DataFrame:
    """Per run and role: which dataset file it reads, and from which source.

    A present snapshot reference (when ``lakehouse`` is on) decides alone, even when
    it fails; otherwise the dataset id is looked up in the registry.
    """
    fields = effective_run_fields(runs)
    role_rows = F.explode(
        F.when(F.col("task_type") == "finetune",
               F.array(F.struct(F.lit("train").alias("role"), F.lit(False).alias("audit")),
                       F.struct(F.lit("eval").alias("role"), F.lit(False).alias("audit"))))
        .when(F.col("task_type") == "eval_only",
              F.array(F.struct(F.lit("eval").alias("role"), F.lit(False).alias("audit"))))
        .when(F.col("task_type") == "security_eval",
              F.array(F.struct(F.lit("train").alias("role"), F.lit(True).alias("audit"))))
        .otherwise(F.array().cast("array<struct<role:string,audit:boolean>>")))
    roles = fields.select("*", role_rows.alias("r")).select(
        "run_id", F.col("r.role").alias("role"), F.col("r.audit").alias("audit"),
        F.when(F.col("r.role") == "train", F.col("train_lakehouse_ref"))
        .otherwise(F.col("eval_lakehouse_ref")).alias("ref"),
        F.when(F.col("r.role") == "train", F.col("train_dataset_id"))
        .otherwise(F.col("eval_dataset_id")).alias("dataset_id"))

    use_ref = F.col("ref").isNotNull() & F.lit(bool(lakehouse))
    by_ref = resolve_references(roles.filter(use_ref), snapshots) \
        .select("run_id", "role", "audit", F.lit("snapshot").alias("source"), "verdict", "path")
    registry = datasets.select("dataset_id", F.col("file_path").alias("_file_path"))
    by_id = roles.filter(~use_ref).join(registry, "dataset_id", "left").select(
        "run_id", "role", "audit",
        F.when(F.col("dataset_id").isNotNull(), F.lit("dataset")).alias("source"),
        F.when(F.col("dataset_id").isNull(), F.lit("missing"))
        .when(F.col("_file_path").isNull(), F.lit("unknown_dataset"))
        .otherwise(F.lit("ok")).alias("verdict"),
        F.col("_file_path").alias("path"))
    out = by_ref.unionByName(by_id)
    soft = F.col("audit") & F.col("verdict").isin("missing", "unknown_dataset")
    return out.select(
        "run_id", "role", "source", "verdict",
        F.when(soft, F.lit(None).cast("string")).otherwise(F.col("path")).alias("path"),
        F.when(soft, F.lit(False)).otherwise(F.col("verdict") != "ok").alias("is_error"))


def snapshot_reproducibility(runs: DataFrame) -> DataFrame:
    """Each finetune run against the previous finetune run of its experiment."""
    ft = runs.filter(F.col("task_type") == "finetune").select(
        "run_id", "experiment_name", "created_at",
        strip_unicode(F.col("train_lakehouse_ref.snapshot_id")).alias("snap"))
    pair = with_previous(ft, [F.col("created_at"), F.col("run_id")], F.struct("run_id", "snap"), 1, "pair", "experiment_name")
    paired = pair.filter(F.size("pair") == 2).select(
        "run_id", "snap", F.col("pair")[0]["run_id"].alias("previous_run_id"), F.col("pair")[0]["snap"].alias("prev_snap"))
    verdict = (F.when(is_empty(F.col("snap")) | is_empty(F.col("prev_snap")), F.lit("missing"))
               .when(F.col("snap") == F.col("prev_snap"), F.lit("reproducible"))
               .otherwise(F.lit("mismatch")))
    return paired.select("run_id", "previous_run_id", verdict.alias("verdict"))
