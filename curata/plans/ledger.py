"""Run-ledger jobs: submissions, current state, logs, queues and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import governance, submissions, timelines
from curata.operators import ledger as L
from curata.operators import lineage as G
from curata.plans.audit import data_audit
from curata.plans.clock import AS_OF
from curata.plans.reports import release_decisions, training_metrics
from curata.schemas import TABLES
from curata.sources import layers
from curata.sources.tables import Tables


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each API run request with its first failing check."""
    t = Tables(spark, data_dir)
    return L.validate_requests(t.run_requests, t.datasets)


def expand_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One planned run per model of each experiment configuration."""
    return L.expand_experiments(Tables(spark, data_dir).run_requests)


def list_runs(spark: SparkSession, data_dir: str, status: str | None = None) -> DataFrame:
    """Runs, optionally of one status, newest first."""
    return L.list_runs(Tables(spark, data_dir).runs, status)


def run_details(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Chosen runs with their results nested (default: every run id)."""
    t = Tables(spark, data_dir)
    return L.run_details(t.runs, t.run_results, ids)


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's current status and timestamps from its update events."""
    return L.current_status(Tables(spark, data_dir).run_events)


def run_logs(spark: SparkSession, data_dir: str, tail: int | None = None) -> DataFrame:
    """Each run's log text, optionally only its last ``tail`` characters."""
    return L.run_logs(Tables(spark, data_dir).run_events, tail)


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted results accepted for known runs (rows of unknown runs are quarantined)."""
    t = Tables(spark, data_dir)
    return L.append_results(t.run_results, t.runs)[0]


def run_append_results(spark: SparkSession, data_dir: str, results_path: str, quarantine_path: str) -> DataFrame:
    """Append accepted results to the results table and quarantine the rest."""
    t = Tables(spark, data_dir)
    accepted, rejected = L.append_results(t.run_results, t.runs)
    accepted.write.mode("append").parquet(results_path)
    rejected.write.mode("append").parquet(quarantine_path)
    return accepted


def model_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current experiment-tracking links of each run."""
    return L.model_links(Tables(spark, data_dir).run_events)


def run_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs waiting for each worker stage, in pick-up order."""
    return L.run_backlog(Tables(spark, data_dir).runs)


def stale_runs(spark: SparkSession, data_dir: str, now=AS_OF, minutes: int = 5) -> DataFrame:
    """In-progress runs not updated for ``minutes`` before ``now``."""
    return L.stale_runs(Tables(spark, data_dir).runs, now, minutes)


def reset_candidates(spark: SparkSession, data_dir: str, now=AS_OF, minutes: int = 5,
                     stale: bool = True, failed: bool = True) -> DataFrame:
    """Stale and/or failed runs to send back to pending, with the reason."""
    return L.reset_candidates(Tables(spark, data_dir).runs, now, minutes, stale, failed)


def run_reset(spark: SparkSession, runs: DataFrame, events_path: str, now, minutes: int = 5,
              stale: bool = True, failed: bool = True, dry_run: bool = False) -> DataFrame:
    """The resume job: send stale and failed runs back to pending and return them.

    A run's state is that of the events at ``events_path``, where the job appends its own, so a
    rerun finds none of these runs again.  dry_run: only return them.
    """
    events = layers.read_layer(spark, events_path, TABLES["run_events"])
    chosen = L.reset_candidates(L.refresh_runs(runs, events), now, minutes, stale, failed)
    if not dry_run:
        reason = F.concat(F.lit("reset: "), F.col("reason"))
        layers.append_layer(L.status_events(chosen, events, now, "pending", reason), events_path)
    return chosen


def refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of each run after all its update events."""
    t = Tables(spark, data_dir)
    return L.refresh_runs(t.runs, t.run_events).select(
        "run_id", "status", "updated_at", "finished_at", "error_message", "mlflow_run_id", "mlflow_model_name",
        "mlflow_model_version")


def run_refresh_runs(spark: SparkSession, data_dir: str, ledger_root: str, namespace: str, table: str) -> None:
    """Replace the ledger table by the refreshed runs."""
    t = Tables(spark, data_dir)
    layers.replace_table(L.refresh_runs(t.runs, t.run_events), ledger_root, namespace, table)


def create_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A pending run for each accepted request, with its defaults filled in and the request frozen."""
    t = Tables(spark, data_dir)
    return submissions.create_runs(t.run_requests, t.datasets, t.runs)


def run_create_runs(spark: SparkSession, data_dir: str, ledger_path: str) -> None:
    """Append a pending run to the ledger for each accepted request that has none yet.

    ledger_path: a layer with the columns of ``runs``; the first call creates it.  Running again adds nothing.
    """
    t = Tables(spark, data_dir)
    known = layers.read_layer(spark, ledger_path, TABLES["runs"]) if layers.layer_exists(spark, ledger_path) else t.runs.limit(0)
    requests = submissions.new_requests(t.run_requests, known)
    layers.append_layer(submissions.create_runs(requests, t.datasets, known), ledger_path)


def run_summaries(spark: SparkSession, data_dir: str, now=AS_OF, minutes: int = 5) -> DataFrame:
    """One summary line per run, newest id first."""
    t = Tables(spark, data_dir)
    return L.run_summaries(t.runs, t.run_results, t.run_events, now, minutes)


def reconcile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each run's model version and tracking run must carry."""
    t = Tables(spark, data_dir)
    return L.reconcile_tags(t.runs, t.datasets, t.run_results)


def sync_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tags of model versions and tracking runs after writing the expected ones over them."""
    return L.upsert_tags(Tables(spark, data_dir).run_tags, reconcile_tags(spark, data_dir))


def run_sync_tags(spark: SparkSession, data_dir: str, tags_root: str, namespace: str, table: str) -> None:
    """Replace the table of tags by the synced ones."""
    layers.replace_table(sync_tags(spark, data_dir).drop("change"), tags_root, namespace, table)


def relaunch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """A submittable request rebuilt from each past run."""
    return L.relaunch_requests(Tables(spark, data_dir).runs)


def domain_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's domain tag in the order each consumer uses."""
    t = Tables(spark, data_dir)
    return L.domain_tags(t.runs, t.datasets)


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered version numbers of each model name."""
    t = Tables(spark, data_dir)
    return L.model_versions(t.runs, t.run_events, t.datasets)


def run_model_versions(spark: SparkSession, data_dir: str, versions_path: str) -> None:
    """Register the versions that the registry at ``versions_path`` does not hold yet."""
    layers.insert_new(model_versions(spark, data_dir), versions_path, "run_id")


def resolve_snapshot_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's train and eval snapshot references resolved against the manifests."""
    t = Tables(spark, data_dir)
    return G.resolve_snapshot_paths(t.runs, t.snapshots)


def resolve_run_datasets(spark: SparkSession, data_dir: str, lakehouse: bool = True) -> DataFrame:
    """Which dataset file each run trains, evaluates or audits on."""
    t = Tables(spark, data_dir)
    return G.resolve_run_datasets(t.runs, t.datasets, t.snapshots, lakehouse)


def snapshot_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each finetune run trained on the same snapshot as its experiment's previous one."""
    return G.snapshot_reproducibility(Tables(spark, data_dir).runs)


def result_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status each run had when a result was posted."""
    t = Tables(spark, data_dir)
    return timelines.result_statuses(t.run_results, t.run_events)


def release_models(spark: SparkSession, data_dir: str, threshold: float = L.ML_SCORE_THRESHOLD) -> DataFrame:
    """The release stage of every registered model version."""
    t = Tables(spark, data_dir)
    return governance.release_models(t.runs, t.run_events, t.run_results, threshold)


def run_release_models(spark: SparkSession, data_dir: str, registry_root: str, tags_root: str,
                       registry: tuple[str, str] = ("models", "stages"), tags: tuple[str, str] = ("models", "tags")) -> None:
    """Replace the table of stages, and write the deployment tag of decided versions over the other tags.

    registry, tags: namespace and name of the two tables.  Running again changes no row.
    """
    t = Tables(spark, data_dir)
    released = release_models(spark, data_dir)
    wanted = governance.release_tags(released, governance.versioned_runs(t.runs, t.run_events))
    layers.replace_table(released, registry_root, *registry)
    known = spark.table(".".join(tags)) if spark.catalog.tableExists(".".join(tags)) else t.run_tags
    layers.replace_table(L.upsert_tags(known, wanted).drop("change"), tags_root, *tags)


def model_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One governance record per trained model version."""
    t = Tables(spark, data_dir)
    return governance.model_cards(model_versions(spark, data_dir), t.runs, t.datasets, t.snapshots, data_audit(spark, data_dir),
                                  training_metrics(spark, data_dir), release_decisions(spark, data_dir))
