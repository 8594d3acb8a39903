"""Data and security audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curata.operators import audit as A
from curata.operators import ledger as L
from curata.sources import layers
from curata.sources.tables import Tables


def _dataset_audit(t: Tables) -> DataFrame:
    return A.dataset_audit(t.qa_lines, t.datasets)


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every e-mail and IPv4 address in the question, answer and context of landed records."""
    return A.pii_findings(Tables(spark, data_dir).qa_lines)


def pii_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-data exposure score per registered dataset."""
    return A.pii_scores(_dataset_audit(Tables(spark, data_dir)))


def integrity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity score per registered dataset from malformed lines and blank fields."""
    return A.integrity_scores(_dataset_audit(Tables(spark, data_dir)))


def data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which training sources are safe to train on: per train dataset, its data scores."""
    return A.data_audit(_dataset_audit(Tables(spark, data_dir)))


def poisoning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-poisoning score per security run from its training dataset's scores."""
    t = Tables(spark, data_dir)
    return A.poisoning_scores(t.runs, t.datasets, t.snapshots, t.qa_lines)


def artifact_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 of each scanned run's model artifacts."""
    return A.artifact_hashes(Tables(spark, data_dir).model_files)


def model_theft_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.model_theft_scores(t.runs, A.artifact_hashes(t.model_files))


def severity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.severity_scores(t.runs, A.latest_scans(t.scan_outcomes))


def dependency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.dependency_scores(t.runs, A.latest_scans(t.scan_outcomes))


def supply_chain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    scans = A.latest_scans(t.scan_outcomes)
    return A.supply_chain_scores(A.severity_scores(t.runs, scans), A.dependency_scores(t.runs, scans))


def enabled_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.enabled_probes(Tables(spark, data_dir).runs)


def probe_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.probe_pass_rates(A.enabled_probes(t.runs), A.latest_scans(t.scan_outcomes), t.probe_lines)


def probe_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.probe_category_scores(probe_pass_rates(spark, data_dir))


def red_team_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.red_team_rates(A.enabled_probes(t.runs), A.latest_scans(t.scan_outcomes), t.red_team_attacks)


def dynamic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dynamic_scores(probe_category_scores(spark, data_dir), red_team_rates(spark, data_dir))


def _security_scores(t: Tables) -> DataFrame:
    scans, probes = A.latest_scans(t.scan_outcomes), A.enabled_probes(t.runs)
    rates = A.probe_pass_rates(probes, scans, t.probe_lines)
    dynamic = A.dynamic_scores(A.probe_category_scores(rates), A.red_team_rates(probes, scans, t.red_team_attacks))
    return A.security_scores(
        t.runs, t.scan_outcomes, A.severity_scores(t.runs, scans).drop("issues"),
        A.dependency_scores(t.runs, scans).drop("vulnerable_packages"),
        A.poisoning_scores(t.runs, t.datasets, t.snapshots, t.qa_lines), dynamic, A.artifact_hashes(t.model_files))


def security_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted security score over eight risk categories per scanned run."""
    return A.security_composite(_security_scores(Tables(spark, data_dir)))


def security_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested security report per scanned run."""
    return A.security_report(_security_scores(Tables(spark, data_dir)))


def security_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric rows a security audit posts for every scanned run."""
    return A.security_audit_rows(security_report(spark, data_dir))


def run_security_audit(spark: SparkSession, data_dir: str, results_path: str, events_path: str, reports_path: str,
                       now) -> None:
    """Record the audit: a JSON report a run, its scores among the results, and an event at its start and end.

    reports_path: a new folder, with one folder per run inside.
    """
    t = Tables(spark, data_dir)
    report = security_report(spark, data_dir)
    begun = L.status_events(report.select("run_id"), t.run_events, now, "security_scanning")
    layers.append_layer(begun, events_path)
    layers.export_json(report, reports_path, ["run_id"])
    metrics = security_audit(spark, data_dir)
    layers.append_layer(L.result_rows(metrics, t.run_results, now), results_path)
    layers.append_layer(L.status_events(metrics.select("run_id").distinct(), t.run_events.unionByName(begun), now, "completed"),
                        events_path)
