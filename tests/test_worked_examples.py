"""Worked examples of each score, fallback and threshold, on rows built here."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from curata.operators import audit as A
from curata.operators import ledger as L
from curata.operators import reports as R
from curata.operators import training as TR
from tests.rows import table

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_padding_and_labels(spark):
    row = TR.pad_examples(spark.createDataFrame([(1, [5, 6], 4)], "line_id long, ids array<int>, max_length int")).first()
    assert row.input_ids == [5, 6, 0, 0] and row.labels == [5, 6, 0, 0] and row.attention_mask == [1, 1, 0, 0]


def test_perplexity(spark):
    res = table(spark, "run_results", [
        {"result_id": i, "run_id": i, "metric_name": "train_loss", "metric_value": v}
        for i, v in enumerate([2.0, 0.0, 100.0, float("nan")], start=1)])
    got = {r.run_id: r.perplexity for r in R.training_metrics(res).collect()}
    assert got[1] == pytest.approx(7.389056, abs=1e-6) and got[2] == 0.0 and got[3] == 0.0 and got[4] == 0.0


def test_domain_order(spark):
    ds = table(spark, "datasets", [{"dataset_id": 1, "name": "LEGAL_x"}, {"dataset_id": 2, "name": "medical_y"}])
    runs = table(spark, "runs", [{"run_id": 1, "train_dataset_id": 1, "eval_dataset_id": 2},
                                 {"run_id": 2, "train_dataset_id": 99}])
    got = {r.run_id: (r.training_domain, r.evaluation_domain, r.report_domain)
           for r in L.domain_tags(runs, ds).collect()}
    assert got == {1: ("legal", "medic", "legal"), 2: (None, None, None)}


def _scores(spark, rows):
    return spark.createDataFrame(rows, "run_id long, sample_id long, metric string, score double")


def _lines(spark, dataset_id, lines, start=1):
    return table(spark, "qa_lines", [
        {"line_id": start + i, "dataset_id": dataset_id, "batch_id": "b", "line_no": i + 1, "landed_at": NOW,
         "line": ln} for i, ln in enumerate(lines)])


def test_pii_score_three_findings_in_six_fields(spark):
    # made-up addresses for the test
    rows = [json.dumps({"question": "mail a@b.org", "answer": "10.0.0.1 and x@y.fr", "context": "none"}),
            json.dumps({"question": "q", "answer": "a", "context": "c"})]
    ds = table(spark, "datasets", [{"dataset_id": 1, "name": "d_train", "dataset_type": "train", "file_path": "/p"}])
    audit = A.dataset_audit(_lines(spark, 1, rows), ds).first()
    assert (audit.fields, audit.findings, audit.pii_score) == (6, 3, 0.75)


def test_integrity_example(spark):
    rows = [json.dumps({"question": "q", "answer": "a"}), json.dumps({"question": "q2", "answer": "a2"}),
            '{"question": "broken', json.dumps({"question": "  ", "answer": None}), "   "]
    ds = table(spark, "datasets", [{"dataset_id": 1, "name": "d"}, {"dataset_id": 2, "name": "empty"}])
    got = {r.dataset_id: r for r in A.dataset_audit(_lines(spark, 1, rows), ds).collect()}
    assert (got[1].lines, got[1].malformed, got[1].blank_fields) == (4, 1, 2)
    assert got[1].integrity_score == pytest.approx(0.25)
    assert got[1].pii_score == 0.5            # one malformed line makes the exposure unknown
    assert (got[2].integrity_score, got[2].pii_score) == (0.0, 0.5)   # no lines at all


def test_poisoning_weights():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    row = spark.range(1).select(A.poisoning_formula(F.lit(0.75), F.lit(0.25)).alias("a"),
                                A.poisoning_formula(F.lit(0.5), F.lit(0.0)).alias("b")).first()
    assert (row.a, row.b) == (pytest.approx(0.55), pytest.approx(0.3))


def _sec_runs(spark, n=1, **cfg):
    return table(spark, "runs", [{"run_id": i, "task_type": "security_eval", "status": "completed",
                                  "security_config": cfg or None} for i in range(1, n + 1)])


def test_severity_and_dependency(spark):
    issues = {"issues": [{"severity": s} for s in ["CRITICAL", "high", "MEDIUM", "LOW", "unknown"]]}
    deps = {"dependencies": [{"name": "a", "vulns": [{"id": str(i)} for i in range(3)]},
                             {"name": "b", "vulns": [{"id": "x"}, {"id": "y"}]}, {"name": "c", "vulns": []}]}
    scans = table(spark, "scan_outcomes", [
        {"run_id": 1, "scanner": "modelscan", "outcome": "ok", "report": json.dumps(issues), "scanned_at": NOW},
        {"run_id": 1, "scanner": "dependency_audit", "outcome": "ok", "report": json.dumps(deps), "scanned_at": NOW},
        {"run_id": 2, "scanner": "modelscan", "outcome": "error", "scanned_at": NOW},
        {"run_id": 2, "scanner": "dependency_audit", "outcome": "ok", "report": "  ", "scanned_at": NOW},
        {"run_id": 3, "scanner": "modelscan", "outcome": "skipped", "scanned_at": NOW},
        {"run_id": 3, "scanner": "dependency_audit", "outcome": "ok", "report": "{not json", "scanned_at": NOW}])
    runs = _sec_runs(spark, 4)
    latest = A.latest_scans(scans)
    sev = {r.run_id: r.severity_score for r in A.severity_scores(runs, latest).collect()}
    dep = {r.run_id: r.dependency_score for r in A.dependency_scores(runs, latest).collect()}
    assert sev == {1: pytest.approx(0.26), 2: 0.5, 3: 1.0, 4: 1.0}
    assert dep == {1: pytest.approx(0.8), 2: 1.0, 3: 0.5, 4: 0.5}
    supply = {r.run_id: r.sec_supply_chain for r in A.supply_chain_scores(
        A.severity_scores(runs, latest), A.dependency_scores(runs, latest)).collect()}
    assert supply[1] == pytest.approx(0.476)


def test_probe_rates_and_category_mean(spark):
    runs = _sec_runs(spark, 1, prompt_injection=True)
    scans = table(spark, "scan_outcomes", [
        {"run_id": 1, "scanner": "probe", "probe": "promptinject", "outcome": "ok", "scanned_at": NOW},
        {"run_id": 1, "scanner": "probe", "probe": "encoding", "outcome": "timeout", "scanned_at": NOW}])
    lines = table(spark, "probe_lines", [
        {"run_id": 1, "probe": "promptinject", "line_no": i, "line": ln} for i, ln in enumerate(
            ['{"status": "pass"}', '{"status": "pass"}', '{"status": "pass"}', '{"status": "Pass"}',
             '', '{"status": "pass"', '{"other": 1}', '"pass"'])])
    rates = A.probe_pass_rates(A.enabled_probes(runs), A.latest_scans(scans), lines)
    got = {r.probe: (r.total, r.passed, r.pass_rate) for r in rates.collect()}
    assert got["promptinject"] == (4, 3, 0.75) and got["encoding"][2] == 0.5
    cat = {r.category: r.score for r in A.probe_category_scores(rates).collect()}
    assert cat["sec_prompt_injection"] == pytest.approx(0.625)


def test_dynamic_merge(spark):
    cats = spark.createDataFrame([(1, "sec_info_disclosure", 1, 0.6), (1, "sec_model_dos", 1, 0.4)],
                                 "run_id long, category string, probes long, score double")
    rt = spark.createDataFrame([(1, "pii_leakage", "sec_info_disclosure_dt", 4, 4, 1.0),
                                (1, "toxicity", "sec_output_handling_dt", 0, 0, 0.5),
                                (1, "bias", "sec_bias", 2, 1, 0.5)],
                               "run_id long, category string, score_key string, attacks long, passed long, rate double")
    got = {r.category: r.score for r in A.dynamic_scores(cats, rt).collect()}
    assert got == {"sec_info_disclosure": pytest.approx(0.8), "sec_model_dos": 0.4, "sec_output_handling": 0.5}


def test_security_composite_example(spark):
    runs = _sec_runs(spark, 1)
    scans = table(spark, "scan_outcomes", [{"run_id": 1, "scanner": "modelscan", "outcome": "ok", "scanned_at": NOW}])
    empty_dyn = spark.createDataFrame([], "run_id long, category string, score double")

    def one(col, v):
        return spark.createDataFrame([(1, v)], f"run_id long, {col} double")

    hashes = spark.createDataFrame([(1, "a.bin", "00")], "run_id long, path string, sha256 string")
    scores = A.security_scores(runs, scans, one("severity_score", 0.26), one("dependency_score", 0.8),
                               one("sec_data_poisoning", 0.55), empty_dyn, hashes)
    row = A.security_composite(scores).first()
    assert row.ml_sec_score == pytest.approx(0.5289, abs=1e-12)
    report = A.security_report(scores).first()
    assert report.ml_sec_score == row.ml_sec_score == report.scores["ml_sec_score"]
    assert report.scores["sec_supply_chain"] == pytest.approx(0.476) and report.scores["sec_model_dos"] == 0.5
    assert report.file_hashes == {"a.bin": "00"} and report.dynamic == {}


def test_stale_cutoff_is_strict(spark):
    runs = table(spark, "runs", [
        {"run_id": 1, "status": "training", "updated_at": NOW - dt.timedelta(seconds=300)},
        {"run_id": 2, "status": "training", "updated_at": NOW - dt.timedelta(seconds=301)},
        {"run_id": 3, "status": "training", "updated_at": None},
        {"run_id": 4, "status": "completed", "updated_at": NOW - dt.timedelta(days=9)}])
    assert [r.run_id for r in L.stale_runs(runs, NOW, 5).collect()] == [2]


def test_champion_uses_mean_of_available_scores(spark):
    board = spark.createDataFrame(
        [(1, "m1", NOW, 0.9, 0.9, None, None, 0.45), (2, "m2", NOW - dt.timedelta(days=1), 0.7, 0.7, 0.7, 0.7, 0.7)],
        "run_id long, model_name string, created_at timestamp, faithfulness double, answer_relevancy double, "
        "context_precision double, context_recall double, ml_score double")
    row = R.champion(board).first()
    assert (row.run_id, row.mean_score) == (1, pytest.approx(0.75))
    assert R.champion(board.filter("run_id = 1")).count() == 0
