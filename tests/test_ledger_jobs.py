"""Ledger, registry and alert jobs against row-by-row Python versions, and reruns of their write steps."""

import datetime as dt
import json
import os

import pandas as pd
import pytest

from curata.operators import ledger as L
from curata.operators.submissions import create_runs
from curata.plans import audit, evaluation, ledger, medallion, reports
from curata.schemas import TABLES
from tests.rows import table

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def odd(data_dirs):
    return data_dirs["odd"]


def rows_of(folder, name):
    frame = pd.read_parquet(os.path.join(folder, f"{name}.parquet")).astype(object)
    return frame.where(frame.notna(), None).to_dict("records")


def events_by_run(folder):
    """Events of each run in seq order, repeats dropped."""
    runs = {}
    for event in rows_of(folder, "run_events"):
        runs.setdefault(event["run_id"], {})[event["seq"]] = event
    return {run: [events[seq] for seq in sorted(events)] for run, events in runs.items()}


def test_created_runs_have_defaults_and_a_frozen_request(spark):
    datasets = table(spark, "datasets", [{"dataset_id": 3, "name": "d", "dataset_type": "eval"}])
    body = {"model_name": "m", "model_id": "org/m", "task_type": "eval_only", "eval_dataset_id": 3,
            "training_params": {"epochs": 1, "lora": {"r": 4}}, "eval_lakehouse_ref": {
                "namespace": " gold ", "table": "t", "snapshot_id": "s"}}
    requests = table(spark, "run_requests", [
        {"request_id": 9, "received_at": NOW, "channel": "api", "body": json.dumps(body)},
        {"request_id": 5, "received_at": NOW, "channel": "api",
         "body": json.dumps(body | {"experiment_name": "e", "training_params": None})},
        {"request_id": 6, "received_at": NOW, "channel": "api", "body": "{}"}])
    runs = create_runs(requests, datasets, table(spark, "runs", [{"run_id": 40}]))
    assert runs.schema.names == TABLES["runs"].names
    named, plain = sorted(runs.collect())
    assert (named.run_id, named.experiment_name, named.training_params) == (41, "e", None)
    assert (plain.run_id, plain.experiment_name, plain.status, plain.register_model) == (42, "default", "pending", False)
    assert plain.training_params.asDict(True) == {
        "epochs": 1, "batch_size": 4, "learning_rate": 2e-5, "warmup_steps": 100, "max_seq_length": 512,
        "gradient_accumulation_steps": 4, "fp16": True,
        "lora": {"r": 4, "lora_alpha": 16, "lora_dropout": 0.05, "target_modules": ["q_proj", "v_proj"]}}
    assert plain.eval_lakehouse_ref.asDict() == {"catalog": "nessie", "namespace": "gold", "table": "t",
                                                 "reference": "main", "snapshot_id": "s"}
    frozen = json.loads(plain.config_snapshot)
    assert frozen["ragas_metrics"] == dict.fromkeys(
        ["faithfulness", "answer_relevancy", "context_precision", "context_recall"], True)
    assert frozen["security_config"] is None and frozen["eval_dataset_id"] == 3


def test_whole_numbers_may_be_written_with_a_point(spark):
    body = '{"model_name": "m", "model_id": "o/m", "task_type": "eval_only", "eval_dataset_id": 3.0, "training_params": {"epochs": 2.0}}'
    requests = table(spark, "run_requests", [{"request_id": 1, "received_at": NOW, "channel": "api", "body": body}])
    datasets = table(spark, "datasets", [{"dataset_id": 3, "name": "d", "dataset_type": "eval"}])
    run = create_runs(requests, datasets, table(spark, "runs", [])).first()
    assert (run.eval_dataset_id, run.training_params.epochs) == (3, 2)


def test_each_request_creates_one_run(spark, odd, tmp_path):
    path = str(tmp_path / "ledger")
    ledger.run_create_runs(spark, odd, path)
    first = sorted(map(str, spark.read.parquet(path).collect()))
    ledger.run_create_runs(spark, odd, path)
    assert first and sorted(map(str, spark.read.parquet(path).collect())) == first


def test_refreshed_runs(spark, odd):
    events, want = events_by_run(odd), {}
    for run in rows_of(odd, "runs"):
        state = {}
        for e in events.get(run["run_id"], []):
            if e["kind"] in ("status", "log", "error", "link"):
                state["updated_at"] = e["ts"]
            if e["kind"] == "status":
                state["status"] = e["status"]
                if e["status"] in ("completed", "failed"):
                    state["finished_at"] = e["ts"]
            if e["kind"] == "error":
                state["error_message"] = e["message"]
            if e["kind"] == "link":
                state["mlflow_run_id"] = e["mlflow_run_id"]
        want[run["run_id"]] = tuple(state.get(c) or run[c] for c in ("status", "error_message", "mlflow_run_id"))
    once = ledger.refresh_runs(spark, odd)
    assert {r.run_id: (r.status, r.error_message, r.mlflow_run_id) for r in once.collect()} == want
    t = spark.read.schema(TABLES["runs"]).parquet(odd + "/runs.parquet")
    log = spark.read.schema(TABLES["run_events"]).parquet(odd + "/run_events.parquet")
    refreshed = L.refresh_runs(t, log)
    assert sorted(map(repr, L.refresh_runs(refreshed, log).collect())) == sorted(map(repr, refreshed.collect()))


def test_alerts(spark, odd):
    want = {}
    for run, events in events_by_run(odd).items():
        changes = [e for e in events if e["kind"] == "status"]
        for before, e in zip(changes, changes[1:]):
            kinds = [k for k, on in (
                ("training_failed", e["status"] == "failed" and before["status"] == "training"),
                ("evaluation_timeout", before["status"] == "evaluating"
                 and e["ts"] - before["ts"] > pd.Timedelta(seconds=60))) if on]
            for kind in kinds:
                want[run, kind] = want.get((run, kind), 0) + 1
    got = reports.run_alerts(spark, odd, seconds=60).collect()
    assert {(r.run_id, r.alert): r.times for r in got if r.alert != "score_degraded"} == want
    degraded = {r.run_id for r in reports.score_degradation(spark, odd).filter("degraded").collect()}
    assert {r.run_id for r in got if r.alert == "score_degraded"} == degraded


def test_registry_history_and_its_rerun(spark, odd, tmp_path):
    registry = {d["name"]: (0, None) for d in rows_of(odd, "datasets")}
    seeds, version = sorted(rows_of(odd, "dataset_seeds"), key=lambda s: (s["seeding_id"], s["entry_id"])), 0
    for seeding in sorted({s["seeding_id"] for s in seeds}):
        new = [s for s in seeds if s["seeding_id"] == seeding and s["name"] not in registry]
        version += bool(new)
        registry |= {s["name"]: (version, seeding) for s in new}
    got = medallion.dataset_registry_history(spark, odd).collect()
    assert {r.name: (r.version, r.seeding_id) for r in got} == registry and len(got) == len(registry)
    path = str(tmp_path / "history")
    for _ in range(2):
        medallion.run_registry_history(spark, odd, path)
        assert {r.name: (r.version, r.seeding_id) for r in spark.read.parquet(path).collect()} == registry


def test_synced_tags_and_their_rerun(spark, odd):
    key = ["run_id", "target", "key"]
    old = {tuple(t[k] for k in key): t["value"] for t in rows_of(odd, "run_tags")}
    expected = {(r.run_id, r.target, r.key): r.value for r in ledger.reconcile_tags(spark, odd).collect()}
    synced = ledger.sync_tags(spark, odd)
    got = {(r.run_id, r.target, r.key): (r.value, r.change) for r in synced.collect()}
    assert got == {k: (expected.get(k, old.get(k)), "kept" if k not in expected else "added" if k not in old else
                       "unchanged" if old[k] == expected[k] else "updated") for k in old.keys() | expected.keys()}
    again = L.upsert_tags(synced.drop("change"), ledger.reconcile_tags(spark, odd))
    assert again.filter("change in ('added', 'updated')").count() == 0


def test_source_columns(spark, odd):
    train = medallion.bronze_ingest(spark, odd).drop("ingestion_ts")
    mapped = medallion.map_source_columns(spark, odd)
    sources = {d["dataset_id"]: d for d in rows_of(odd, "datasets")}
    want = []
    for row in rows_of(odd, "qa_lines"):
        try:
            record = json.loads(row["line"] or "")
        except ValueError:
            continue
        if isinstance(record, dict) and sources.get(row["dataset_id"], {}).get("dataset_type") == "eval":
            texts = record.get("contexts")
            if isinstance(texts, list):
                texts = "\n".join(t for t in texts if isinstance(t, str)) if any(
                    isinstance(t, str) for t in texts) else None
            if all(v is None or isinstance(v, str) for v in (record.get("question"), record.get("ground_truth"), texts)):
                want.append((row["line_id"], record.get("question"), record.get("ground_truth"), texts))
    rows = [tuple(r) for r in mapped.collect()]
    assert sorted(map(repr, train.select(*mapped.columns).collect())) == sorted(
        map(repr, mapped.join(train.select("line_id").distinct(), "line_id", "left_semi").select(*mapped.columns).collect()))
    assert want and set(want) <= {r[:4] for r in rows}


def test_reset_finds_a_run_once(spark, odd, tmp_path):
    path = str(tmp_path / "events")
    spark.read.schema(TABLES["run_events"]).parquet(odd + "/run_events.parquet").write.parquet(path)
    runs = spark.read.schema(TABLES["runs"]).parquet(odd + "/runs.parquet")
    planned = {r.run_id for r in ledger.run_reset(spark, runs, path, NOW, dry_run=True).collect()}
    assert planned == {r.run_id for r in ledger.run_reset(spark, runs, path, NOW).collect()} != set()
    assert ledger.run_reset(spark, runs, path, NOW).collect() == []


def test_registering_exports_again_adds_nothing(spark, odd, tmp_path):
    path = str(tmp_path / "registry")
    table(spark, "datasets", [{"dataset_id": 7, "name": "old", "file_path": "/x/old.jsonl", "dataset_type": "eval"}]) \
        .write.parquet(path)
    snapshots = table(spark, "snapshots", [
        {"snapshot_id": "s", "training_export_path": "/x/new.jsonl", "evaluation_export_path": "/x/new.jsonl"},
        {"snapshot_id": "t", "training_export_path": "/y/old.jsonl", "evaluation_export_path": ""}])
    for _ in range(2):
        medallion.run_register_datasets(spark, path, snapshots, table(spark, "qa_lines", []), NOW)
        got = sorted((r.dataset_id, r.name, r.dataset_type) for r in spark.read.parquet(path).collect())
        assert got == [(7, "old", "eval"), (8, "new", "train")]


def test_recorded_audits_scores_and_exports(spark, odd, tmp_path):
    results, events = str(tmp_path / "results"), str(tmp_path / "events")
    audit.run_security_audit(spark, odd, results, events, str(tmp_path / "reports"), NOW)
    evaluation.run_evaluation_scoring(spark, odd, str(tmp_path / "r2"), str(tmp_path / "e2"), str(tmp_path / "s"), NOW)
    for path, metrics in ((results, audit.security_audit(spark, odd)),
                          (str(tmp_path / "r2"), evaluation.tracking_metrics(spark, odd))):
        stored = spark.read.schema(TABLES["run_results"]).parquet(path).collect()
        assert sorted((r.run_id, r.metric_name, str(r.metric_value)) for r in stored) == sorted(
            (r.run_id, r.name, str(r.value)) for r in metrics.collect())
        assert len({r.result_id for r in stored}) == len(stored)
    scanned = {r.run_id for r in audit.security_report(spark, odd).collect()}
    assert {r.run_id for r in spark.read.json(str(tmp_path / "reports")).collect()} == scanned
    recorded = sorted((r.run_id, r.seq, r.status) for r in spark.read.parquet(events).collect())
    assert [(r, s) for r, _, s in recorded] == [(r, s) for r in sorted(scanned) for s in ("security_scanning", "completed")]
    assert all(after[1] == before[1] + 1 for before, after in zip(recorded[::2], recorded[1::2]))
    for _ in range(2):
        ledger.run_model_versions(spark, odd, str(tmp_path / "versions"))
        assert spark.read.parquet(str(tmp_path / "versions")).count() == ledger.model_versions(spark, odd).count()
    reports.run_results_export(spark, odd, str(tmp_path / "csv"))
    wide = spark.read.option("header", True).csv(str(tmp_path / "csv"))
    assert wide.count() == reports.results_export(spark, odd).count() and "ml_score" in wide.columns
