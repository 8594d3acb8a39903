"""Windows over stretches, score spreads and model governance against plain Python."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.operators import governance, ranking, spread
from curata.operators.monitoring import release_decisions
from curata.operators.ledger import refresh_runs
from curata.plans import ledger, medallion
from tests.rows import table

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_previous_rows_cross_stretches(spark, monkeypatch):
    monkeypatch.setattr(ranking, "STRETCH", 7)
    rows = [(g, (i * 37) % 101) for g, n in (("large", 101), ("small", 3), (None, 9)) for i in range(n)]
    df = spark.createDataFrame(rows, "name string, at int")
    got = ranking.with_previous(df, [F.col("at")], F.col("at"), 4, "recent", "name").collect()
    groups = defaultdict(list)
    for name, at in sorted(rows, key=str):
        groups[name].append(at)
    want = {(name, at): sorted(ats)[max(0, i - 4):i + 1] for name, ats in groups.items() for i, at in enumerate(sorted(ats))}
    assert len(got) == len(rows) and {(r.name, r.at): r.recent for r in got} == want


@pytest.mark.parametrize("days", [None, (dt.date(2026, 1, 2), dt.date(2026, 1, 3))])
def test_percentiles_from_daily_summaries_stay_within_one_percent(spark, days):
    chance = np.random.default_rng(1)
    runs = [{"run_id": i, "model_name": f"m{i % 2}", "created_at": dt.datetime(2026, 1, 1 + i // 10, tzinfo=dt.timezone.utc)}
            for i in range(40)]
    scores = [(int(r), "faithfulness", float(s)) for r, s in zip(chance.integers(0, 42, 60_000), chance.beta(2, 5, 60_000).round(3))]
    scores += [(1, "recall", float("nan")), (1, "recall", None), (11, "recall", 0.5)]
    summaries = spread.daily_summaries(spark.createDataFrame(scores, "run_id long, metric string, score double"), table(spark, "runs", runs))
    groups, day = defaultdict(list), {r["run_id"]: r["created_at"].date() for r in runs}
    for run, metric, score in scores:
        if run in day and score is not None and (days is None or days[0] <= day[run] <= days[1]):
            groups[f"m{run % 2}", metric].append(0.0 if np.isnan(score) else score)
    got = {(r.model_name, r.metric): r for r in spread.score_spread(summaries, *(days or ())).collect()}
    assert set(got) == set(groups)
    for key, own in groups.items():
        row, own = got[key], np.sort(own)
        assert row.scores == len(own) and row.mean_score == pytest.approx(own.mean())
        for value, part in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            ranks = np.searchsorted(own, value, "left") + 1, np.searchsorted(own, value, "right")
            assert value in own and max(ranks[0] - part * len(own), part * len(own) - ranks[1]) <= max(1, 0.01 * len(own))


def test_released_versions_follow_their_latest_decision(spark, data_dirs):
    run = lambda i, version, name="m": {"run_id": i, "mlflow_model_name": name, "mlflow_model_version": version}
    runs = table(spark, "runs", [run(1, "1"), run(2, "1"), run(3, "1"), run(4, "2"), run(5, ""), run(6, "3"), run(7, "4")])
    result = lambda i, score: {"result_id": i, "run_id": i, "metric_name": "ml_score", "metric_value": score}
    results = table(spark, "run_results", [result(1, 0.9), result(2, 0.1), result(3, 0.9), result(4, 0.9), result(5, 0.9), result(6, 0.8)])
    approved = lambda i: {"run_id": i, "seq": 1, "ts": NOW, "kind": "approval", "message": "approved"}
    events = table(spark, "run_events", [approved(1), approved(4), approved(4)])
    released = governance.release_models(runs, events, results)
    assert {tuple(r) for r in released.collect()} == {
        ("m", "1", "Archived", "rejected", 2), ("m", "2", "Production", "go_prod", 4), ("m", "3", "None", None, None),
        ("m", "4", "None", None, None)}
    tags = governance.release_tags(released, governance.versioned_runs(runs, events))
    assert {(r.run_id, r.value) for r in tags.collect()} == {(1, "rejected"), (2, "rejected"), (3, "rejected"), (4, "go_prod")}


def test_releasing_again_changes_nothing(spark, data_dirs, tmp_path):
    release = lambda: ledger.run_release_models(spark, data_dirs["odd"], str(tmp_path / "stages"), str(tmp_path / "tags"),
                                                ("release_t", "stages"), ("release_t", "tags"))
    read = lambda: [sorted(map(str, spark.table(f"release_t.{t}").collect())) for t in ("stages", "tags")]
    release()
    first = read()
    release()
    assert read() == first
    before = spark.read.parquet(data_dirs["odd"] + "/run_tags.parquet").where("key <> 'deployment_status'")
    kept = spark.table("release_t.tags").where("key <> 'deployment_status'")
    assert before.select(*kept.columns).exceptAll(kept).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_releases_match_a_plain_version(spark, data_dirs, folder):
    if folder not in data_dirs:
        pytest.skip("no data")
    from curata.sources.tables import Tables
    t = Tables(spark, data_dirs[folder])
    decisions = {r.run_id: r.decision for r in release_decisions(t.run_results, t.run_events).collect()}
    want = {}
    for r in sorted(refresh_runs(t.runs, t.run_events).collect(), key=lambda r: r.run_id):
        if r.mlflow_model_name and r.mlflow_model_version:
            key = r.mlflow_model_name, r.mlflow_model_version
            want.setdefault(key, ("None", None, None))
            if decisions.get(r.run_id) in governance.STAGES:
                want[key] = governance.STAGES[decisions[r.run_id]], decisions[r.run_id], r.run_id
    assert {(r[0], r[1]): tuple(r)[2:] for r in ledger.release_models(spark, data_dirs[folder]).collect()} == want


def test_every_version_has_one_card(spark, data_dirs):
    folder = data_dirs["sf0.01"]
    versions = {r.run_id: (r.model_name, r.version) for r in ledger.model_versions(spark, folder).collect()}
    cards = ledger.model_cards(spark, folder).collect()
    assert len(cards) == len(versions) and {r.run_id: (r.model_name, r.version) for r in cards} == versions
    paths = {r.run_id: r for r in ledger.resolve_run_datasets(spark, folder).where("role = 'train'").collect()}
    for card in cards:
        found = paths.get(card.run_id)
        assert card.train_path == (found and found.path)
        assert card.snapshot_id is None or found.source == "snapshot"
    assert any(c.snapshot_id for c in cards) and any(c.sec_data_poisoning is not None for c in cards)


def test_cleanup_keeps_all_other_rows(spark, data_dirs):
    folder = data_dirs["sf0.01"]
    now = NOW - dt.timedelta(days=60)
    gone = {(r.source_id, r.batch_id) for r in medallion.expired_batches(spark, folder, now).collect()}
    rows = {r.line_id: (r.source_id, r.batch_id) for r in medallion.bronze_ingest(spark, folder).collect()}
    kept = {r.line_id for r in medallion.retention_cleanup(spark, folder, now).collect()}
    assert gone and kept == {i for i, batch in rows.items() if batch not in gone}
