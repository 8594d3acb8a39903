"""Operations monitoring: release gate, score degradation, KPIs and stage durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.functions.numeric import round_half_up, sanitize
from curata.operators.ledger import IN_PROGRESS, distinct_events, latest_metric, ML_SCORE_THRESHOLD
from curata.operators.ranking import with_previous


def _scores(results: DataFrame) -> DataFrame:
    """Latest ml_score per run, NaN counting as 0."""
    return latest_metric(results, "ml_score", "_raw").select(
        "run_id", F.when(F.isnan("_raw"), F.lit(0.0)).otherwise(F.col("_raw")).alias("ml_score"))


def release_decisions(results: DataFrame, events: DataFrame, threshold: float = ML_SCORE_THRESHOLD) -> DataFrame:
    """One release decision per scored run from its score and its latest approval or refusal.

    Approval events whose message is neither 'approved' nor 'rejected' are ignored.
    """
    decisive = (F.col("kind") == "approval") & F.col("message").isin("approved", "rejected")
    approvals = distinct_events(events).filter(decisive).groupBy("run_id").agg(
        F.max_by("message", "seq").alias("_msg"))
    joined = _scores(results).join(approvals, "run_id", "left")
    approved = F.when(F.col("_msg") == "approved", F.lit(True)).when(F.col("_msg") == "rejected", F.lit(False))
    below = round_half_up(F.col("ml_score"), 4) < F.lit(threshold)
    decision = (F.when(below, F.lit("rejected")).when(approved == F.lit(False), F.lit("rejected"))
                .when(approved == F.lit(True), F.lit("go_prod")).otherwise(F.lit("waiting")))
    stage = (F.when(below, F.lit("Archived")).when(approved == F.lit(False), F.lit("Archived"))
             .when(approved == F.lit(True), F.lit("Production")))
    return joined.select("run_id", "ml_score", approved.alias("approved"), decision.alias("decision"),
                         stage.alias("stage"))


def score_degradation(runs: DataFrame, results: DataFrame, stat: str = "mean", limit: float = 0.5) -> DataFrame:
    """Mean (or median) score over each scored run and up to four previous scored runs of its experiment."""
    scored = runs.select("run_id", "experiment_name", "created_at").join(_scores(results), "run_id")
    with_win = with_previous(scored, [F.col("created_at"), F.col("run_id")], F.col("ml_score"), 4, "_w", "experiment_name")
    n = F.size("_w")
    if stat == "mean":
        value = F.aggregate("_w", F.lit(0.0), lambda a, x: a + x) / n
    elif stat == "median":
        s = F.array_sort("_w")
        value = F.when(n % 2 == 1, F.element_at(s, (n / 2).cast("int") + 1)).otherwise(
            (F.element_at(s, (n / 2).cast("int")) + F.element_at(s, (n / 2).cast("int") + 1)) / 2)
    else:
        raise ValueError(f"stat must be 'mean' or 'median', not {stat!r}")
    return with_win.select("run_id", "experiment_name", n.cast("int").alias("runs"),
                           value.cast("double").alias("window_stat"), (value < F.lit(limit)).alias("degraded"))


def run_alerts(runs: DataFrame, results: DataFrame, events: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per run and kind of alert: how often it occurred and when last.

    'training_failed': a training ended in failure; 'evaluation_timeout': an evaluation took more
    than ``seconds``; 'score_degraded': the recent scores of the run's experiment are low.
    """
    before = Window.partitionBy("run_id").orderBy("seq")
    changes = distinct_events(events).filter(F.col("kind") == "status").select(
        "run_id", "status", "ts", F.lag("status").over(before).alias("_from"), F.lag("ts").over(before).alias("_since"))
    took = F.unix_micros("ts") - F.unix_micros("_since")
    alerts = F.array(
        F.when((F.col("status") == "failed") & (F.col("_from") == "training"), F.lit("training_failed")),
        F.when((F.col("_from") == "evaluating") & (took > F.lit(seconds * 1_000_000)), F.lit("evaluation_timeout")))
    occurred = changes.select("run_id", "ts", F.explode(F.array_compact(alerts)).alias("alert")) \
        .groupBy("run_id", "alert").agg(F.count(F.lit(1)).alias("times"), F.max("ts").alias("last_at"))
    degraded = score_degradation(runs, results).filter("degraded").select(
        "run_id", F.lit("score_degraded").alias("alert"), F.lit(1).cast("long").alias("times"),
        F.lit(None).cast("timestamp").alias("last_at"))
    return occurred.unionByName(degraded)


def run_kpis(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Active runs, mean composite score and success rate, in one row."""
    counts = runs.agg(
        F.count_if(F.col("status").isin(*IN_PROGRESS)).alias("active_runs"),
        F.count_if(F.col("status") == "completed").alias("_ok"),
        F.count_if(F.col("status") == "failed").alias("_failed"))
    mean = _scores(results).join(runs.select("run_id"), "run_id", "left_semi").agg(
        F.avg("ml_score").alias("mean_ml_score"))
    return counts.crossJoin(mean).select(
        F.col("active_runs").cast("long"), "mean_ml_score",
        F.try_divide(F.col("_ok").cast("double"), (F.col("_ok") + F.col("_failed")).cast("double"))
        .alias("success_rate"))


def stage_durations(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Mean, p50 and p95 seconds per stay in each status (approximate percentiles)."""
    status = distinct_events(events).filter(F.col("kind") == "status").select("run_id", "seq", "ts", "status")
    w = Window.partitionBy("run_id").orderBy("seq")
    stays = status.select("status", (F.lead("ts").over(w).cast("double") - F.col("ts").cast("double"))
                          .alias("seconds")).filter(F.col("seconds").isNotNull())
    return stays.groupBy(F.col("status").alias("stage")).agg(
        F.count(F.lit(1)).alias("stays"),
        (F.sum((F.col("seconds") * 1000000).cast("long")) / F.count(F.lit(1)) / 1000000.0).alias("mean_seconds"),
        F.percentile_approx("seconds", 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx("seconds", 0.95, accuracy).alias("p95_seconds"))
