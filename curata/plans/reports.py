"""Report jobs over the ledger."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import monitoring as M
from curata.operators import reports as R
from curata.operators import spread, timelines
from curata.session import checkpoint_dir
from curata.sources import layers
from curata.sources.tables import Tables


def _board(t: Tables) -> DataFrame:
    return R.eval_leaderboard(t.runs, t.run_results, t.datasets)


def metrics_wide(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    return R.metrics_wide(Tables(spark, data_dir).run_results, names)


def eval_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of completed training and evaluation runs."""
    return R.leaderboard_columns(_board(Tables(spark, data_dir)))


def scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.scores_long(_board(Tables(spark, data_dir)))


def champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard run with the highest mean score."""
    return R.champion(_board(Tables(spark, data_dir)))


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.training_metrics(Tables(spark, data_dir).run_results)


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.training_report(_board(t), t.run_results)


def results_export(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.results_export(_board(t), t.run_results)


def security_run_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.security_run_buckets(Tables(spark, data_dir).runs)


def security_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.security_scorecard(t.runs, t.run_results)


def security_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.security_bands(t.runs, t.run_results)


def security_long(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.security_long(t.runs, t.run_results)


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_progress(Tables(spark, data_dir).runs)


def result_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.result_labels(Tables(spark, data_dir).run_results)


def release_decisions(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.release_decisions(t.run_results, t.run_events, threshold)


def score_degradation(spark: SparkSession, data_dir: str, stat: str = "mean", limit: float = 0.5) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.score_degradation(t.runs, t.run_results, stat, limit)


def run_alerts(spark: SparkSession, data_dir: str, seconds: int = 3600) -> DataFrame:
    """Failed trainings, slow evaluations and degraded scores of each run."""
    t = Tables(spark, data_dir)
    return M.run_alerts(t.runs, t.run_results, t.run_events, seconds)


def run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.run_kpis(t.runs, t.run_results)


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stage_durations(Tables(spark, data_dir).run_events)


def run_results_export(spark: SparkSession, data_dir: str, csv_path: str) -> None:
    """Write the exported metrics as CSV with one column per metric name seen."""
    export = results_export(spark, data_dir)
    names = export.select(F.explode(F.map_keys("metrics")).alias("name")).distinct().orderBy("name").collect()
    layers.export_csv(export.select("run_id", "model_name", "model_id", "task_type", "date",
                                    *[F.col("metrics")[n.name].alias(n.name) for n in names]), csv_path)


def stage_load(spark: SparkSession, data_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """The most runs that were in each stage at once, day by day."""
    return timelines.stage_load(Tables(spark, data_dir).run_events, until)


def run_daily_summaries(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store one summary of the judge scores per model, metric and day."""
    t = Tables(spark, data_dir)
    layers.write_new(spread.daily_summaries(t.sample_scores, t.runs), path)


def model_score_spread(spark: SparkSession, data_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Number, mean and percentiles of each model's judge scores over a period, read from stored summaries."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/score-summaries-{uuid.uuid4().hex}"
    run_daily_summaries(spark, data_dir, path)
    return spread.score_spread(layers.read_layer(spark, path), first_day, last_day)
