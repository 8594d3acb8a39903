"""The spread of judge scores over any period, from daily summaries that can be merged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scores that a sketch keeps at full detail.  Ranks read from it are then well within 1 %, merged or not.
SKETCH_SIZE = 4_000
PARTS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def daily_summaries(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per model, metric and day on which its runs were created.

    ``scores`` and ``total`` are exact; ``sketch`` holds the spread in bounded space.  Null scores are
    skipped, those that are not a number count as 0.  Scores are summed up per run before they meet the runs.
    """
    score = F.when(F.isnan("score"), 0.0).otherwise(F.col("score"))
    by_run = scores.where("score is not null").select("run_id", "metric", score.alias("score")).groupBy("run_id", "metric").agg(
        F.count("*").alias("scores"), F.sum("score").alias("total"), F.kll_sketch_agg_double("score", SKETCH_SIZE).alias("sketch"))
    return by_run.join(runs.select("run_id", "model_name", F.to_date("created_at").alias("day")), "run_id") \
        .groupBy("model_name", "metric", "day").agg(*merged())


def merged() -> list:
    return [F.sum("scores").alias("scores"), F.sum("total").alias("total"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")]


def score_spread(summaries: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Number, mean and percentiles of the scores per model and metric, both days included; by default all days."""
    since = F.lit(True) if first_day is None else F.col("day") >= F.lit(first_day)
    until = F.lit(True) if last_day is None else F.col("day") <= F.lit(last_day)
    groups = summaries.where(since & until).groupBy("model_name", "metric").agg(*merged())
    return groups.select("model_name", "metric", "scores", (F.col("total") / F.col("scores")).alias("mean_score"), *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in PARTS.items()])
