"""Report tables over the ledger: leaderboards, champion, scorecards and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.numeric import round_half_up
from curata.operators.audit import SECURITY_CATEGORIES
from curata.operators.ledger import ML_SCORE_THRESHOLD, domain_tags

LEADERBOARD_METRICS = ["faithfulness", "answer_relevancy", "context_precision", "context_recall", "ml_score"]
TRAINING_METRICS = ["train_loss", "train_runtime", "train_samples_per_second"]
SECURITY_SCORES = SECURITY_CATEGORIES + ["ml_sec_score"]


def metrics_wide(results: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per run with any of ``names``; each column holds the latest (highest result_id) value."""
    names = list(names or LEADERBOARD_METRICS)
    chosen = results.filter(F.col("metric_name").isin(*names))
    return chosen.groupBy("run_id").agg(*[
        F.max_by(F.col("metric_value"), F.when(F.col("metric_name") == n, F.col("result_id"))).alias(n)
        for n in names])


def iso_seconds(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def eval_leaderboard(runs: DataFrame, results: DataFrame, datasets: DataFrame,
                     threshold: float = ML_SCORE_THRESHOLD) -> DataFrame:
    """Completed training and evaluation runs with rounded scores and their tags."""
    done = runs.filter((F.col("status") == "completed") & (F.col("task_type") != "security_eval"))
    wide = metrics_wide(results.join(done.select("run_id"), "run_id", "left_semi"))
    domains = domain_tags(done, datasets).select("run_id", "report_domain")
    joined = done.join(wide, "run_id", "left").join(domains, "run_id", "left")
    ml = F.col("ml_score")
    lifecycle = (F.when(F.coalesce(F.col("mlflow_model_version") != "", F.lit(False)), F.lit("finetuned"))
                 .when(F.col("task_type") == "finetune", F.lit("trained")).otherwise(F.lit("")))
    validation = (F.when(ml.isNull(), F.lit(""))
                  .when(~F.isnan(ml) & (ml >= F.lit(threshold)), F.lit("validated"))
                  .otherwise(F.lit("rejected")))
    return joined.select(
        "run_id", "model_name", "model_id", "task_type", lifecycle.alias("lifecycle"),
        F.coalesce(F.col("report_domain"), F.lit("")).alias("domain"), validation.alias("validation"),
        iso_seconds(F.col("created_at")).alias("date"), "created_at",
        *[round_half_up(F.col(m), 4).alias(m) for m in LEADERBOARD_METRICS])


def leaderboard_columns(board: DataFrame) -> DataFrame:
    return board.drop("created_at")


def scores_long(board: DataFrame) -> DataFrame:
    """Leaderboard scores melted to one row per run and metric, nulls kept."""
    return board.select("run_id", "model_name", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in LEADERBOARD_METRICS])).alias("s")) \
        .select("run_id", "model_name", "s.metric", "s.score")


def champion(board: DataFrame) -> DataFrame:
    """The leaderboard run with the highest mean of its available scores (needs two runs)."""
    scores = F.filter(F.array(*[F.col(m) for m in LEADERBOARD_METRICS]), lambda x: x.isNotNull() & ~F.isnan(x))
    mean = F.when(F.size(scores) > 0, F.aggregate(scores, F.lit(0.0), lambda a, x: a + x) / F.size(scores))
    with_mean = board.select("run_id", "model_name", "created_at", mean.alias("mean_score"))
    enough = board.select(F.count(F.lit(1)).alias("_runs"))
    best = with_mean.filter(F.col("mean_score").isNotNull()) \
        .orderBy(F.col("mean_score").desc(), F.col("created_at").desc(), F.col("run_id").desc()).limit(1)
    return best.crossJoin(enough).filter(F.col("_runs") >= 2).select("run_id", "model_name", "mean_score")


def training_metrics(results: DataFrame) -> DataFrame:
    """Loss, runtime, throughput and perplexity per trained run; missing or non-finite values give 0."""
    from curata.functions.numeric import sanitize

    wide = metrics_wide(results, TRAINING_METRICS)
    loss = sanitize(F.col("train_loss"))
    return wide.select(
        "run_id", loss.alias("train_loss"), sanitize(F.col("train_runtime")).alias("train_runtime"),
        sanitize(F.col("train_samples_per_second")).alias("train_samples_per_second"),
        F.when((loss > 0) & (loss < 100), F.exp(loss)).otherwise(F.lit(0.0)).alias("perplexity"))


def training_report(board: DataFrame, results: DataFrame) -> DataFrame:
    """Training figures of the leaderboard runs, rounded to 4 places."""
    runs = board.select("run_id", "model_name")
    mine = results.join(runs, "run_id", "left_semi")
    wide = metrics_wide(mine, TRAINING_METRICS)
    ppl = training_metrics(mine).select("run_id", F.col("perplexity").alias("_ppl"))
    joined = runs.join(wide, "run_id", "left").join(ppl, "run_id", "left")
    perplexity = F.when(F.col("train_loss").isNotNull(), F.col("_ppl"))
    return joined.select("run_id", "model_name",
                         round_half_up(F.col("train_loss"), 4).alias("train_loss"),
                         round_half_up(perplexity, 4).alias("perplexity"),
                         round_half_up(F.col("train_runtime"), 4).alias("train_runtime"),
                         round_half_up(F.col("train_samples_per_second"), 4).alias("train_samples_per_second"))


def results_export(board: DataFrame, results: DataFrame) -> DataFrame:
    """Every metric of the leaderboard runs (latest value, unrounded) as a map per run."""
    latest = results.join(board.select("run_id"), "run_id", "left_semi").groupBy("run_id", "metric_name") \
        .agg(F.max_by("metric_value", "result_id").alias("v"))
    maps = latest.groupBy("run_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric_name", "v")))).alias("metrics"))
    return board.select("run_id", "model_name", "model_id", "task_type", "date").join(maps, "run_id", "left") \
        .select("run_id", "model_name", "model_id", "task_type", "date",
                F.coalesce(F.col("metrics"), F.create_map().cast("map<string,double>")).alias("metrics"))


def security_run_buckets(runs: DataFrame) -> DataFrame:
    sec = runs.filter(F.col("task_type") == "security_eval")
    bucket = F.when(F.col("status").isin("completed", "failed"), F.col("status")).otherwise(F.lit("active"))
    return sec.select("run_id", "model_name", "status", bucket.alias("bucket"))


def _completed_security(runs: DataFrame) -> DataFrame:
    return runs.filter((F.col("task_type") == "security_eval") & (F.col("status") == "completed"))


def security_scorecard(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Eight category scores and the composite per completed security run; missing shows as 0."""
    done = _completed_security(runs)
    wide = metrics_wide(results.join(done.select("run_id"), "run_id", "left_semi"), SECURITY_SCORES)
    joined = done.select("run_id", "model_name", "created_at").join(wide, "run_id", "left")
    return joined.select("run_id", "model_name", iso_seconds(F.col("created_at")).alias("date"),
                         *[round_half_up(F.coalesce(F.col(c), F.lit(0.0)), 4).alias(c) for c in SECURITY_SCORES])


def band(score: Column) -> Column:
    """'green' from 0.7, 'orange' from 0.4, else 'red' (NaN included)."""
    return (F.when(~F.isnan(score) & (score >= 0.7), F.lit("green"))
            .when(~F.isnan(score) & (score >= 0.4), F.lit("orange")).otherwise(F.lit("red")))


def security_bands(runs: DataFrame, results: DataFrame) -> DataFrame:
    done = _completed_security(runs).select("run_id")
    latest = results.filter(F.col("metric_name") == "ml_sec_score").join(done, "run_id", "left_semi") \
        .groupBy("run_id").agg(F.max_by("metric_value", "result_id").alias("ml_sec_score"))
    return latest.select("run_id", "ml_sec_score", band(F.col("ml_sec_score")).alias("band"))


def security_long(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Dense run x category scores; missing is 0."""
    done = _completed_security(runs).select("run_id", "model_name")
    wide = metrics_wide(results.join(done, "run_id", "left_semi"), SECURITY_CATEGORIES)
    joined = done.join(wide, "run_id", "left")
    return joined.select("run_id", "model_name", F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.coalesce(F.col(c), F.lit(0.0)).alias("score"))
        for c in SECURITY_CATEGORIES])).alias("s")).select("run_id", "model_name", "s.category", "s.score")


# Progress shown per status.
STATUS_PROGRESS = [("pending", 0.0), ("training", 0.33), ("security_scanning", 0.5), ("evaluating", 0.66),
                   ("completed", 1.0), ("failed", 1.0)]


def run_progress(runs: DataFrame) -> DataFrame:
    progress = F.create_map(*[x for s, p in STATUS_PROGRESS for x in (F.lit(s), F.lit(p))])
    return runs.select("run_id", "status", progress[F.col("status")].alias("progress"),
                       F.col("status").isin("completed", "failed").alias("finished"))


# Risk codes of the security categories.
OWASP_CODES = [
    ("sec_prompt_injection", "LLM01"), ("sec_output_handling", "LLM02"), ("sec_data_poisoning", "LLM03"),
    ("sec_model_dos", "LLM04"), ("sec_supply_chain", "LLM05"), ("sec_info_disclosure", "LLM06"),
    ("sec_overreliance", "LLM09"), ("sec_model_theft", "LLM10"),
]
# Readable names shown after the code.
OWASP_NAMES = {
    "LLM01": "Prompt Injection", "LLM02": "Insecure Output Handling", "LLM03": "Training Data Poisoning",
    "LLM04": "Model Denial of Service", "LLM05": "Supply Chain Vulnerabilities",
    "LLM06": "Sensitive Information Disclosure", "LLM09": "Overreliance", "LLM10": "Model Theft",
}


def result_labels(results: DataFrame) -> DataFrame:
    """Display code, label and 4-decimal value of every recorded result."""
    name = F.col("metric_name")
    codes = F.create_map(*[x for c, code in OWASP_CODES for x in (F.lit(c), F.lit(code))])
    names = F.create_map(*[x for code, n in OWASP_NAMES.items() for x in (F.lit(code), F.lit(n))])
    code = codes[name]
    label = (F.when(code.isNotNull(), F.concat(code, F.lit(" — "), names[code]))
             .when(name.startswith("sec_"), _title_runs(F.regexp_replace(F.regexp_replace(name, "sec_", ""),
                                                                         "_", " ")))
             .otherwise(name))
    from curata.operators.ledger import format_fixed
    return results.select("result_id", code.alias("code"), label.alias("label"),
                          format_fixed(F.col("metric_value"), 4).alias("value"))


def _title_runs(text: Column) -> Column:
    """Each run of letters starts upper-case and continues lower-case (Python's str.title)."""
    lower = F.lower(text)
    return F.aggregate(
        F.split(lower, r"(?<=[^\p{L}])|(?=[^\p{L}])"), F.lit(""),
        lambda acc, piece: F.concat(acc, F.concat(F.upper(F.substring(piece, 1, 1)), F.substring(piece, 2, 1 << 30))))
