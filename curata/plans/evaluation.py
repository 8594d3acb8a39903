"""Training-preparation and evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.tokenizer import END_OF_TEXT, load_encoder
from curata.operators import evaluation as E
from curata.operators import ledger as L
from curata.operators import training as TR
from curata.operators.lineage import resolve_run_datasets
from curata.sources import layers
from curata.sources.tables import Tables


def training_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fine-tuning prompt of every training record."""
    t = Tables(spark, data_dir)
    return TR.training_prompts(t.qa_lines, t.datasets)


def training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which encoded examples (dataset and length) each finetune run trains on."""
    t = Tables(spark, data_dir)
    paths = resolve_run_datasets(t.runs.filter(F.col("task_type") == "finetune"), t.datasets, t.snapshots) \
        .filter((F.col("role") == "train") & (F.col("verdict") == "ok")).select("run_id", "path")
    return TR.training_sets(t.runs, paths, t.datasets)


def encode_training_examples(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Input ids, mask and labels of every training prompt, for each length that some run uses.

    vocabulary: see ``load_encoder``.  The id that ends a text fills up short examples.
    """
    return TR.encode_examples(training_prompts(spark, data_dir), training_sets(spark, data_dir),
                              load_encoder(spark, vocabulary), END_OF_TEXT)


def _samples(t: Tables) -> DataFrame:
    return E.eval_lines(t.qa_lines, t.datasets)


def eval_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generation prompt of every evaluation sample."""
    return E.eval_prompts(_samples(Tables(spark, data_dir)))


def generation_budget(spark: SparkSession, data_dir: str, max_pos: int = 512) -> DataFrame:
    return E.generation_budget(eval_prompts(spark, data_dir), max_pos)


def _run_datasets(t: Tables) -> DataFrame:
    return E.run_datasets(t.runs, t.datasets, t.snapshots)


def generate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One generated answer per evaluation sample of each finetune run; runs with the same answers share their rows."""
    t = Tables(spark, data_dir)
    return E.generate_answers(_run_datasets(t), _samples(t))


def substitute_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluated run and sample: the answer that is scored, the dataset's kept aside for finetune runs.

    Runs that evaluate the same answers share their rows: see ``with_same_runs`` and ``per_run``.
    """
    t = Tables(spark, data_dir)
    run_ds, samples = _run_datasets(t), _samples(t)
    return E.substitute_answers(run_ds, E.generate_answers(run_ds, samples), samples)


def _judged(t: Tables) -> DataFrame:
    """Per evaluated run and sample, the four default-judge scores; runs with the same answers share their rows."""
    return E.judged_run_samples(_run_datasets(t), _samples(t))


def _metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return _judged(Tables(spark, data_dir)).select("run_id", "same_as", "sample_id", metric)


def faithfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of answer statements supported by the contexts, per run and sample."""
    return _metric(spark, data_dir, "faithfulness")


def answer_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean similarity of the question with the questions that its answer answers, per run and sample."""
    return _metric(spark, data_dir, "answer_relevancy")


def context_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the ranked contexts that support the ground truth."""
    return _metric(spark, data_dir, "context_precision")


def context_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ground-truth statements supported by the contexts, per run and sample."""
    return _metric(spark, data_dir, "context_recall")


def selected_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return E.selected_metrics(t.runs, t.qa_lines)


def sanitize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.sanitize_scores(Tables(spark, data_dir).sample_scores)


def mean_scores(spark: SparkSession, data_dir: str, nan: str = "zero") -> DataFrame:
    return E.mean_scores(Tables(spark, data_dir).sample_scores, nan)


def ml_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.ml_scores(Tables(spark, data_dir).sample_scores)


def validation_verdicts(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    return E.validation_verdicts(Tables(spark, data_dir).sample_scores, threshold)


def tracking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return E.tracking_metrics(t.sample_scores, t.runs)


def evaluation_scoring(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Per-run means, composite score and verdict from the recorded per-sample scores."""
    return E.evaluation_scoring(Tables(spark, data_dir).sample_scores, threshold)


def run_evaluation_scoring(spark: SparkSession, data_dir: str, results_path: str, events_path: str,
                           export_path: str, now, threshold: float = 0.7) -> DataFrame:
    """Record the scoring: tracking rows to results, a completed event per run, scores as JSON."""
    t = Tables(spark, data_dir)
    scored = E.evaluation_scoring(t.sample_scores, threshold)
    metrics = E.tracking_metrics(t.sample_scores, t.runs)
    layers.append_layer(L.result_rows(metrics, t.run_results, now), results_path)
    layers.append_layer(L.status_events(scored.select("run_id"), t.run_events, now, "completed"), events_path)
    layers.export_json(E.sanitize_scores(t.sample_scores), export_path)
    return scored


def inference_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per generated sample: question, model answer, ground truth and sanitised recorded scores."""
    t = Tables(spark, data_dir)
    samples = _samples(t)
    return E.inference_table(samples, E.generate_answers(_run_datasets(t), samples), t.sample_scores)


def run_inference_export(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the inference table as JSON Lines to a new folder."""
    layers.export_json(inference_table(spark, data_dir), path)


def evaluate_runs(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The whole evaluation job with the default model and judge: means, composite and verdict per run."""
    t = Tables(spark, data_dir)
    return E.evaluate_runs(t.runs, _run_datasets(t), _samples(t), threshold)
