"""Explicit schemas of the project's tables, so no job pays for schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

REF = T.StructType([
    T.StructField("catalog", T.StringType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("reference", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
])

LORA = T.StructType([
    T.StructField("r", T.LongType()),
    T.StructField("lora_alpha", T.LongType()),
    T.StructField("lora_dropout", T.DoubleType()),
    T.StructField("target_modules", T.ArrayType(T.StringType())),
])

TRAINING_PARAMS = T.StructType([
    T.StructField("epochs", T.LongType()),
    T.StructField("batch_size", T.LongType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("warmup_steps", T.LongType()),
    T.StructField("max_seq_length", T.LongType()),
    T.StructField("gradient_accumulation_steps", T.LongType()),
    T.StructField("fp16", T.BooleanType()),
    T.StructField("lora", LORA),
])

# Evaluation metrics, in the order the composite score weights them.
EVAL_METRICS = ["faithfulness", "answer_relevancy", "context_precision", "context_recall"]

RAGAS_METRICS = T.StructType([T.StructField(m, T.BooleanType()) for m in EVAL_METRICS])

SECURITY_FLAGS = ["modelscan_enabled", "training_data_audit", "prompt_injection", "pii_leakage",
                  "toxicity", "bias", "hallucination", "dos_resilience"]

SECURITY_CONFIG = T.StructType(
    [T.StructField(f, T.BooleanType()) for f in SECURITY_FLAGS]
    + [T.StructField("max_probes_per_category", T.LongType()),
       T.StructField("timeout_per_probe_seconds", T.LongType())])

TABLES: dict[str, T.StructType] = {
    "datasets": T.StructType([
        T.StructField("dataset_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("dataset_type", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "snapshots": T.StructType([
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("catalog", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("catalog_commit_id", T.StringType()),
        T.StructField("materialized_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("training_export_path", T.StringType()),
        T.StructField("evaluation_export_path", T.StringType()),
    ]),
    "qa_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "run_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("task_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("train_dataset_id", T.LongType()),
        T.StructField("eval_dataset_id", T.LongType()),
        T.StructField("train_lakehouse_ref", REF),
        T.StructField("eval_lakehouse_ref", REF),
        T.StructField("training_params", TRAINING_PARAMS),
        T.StructField("ragas_metrics_config", RAGAS_METRICS),
        T.StructField("security_config", SECURITY_CONFIG),
        T.StructField("register_model", T.BooleanType()),
        T.StructField("config_snapshot", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("mlflow_run_id", T.StringType()),
        T.StructField("mlflow_model_name", T.StringType()),
        T.StructField("mlflow_model_version", T.StringType()),
        T.StructField("prefect_flow_run_id", T.StringType()),
    ]),
    "run_events": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("mlflow_run_id", T.StringType()),
        T.StructField("mlflow_model_name", T.StringType()),
        T.StructField("mlflow_model_version", T.StringType()),
    ]),
    "run_results": T.StructType([
        T.StructField("result_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "sample_scores": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]),
    "scan_outcomes": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("scanner", T.StringType()),
        T.StructField("probe", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("report", T.StringType()),
        T.StructField("scanned_at", T.TimestampType()),
    ]),
    "probe_lines": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("probe", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "red_team_attacks": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("attack_no", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]),
    "model_files": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "run_tags": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "dataset_seeds": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("seeding_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("dataset_type", T.StringType()),
    ]),
}

BRONZE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("ingestion_ts", T.TimestampType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
])

BRONZE_COLUMNS = [f.name for f in BRONZE.fields]
LINEAGE_COLUMNS = ["ingestion_ts", "source_id", "batch_id"]
QA_TEXT_COLUMNS = ["question", "answer", "context"]

SNAPSHOT_MANIFEST = TABLES["snapshots"]
