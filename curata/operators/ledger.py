"""Run ledger: requests, current state from update events, results and maintenance jobs.

The ledger is append-only: every update a worker sends is a row of ``run_events``
keyed by ``(run_id, seq)``.  Current state is derived with aggregations ordered by
``seq`` (never by wall-clock time), so late, repeated or out-of-order deliveries
cannot change the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.text import is_empty, is_unicode_blank, strip_unicode
from curata.functions import jsonline
from curata.operators.ranking import newest_first, positions
from curata.schemas import TABLES

IN_PROGRESS = ["training", "evaluating", "security_scanning"]
FINISHED = ["completed", "failed"]

# ---------------------------------------------------------------- requests

_REF_FIELDS = ["catalog", "namespace", "table", "reference", "snapshot_id"]
_REF_REQUIRED = ["namespace", "table", "snapshot_id"]

# Request schema: field -> (JSON kind, rule); rule is 'required' (absent or null is
# invalid), 'default' (absent is fine, null is invalid) or 'optional' (null is fine).
REQUEST_FIELDS = {
    "experiment_name": ("string", "default"),
    "model_name": ("string", "required"),
    "model_id": ("string", "required"),
    "task_type": ("string", "required"),
    "train_dataset_id": ("int", "optional"),
    "eval_dataset_id": ("int", "optional"),
    "training_params": ("object", "optional"),
    "ragas_metrics": ("object", "default"),
    "security_config": ("object", "optional"),
    "train_lakehouse_ref": ("object", "optional"),
    "eval_lakehouse_ref": ("object", "optional"),
    "register_model": ("bool", "default"),
}
TRAINING_PARAM_FIELDS = {
    "epochs": "int", "batch_size": "int", "learning_rate": "number", "warmup_steps": "int",
    "max_seq_length": "int", "gradient_accumulation_steps": "int", "fp16": "bool",
}
LORA_FIELDS = {"r": "int", "lora_alpha": "int", "lora_dropout": "number", "target_modules": "string_array"}
RAGAS_FIELDS = {m: "bool" for m in ["faithfulness", "answer_relevancy", "context_precision", "context_recall"]}
SECURITY_FIELDS = {**{f: "bool" for f in ["modelscan_enabled", "training_data_audit", "prompt_injection",
                                          "pii_leakage", "toxicity", "bias", "hallucination", "dos_resilience"]},
                   "max_probes_per_category": "int", "timeout_per_probe_seconds": "int"}


def _kind_ok(type_name: Column, kind: str, value: Column) -> Column:
    if kind == "string":
        return type_name == "STRING"
    if kind == "bool":
        return type_name == "BOOLEAN"
    if kind == "object":
        return type_name.startswith("OBJECT")
    if kind == "int":
        return type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | type_name.rlike(r"^DECIMAL\(\d+,0\)$")
    if kind == "number":
        return type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | type_name.startswith("DECIMAL")
    if kind == "string_array":
        return type_name.isin("ARRAY<STRING>", "ARRAY<VOID>") | (type_name == "ARRAY<VARIANT>") & F.forall(
            F.try_variant_get(value, "$", "array<variant>"),
            lambda e: F.schema_of_variant(e) == "STRING")
    raise ValueError(kind)


def _value(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _field_problems(v: Column, base: str, spec: dict[str, str], nullable: set[str]) -> Column:
    """True when a field under ``base`` has the wrong type or is null without being nullable."""
    bad = F.lit(False)
    for name, kind in spec.items():
        val = _value(v, f"{base}.{name}")
        t = F.schema_of_variant(val)
        is_null = F.coalesce(F.is_variant_null(val), F.lit(False))
        wrong = val.isNotNull() & ~is_null & ~F.coalesce(_kind_ok(t, kind, val), F.lit(False))
        bad = bad | wrong | (is_null & F.lit(name not in nullable))
    return bad


def _present(v: Column, path: str) -> Column:
    val = _value(v, path)
    return val.isNotNull() & ~F.coalesce(F.is_variant_null(val), F.lit(False))


def _ref_invalid(v: Column, key: str) -> Column:
    base = f"$.{key}"
    bad = F.lit(False)
    for f in _REF_FIELDS:
        val = _value(v, f"{base}.{f}")
        s = F.variant_get(v, f"{base}.{f}", "string")
        is_str = F.schema_of_variant(val) == "STRING"
        blank = F.coalesce(is_unicode_blank(s), F.lit(True))
        absent = val.isNull()
        if f in _REF_REQUIRED:
            bad = bad | absent | ~F.coalesce(is_str, F.lit(False)) | blank
        else:
            bad = bad | (~absent & (~F.coalesce(is_str, F.lit(False)) | blank))
    return _present(v, base) & bad


def validate_requests(requests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Verdict per API request: the first failing submission check, else 'accepted'."""
    api = requests.filter(F.col("channel") == "api").select("request_id", "body")
    parsed = api.withColumn("v", jsonline.parse(F.col("body")))
    v = F.col("v")
    is_obj = jsonline.is_object(F.col("body"), v)

    invalid = F.lit(False)
    for name, (kind, rule) in REQUEST_FIELDS.items():
        val = _value(v, f"$.{name}")
        is_null = F.coalesce(F.is_variant_null(val), F.lit(False))
        wrong = val.isNotNull() & ~is_null & ~F.coalesce(_kind_ok(F.schema_of_variant(val), kind, val), F.lit(False))
        invalid = invalid | wrong
        if rule == "required":
            invalid = invalid | val.isNull() | is_null
        elif rule == "default":
            invalid = invalid | is_null
    invalid = invalid | _field_problems(v, "$.training_params", TRAINING_PARAM_FIELDS, {"lora"}) \
        | (_value(v, "$.training_params.lora").isNotNull() & _field_problems(v, "$.training_params.lora",
                                                                             LORA_FIELDS, set())) \
        | (_value(v, "$.training_params.lora").isNotNull()
           & ~F.coalesce(F.is_variant_null(_value(v, "$.training_params.lora")), F.lit(False))
           & ~F.coalesce(F.schema_of_variant(_value(v, "$.training_params.lora")).startswith("OBJECT"), F.lit(False))) \
        | _field_problems(v, "$.ragas_metrics", RAGAS_FIELDS, set()) \
        | _field_problems(v, "$.security_config", SECURITY_FIELDS, set()) \
        | _ref_invalid(v, "train_lakehouse_ref") | _ref_invalid(v, "eval_lakehouse_ref")

    def catalog_bad(key: str) -> Column:
        raw = F.variant_get(v, f"$.{key}.catalog", "string")
        cat = F.coalesce(strip_unicode(raw), F.lit("nessie"))
        return _present(v, f"$.{key}") & (F.lower(cat) != F.lit("nessie"))

    task = F.variant_get(v, "$.task_type", "string")
    train_id = F.try_variant_get(v, "$.train_dataset_id", "bigint")
    eval_id = F.try_variant_get(v, "$.eval_dataset_id", "bigint")
    ids = datasets.select(F.col("dataset_id").alias("_known_id"))
    checks = parsed.select("request_id", "body", "v", task.alias("_task"), train_id.alias("_train_id"),
                           eval_id.alias("_eval_id"), is_obj.alias("_is_obj"))
    checks = checks.join(ids.withColumnRenamed("_known_id", "_eval_id").withColumn("_eval_known", F.lit(True)),
                         "_eval_id", "left") \
        .join(ids.withColumnRenamed("_known_id", "_train_id").withColumn("_train_known", F.lit(True)),
              "_train_id", "left")
    v = F.col("v")
    verdict = (
        F.when(~F.col("_is_obj") | invalid, F.lit("invalid"))
        .when(catalog_bad("train_lakehouse_ref") | catalog_bad("eval_lakehouse_ref"), F.lit("catalog_mismatch"))
        .when((F.col("_task") == "security_eval") & ~_present(v, "$.security_config"),
              F.lit("missing_security_config"))
        .when((F.col("_task") != "security_eval") & F.col("_eval_id").isNull()
              & ~_present(v, "$.eval_lakehouse_ref"), F.lit("missing_eval_dataset"))
        .when((F.col("_task") != "security_eval") & F.col("_eval_id").isNotNull()
              & F.col("_eval_known").isNull(), F.lit("unknown_eval_dataset"))
        .when((F.col("_task") == "finetune") & F.col("_train_id").isNull()
              & ~_present(v, "$.train_lakehouse_ref"), F.lit("missing_train_dataset"))
        .when(F.col("_train_id").isNotNull() & (F.col("_train_id") != 0) & F.col("_train_known").isNull(),
              F.lit("unknown_train_dataset"))
        .otherwise(F.lit("accepted")))
    return checks.select("request_id", verdict.alias("verdict"))


def expand_experiments(requests: DataFrame, default_name: str = "default") -> DataFrame:
    """One planned run per model of each experiment configuration.

    default_name: the experiment of configurations that name none.
    """
    cfg = requests.filter(F.col("channel") == "config").select(
        "request_id", jsonline.parse(F.col("body")).alias("v"))
    models = F.try_variant_get(F.col("v"), "$.models", "array<variant>")
    rows = cfg.filter(F.schema_of_variant("v").startswith("OBJECT") & models.isNotNull()).select(
        "request_id",
        F.coalesce(F.try_variant_get(F.col("v"), "$.experiment_name", "string"), F.lit(default_name))
        .alias("experiment_name"),
        F.posexplode(models).alias("position", "m"))
    m = F.col("m")
    task = F.try_variant_get(m, "$.task", "string")
    train_path = F.when(F.schema_of_variant(F.variant_get(m, "$.dataset.train_path", "variant")) == "STRING",
                        F.variant_get(m, "$.dataset.train_path", "string"))
    params = F.variant_get(m, "$.training_params", "variant")
    has_params = params.isNotNull() & ~F.coalesce(F.is_variant_null(params), F.lit(False))
    train = F.coalesce((task == "finetune") & (F.length(train_path) > 0) & has_params, F.lit(False))
    register = F.coalesce(F.try_variant_get(m, "$.register_model", "boolean"), F.lit(False)) & train
    return rows.select(
        "request_id", F.col("position").cast("int").alias("position"), "experiment_name",
        F.try_variant_get(m, "$.name", "string").alias("name"),
        F.try_variant_get(m, "$.model_id", "string").alias("model_id"),
        task.alias("task"), train.alias("train"), F.lit(True).alias("evaluate"), register.alias("register"))


# ---------------------------------------------------------------- listings

def list_runs(runs: DataFrame, status: str | None = None) -> DataFrame:
    """Runs (optionally of one status), newest first, with their 1-based position."""
    chosen = runs if status is None else runs.filter(F.col("status") == F.lit(status))
    cols = ["run_id", "experiment_name", "model_name", "task_type", "status", "created_at", "updated_at",
            "finished_at"]
    ranked = positions(chosen.select(*cols), [*newest_first("created_at"), -F.col("run_id")])
    return ranked.select("position", *cols)


def run_details(runs: DataFrame, results: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Chosen runs (all without ``ids``) with every result nested in result order; unknown ids give nothing."""
    chosen = F.lit(True) if ids is None else F.col("run_id").isin(list(ids))
    wanted = runs.filter(chosen).select("run_id", "model_name", "status")
    nested = results.filter(chosen).groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("result_id", "metric_name", "metric_value", "created_at")))
        .alias("results"))
    empty = F.array().cast("array<struct<result_id:bigint,metric_name:string,metric_value:double,"
                           "created_at:timestamp>>")
    return wanted.join(nested, "run_id", "left").select(
        "run_id", "model_name", "status", F.coalesce(F.col("results"), empty).alias("results"))


# ---------------------------------------------------------------- events

def distinct_events(events: DataFrame) -> DataFrame:
    """Events once per ``(run_id, seq)``: repeated deliveries are exact copies."""
    return events.dropDuplicates(["run_id", "seq"])


def current_status(events: DataFrame) -> DataFrame:
    """Status, finished_at, updated_at and event count per run, ordered by seq.

    Every aggregate is order-insensitive (max_by on seq), so it is computed with
    partial aggregation and is also valid as streaming state.
    """
    return status_aggregate(distinct_events(events))


def status_aggregate(events: DataFrame) -> DataFrame:
    """Current state from events without repeats; a null status in the last status event counts."""
    is_status = F.col("kind") == "status"
    is_finish = is_status & F.col("status").isin(*FINISHED)
    is_update = F.col("kind").isin("status", "log", "error", "link")
    return events.groupBy("run_id").agg(
        F.max_by(F.col("status"), F.when(is_status, F.col("seq"))).alias("status"),
        F.max_by(F.col("ts"), F.when(is_finish, F.col("seq"))).alias("finished_at"),
        F.max_by(F.col("ts"), F.when(is_update, F.col("seq"))).alias("updated_at"),
        F.count(F.lit(1)).alias("events"),
    )


def run_logs(events: DataFrame, tail: int | None = None) -> DataFrame:
    """Log text per run from its log and error events in seq order, optionally only the tail.

    With ``tail`` set, only the newest events whose text can reach the last ``tail``
    characters are gathered, so a very chatty run never collects its whole history.
    """
    logs = distinct_events(events).filter(F.col("kind").isin("log", "error")).select(
        "run_id", "seq",
        F.concat(F.when(F.col("kind") == "error", F.lit("ERROR: ")).otherwise(F.lit("")),
                 F.coalesce(F.col("message"), F.lit("")), F.lit("\n")).alias("piece"))
    if tail is not None:
        from pyspark.sql import Window
        w = Window.partitionBy("run_id").orderBy(F.col("seq").desc()) \
            .rowsBetween(Window.unboundedPreceding, -1)
        after = F.coalesce(F.sum(F.length("piece")).over(w), F.lit(0))
        logs = logs.withColumn("_after", after).filter(F.col("_after") < F.lit(int(tail))).drop("_after")
    text = logs.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "piece"))).alias("_p")).select(
        "run_id", F.array_join(F.transform("_p", lambda p: p["piece"]), "").alias("logs"))
    if tail is not None:
        text = text.withColumn("logs", F.when(F.length("logs") > F.lit(int(tail)),
                                              F.substring("logs", -int(tail), int(tail)))
                               .otherwise(F.col("logs")) if tail > 0 else F.lit(""))
    return text


def model_links(events: DataFrame) -> DataFrame:
    """Current tracking id (last link wins, even null) and last non-null model name and version."""
    links = distinct_events(events).filter(F.col("kind") == "link")
    return links.groupBy("run_id").agg(
        F.max_by("mlflow_run_id", "seq").alias("mlflow_run_id"),
        F.max_by("mlflow_model_name", F.when(F.col("mlflow_model_name").isNotNull(), F.col("seq")))
        .alias("mlflow_model_name"),
        F.max_by("mlflow_model_version", F.when(F.col("mlflow_model_version").isNotNull(), F.col("seq")))
        .alias("mlflow_model_version"))


def refresh_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """The ledger with each run's state brought up to date by its events; other columns unchanged.

    What no event says stays as the run has it, so refreshing again changes nothing.
    """
    once = distinct_events(events)
    state = status_aggregate(once).drop("events")
    errors = once.filter(F.col("kind") == "error").groupBy("run_id").agg(
        F.max_by("message", "seq").alias("error_message"))
    news = state.join(errors, "run_id", "left").join(model_links(events), "run_id", "left")
    fields = [c for c in news.columns if c != "run_id"]
    renamed = news.select("run_id", *[F.col(c).alias(f"_{c}") for c in fields])
    return runs.join(renamed, "run_id", "left").select(
        *[F.coalesce(f"_{c}", c).alias(c) if c in fields else F.col(c) for c in runs.columns])


def append_results(results: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): results of known runs, and those of unknown runs."""
    known = runs.select("run_id")
    cols = ["result_id", "run_id", "metric_name", "metric_value", "created_at"]
    return (results.join(known, "run_id", "left_semi").select(*cols),
            results.join(known, "run_id", "left_anti").select(*cols))


# ---------------------------------------------------------------- queues and maintenance

def run_backlog(runs: DataFrame) -> DataFrame:
    """Runs waiting for each worker stage, in pick-up order (newest first)."""
    pending = F.col("status") == "pending"
    task = F.col("task_type")
    stage = (F.when(pending & (task == "finetune"), F.lit("training"))
             .when(pending & (task == "eval_only"), F.lit("evaluation"))
             .when(F.col("status") == "evaluating", F.lit("evaluation"))
             .when(pending & (task == "security_eval"), F.lit("security"))
             .when(pending, F.lit("unroutable")))
    waiting = runs.select("run_id", "task_type", "status", "created_at", stage.alias("stage")) \
        .filter(F.col("stage").isNotNull()) \
        .withColumn("_group", F.when(F.col("status") == "pending", F.lit(0)).otherwise(F.lit(1)))
    ranked = positions(waiting, [F.col("_group"), *newest_first("created_at"), -F.col("run_id")], within="stage")
    return ranked.select("stage", "position", "run_id", "task_type", "status")


def is_stale(now, minutes: int) -> Column:
    """In progress, but last updated more than ``minutes`` before ``now``."""
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(mins=F.lit(int(minutes)))
    return F.col("status").isin(*IN_PROGRESS) & (F.col("updated_at") < cutoff)


def stale_runs(runs: DataFrame, now, minutes: int = 5) -> DataFrame:
    """In-progress runs whose last update is strictly older than ``minutes`` before ``now``."""
    return runs.filter(is_stale(now, minutes)).select("run_id", "status", "updated_at")


def reset_candidates(runs: DataFrame, now, minutes: int = 5, stale: bool = True,
                     failed: bool = True) -> DataFrame:
    """Stale and/or failed runs to send back to pending, with the reason."""
    reason = (F.when(F.lit(stale) & is_stale(now, minutes), F.lit("stale"))
              .when(F.lit(failed) & (F.col("status") == "failed"), F.lit("failed")))
    return runs.select("run_id", F.col("status").alias("old_status"), reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def status_events(changed: DataFrame, events: DataFrame, now, status: str, message: Column | None = None) -> DataFrame:
    """One event per run of ``changed`` that sets ``status``, numbered after the run's last event."""
    last = events.groupBy("run_id").agg(F.max("seq").alias("_last"))
    known = {"run_id": F.col("run_id"), "seq": F.coalesce(F.col("_last"), F.lit(0)) + 1, "ts": F.lit(now),
             "kind": F.lit("status"), "status": F.lit(status), "message": F.lit(None) if message is None else message}
    return changed.join(last, "run_id", "left").select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLES["run_events"].fields])


def result_rows(metrics: DataFrame, results: DataFrame, now) -> DataFrame:
    """Metrics (run_id, name, value) as rows of the results table, numbered after its last one."""
    last = results.agg(F.coalesce(F.max("result_id"), F.lit(0)).alias("_last"))
    return positions(metrics, [F.col("run_id"), F.col("name")], "_place").crossJoin(F.broadcast(last)).select(
        (F.col("_last") + F.col("_place")).alias("result_id"), "run_id", F.col("name").alias("metric_name"),
        F.col("value").alias("metric_value"), F.lit(now).cast("timestamp").alias("created_at"))


def format_fixed(value: Column, places: int) -> Column:
    """Decimal text with exactly ``places`` decimals, halves away from zero; NaN as 'nan'."""
    rounded = F.round(value, places)
    text = F.format_string(f"%.{places}f", rounded)
    return (F.when(F.isnan(value), F.lit("nan"))
            .when(value == F.lit(float("inf")), F.lit("inf"))
            .when(value == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(text))


def run_summaries(runs: DataFrame, results: DataFrame, events: DataFrame, now, minutes: int = 5) -> DataFrame:
    """One line per run, newest id first: first five results, (+n) for more, stale and error flags."""
    from pyspark.sql import Window
    counts = results.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    nth = F.row_number().over(Window.partitionBy("run_id").orderBy("result_id"))
    firsts = results.select("run_id", "result_id", "metric_name", "metric_value", nth.alias("_k")) \
        .filter(F.col("_k") <= 5).groupBy("run_id").agg(
            F.array_sort(F.collect_list(F.struct("result_id", "metric_name", "metric_value"))).alias("_first")) \
        .join(counts, "run_id")
    shown = F.array_join(F.transform("_first", lambda r: F.concat(r["metric_name"], F.lit("="),
                                                                  format_fixed(r["metric_value"], 3))), " | ")
    more = F.when(F.col("_n") > 5, F.concat(F.lit(" (+"), (F.col("_n") - 5).cast("string"), F.lit(")"))) \
        .otherwise(F.lit(""))
    errors = events.filter(F.col("kind") == "error").select("run_id").distinct().withColumn("_err", F.lit(True))
    stale_ids = stale_runs(runs, now, minutes).select("run_id").withColumn("_stale", F.lit(True))
    base = positions(runs.select("run_id", "model_name", "task_type", "status"), [-F.col("run_id")]) \
        .join(firsts, "run_id", "left").join(stale_ids, "run_id", "left").join(errors, "run_id", "left")
    return base.select(
        "position", "run_id", "model_name", "task_type", "status",
        F.when(F.col("_n").isNull(), F.lit("")).otherwise(F.concat(shown, more)).alias("results"),
        F.coalesce(F.col("_stale"), F.lit(False)).alias("stale"),
        F.coalesce(F.col("_err"), F.lit(False)).alias("error"))


def relaunch_requests(runs: DataFrame) -> DataFrame:
    """A submittable request per run: config_snapshot values first, the run's columns as fallback."""
    v = jsonline.parse(F.col("config_snapshot"))
    obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    cfg = F.when(obj, v)

    def snap(key: str, ddl: str) -> Column:
        return F.try_variant_get(cfg, f"$.{key}", ddl)

    def snap_json(key: str) -> Column:
        val = F.variant_get(cfg, f"$.{key}", "variant")
        return F.when(val.isNotNull() & ~F.is_variant_null(val), F.to_json(val))

    return runs.select(
        "run_id",
        F.coalesce(snap("experiment_name", "string"), F.col("experiment_name")).alias("experiment_name"),
        F.coalesce(snap("model_name", "string"), F.col("model_name")).alias("model_name"),
        F.coalesce(snap("model_id", "string"), F.col("model_id")).alias("model_id"),
        F.coalesce(snap("task_type", "string"), F.col("task_type")).alias("task_type"),
        F.coalesce(snap("train_dataset_id", "bigint"), F.col("train_dataset_id")).alias("train_dataset_id"),
        F.coalesce(snap("eval_dataset_id", "bigint"), F.col("eval_dataset_id")).alias("eval_dataset_id"),
        F.coalesce(snap("register_model", "boolean"), F.col("register_model")).alias("register_model"),
        F.coalesce(snap_json("training_params"), F.to_json("training_params")).alias("training_params"),
        F.coalesce(snap_json("ragas_metrics"), F.to_json("ragas_metrics_config")).alias("ragas_metrics"),
        F.coalesce(snap_json("security_config"), F.to_json("security_config")).alias("security_config"),
        F.coalesce(snap_json("train_lakehouse_ref"), F.to_json("train_lakehouse_ref")).alias("train_lakehouse_ref"),
        F.coalesce(snap_json("eval_lakehouse_ref"), F.to_json("eval_lakehouse_ref")).alias("eval_lakehouse_ref"),
    )


# ---------------------------------------------------------------- domains and versions

def dataset_domain(name: Column) -> Column:
    """'medic' for names containing 'medical', else 'legal' for 'legal' (case-insensitive)."""
    lower = F.lower(name)
    return F.when(lower.contains("medical"), F.lit("medic")).when(lower.contains("legal"), F.lit("legal"))


def domain_tags(runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Domain tag per run in the order each consumer looks at its datasets."""
    tags = datasets.select("dataset_id", dataset_domain(F.col("name")).alias("_tag"))
    joined = runs.select("run_id", "train_dataset_id", "eval_dataset_id") \
        .join(tags.withColumnRenamed("dataset_id", "train_dataset_id").withColumnRenamed("_tag", "_train"),
              "train_dataset_id", "left") \
        .join(tags.withColumnRenamed("dataset_id", "eval_dataset_id").withColumnRenamed("_tag", "_eval"),
              "eval_dataset_id", "left")
    return joined.select("run_id", F.col("_train").alias("training_domain"),
                         F.coalesce("_eval", "_train").alias("evaluation_domain"),
                         F.coalesce("_train", "_eval").alias("report_domain"))


def model_versions(runs: DataFrame, events: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each trained finetune run becomes the next version of its model name."""
    ends = distinct_events(events).filter((F.col("kind") == "status") & (F.col("status") == "evaluating")) \
        .groupBy("run_id").agg(F.min_by("ts", "seq").alias("_end"))
    trained = runs.filter(F.col("task_type") == "finetune").select("run_id", "model_name") \
        .join(ends, "run_id")
    ranked = positions(trained, [F.col("_end"), F.col("run_id")], "version", within="model_name")
    domains = domain_tags(runs, datasets).select("run_id", F.col("training_domain").alias("domain"))
    return ranked.join(domains, "run_id", "left").select(
        "run_id", "model_name", "version", F.lit("finetuned").alias("lifecycle"), "domain")


def latest_metric(results: DataFrame, name: str, alias: str | None = None) -> DataFrame:
    """Per run: the value of metric ``name`` with the highest result_id."""
    return results.filter(F.col("metric_name") == name).groupBy("run_id").agg(
        F.max_by("metric_value", "result_id").alias(alias or name))


# Score threshold that validates a model.
ML_SCORE_THRESHOLD = 0.7


def reconcile_tags(runs: DataFrame, datasets: DataFrame, results: DataFrame,
                   threshold: float = ML_SCORE_THRESHOLD) -> DataFrame:
    """Tags each run's model version and tracking run must carry (idempotent upsert rows)."""
    from curata.operators.lineage import effective_run_fields

    chosen = runs.filter(F.col("status").isin("completed", "failed", "training", "evaluating"))
    ids = effective_run_fields(chosen).select("run_id", "train_dataset_id", "eval_dataset_id")
    domains = domain_tags(ids, datasets).select("run_id", "report_domain")
    score = latest_metric(results, "ml_score", "_ml")
    status, task = F.col("status"), F.col("task_type")
    lifecycle = (F.when((status == "completed") & (task == "finetune"), F.lit("finetuned"))
                 .when((status == "completed") & (task == "eval_only"), F.lit("completed"))
                 .when(status.isin("training", "evaluating"), status))
    validation = F.when(F.col("_ml").isNotNull(),
                        F.when(F.coalesce(F.col("_ml") >= F.lit(threshold), F.lit(False)) & ~F.isnan("_ml"),
                               F.lit("validated")).otherwise(F.lit("rejected")))
    base = chosen.select("run_id", "status", "task_type", "mlflow_run_id", "mlflow_model_name",
                         "mlflow_model_version") \
        .join(domains, "run_id", "left").join(score, "run_id", "left") \
        .select("run_id", lifecycle.alias("lifecycle"), F.col("report_domain").alias("domain"),
                validation.alias("validation"),
                (~is_empty(F.col("mlflow_model_name")) & ~is_empty(F.col("mlflow_model_version")))
                .alias("_mv"), (~is_empty(F.col("mlflow_run_id"))).alias("_tr"))
    tags = F.array(
        F.struct(F.lit("lifecycle").alias("key"), F.col("lifecycle").alias("value")),
        F.struct(F.lit("domain").alias("key"), F.col("domain").alias("value")),
        F.struct(F.lit("validation").alias("key"), F.col("validation").alias("value")))
    threshold_tag = F.struct(F.lit("ml_score_threshold").alias("key"),
                             F.when(F.col("validation").isNotNull(), F.lit(str(threshold))).alias("value"))
    targets = F.array(
        F.when(F.col("_mv"), F.struct(F.lit("model_version").alias("target"), tags.alias("tags"))),
        F.when(F.col("_tr"), F.struct(F.lit("tracking_run").alias("target"),
                                      F.concat(tags, F.array(threshold_tag)).alias("tags"))))
    exploded = base.select("run_id", F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("t")) \
        .select("run_id", F.col("t.target").alias("target"), F.explode("t.tags").alias("tag"))
    return exploded.filter(F.col("tag.value").isNotNull()).select(
        "run_id", "target", F.col("tag.key").alias("key"), F.col("tag.value").alias("value"))


def upsert_tags(existing: DataFrame, wanted: DataFrame) -> DataFrame:
    """Existing tags with the wanted ones written over them, and what changed: no tag is ever removed.

    change: 'added', 'updated', 'unchanged', or 'kept' for tags that only exist.
    """
    keys = ["run_id", "target", "key"]
    old = existing.dropDuplicates(keys).select(*keys, F.struct("value").alias("old"))
    new = wanted.select(*keys, F.struct("value").alias("new"))
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("kept"))
              .when(F.col("old").eqNullSafe(F.col("new")), F.lit("unchanged")).otherwise(F.lit("updated")))
    return old.join(new, keys, "full_outer").select(
        *keys, F.coalesce("new", "old")["value"].alias("value"), change.alias("change"))
