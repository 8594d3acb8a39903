"""Accepted run requests become pending runs with every default filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions import jsonline
from curata.functions.text import strip_unicode
from curata.operators.ledger import validate_requests
from curata.operators.ranking import positions
from curata.schemas import EVAL_METRICS, SECURITY_FLAGS, TABLES

RUN = TABLES["runs"]

#: The request fields that a run keeps under another name.
RENAMED = {"ragas_metrics": "ragas_metrics_config"}
REQUEST_FIELDS = ["experiment_name", "model_name", "model_id", "task_type", "train_dataset_id", "eval_dataset_id",
                  "training_params", "ragas_metrics", "security_config", "train_lakehouse_ref", "eval_lakehouse_ref",
                  "register_model"]
REQUEST = T.StructType([T.StructField(name, RUN[RENAMED.get(name, name)].dataType) for name in REQUEST_FIELDS])

#: What a request means where it leaves a field out.
LORA_DEFAULTS = {"r": 8, "lora_alpha": 16, "lora_dropout": 0.05, "target_modules": ["q_proj", "v_proj"]}
TRAINING_DEFAULTS = {"epochs": 3, "batch_size": 4, "learning_rate": 2e-5, "warmup_steps": 100, "max_seq_length": 512,
                     "gradient_accumulation_steps": 4, "fp16": True}
SECURITY_DEFAULTS = dict.fromkeys(SECURITY_FLAGS, True) | {"max_probes_per_category": 50,
                                                           "timeout_per_probe_seconds": 300}
CATALOG_DEFAULTS = {"catalog": "nessie", "reference": "main"}


def _filled(part: Column, schema: T.StructType, defaults: dict, **changed: Column) -> Column:
    """``part`` with defaults for its absent fields; null stays null."""
    fields = [changed.get(f.name, F.coalesce(part[f.name], F.lit(defaults.get(f.name)).cast(f.dataType))).alias(f.name)
              for f in schema.fields]
    return F.when(part.isNotNull(), F.struct(*fields))


def _request(body: Column, default_name: str) -> list[Column]:
    """The fields of a valid request, defaults filled in."""
    kinds = {f.name: f.dataType for f in REQUEST.fields}
    training, metrics = body["training_params"], body["ragas_metrics"]
    lora = _filled(training["lora"], kinds["training_params"]["lora"].dataType, LORA_DEFAULTS)

    def reference(name: str) -> Column:
        trimmed = {f.name: strip_unicode(F.coalesce(body[name][f.name], F.lit(CATALOG_DEFAULTS.get(f.name))))
                   for f in kinds[name].fields}
        return _filled(body[name], kinds[name], {}, **trimmed)

    filled = {
        "experiment_name": F.coalesce(body["experiment_name"], F.lit(default_name)),
        "training_params": _filled(training, kinds["training_params"], TRAINING_DEFAULTS, lora=lora),
        "ragas_metrics": F.struct(*[F.coalesce(metrics[m], F.lit(True)).alias(m) for m in EVAL_METRICS]),
        "security_config": _filled(body["security_config"], kinds["security_config"], SECURITY_DEFAULTS),
        "train_lakehouse_ref": reference("train_lakehouse_ref"),
        "eval_lakehouse_ref": reference("eval_lakehouse_ref"),
        "register_model": F.coalesce(body["register_model"], F.lit(False)),
    }
    return [filled.get(name, body[name]).alias(name) for name in REQUEST_FIELDS]


def request_bodies(requests: DataFrame, default_name: str) -> DataFrame:
    """``request_id``, ``received_at`` and ``_r``, the request with its defaults filled in.

    Numbers are read as JSON means them: 3.0 is a whole number.
    """
    body = F.try_variant_get(jsonline.parse(F.col("body")), "$", REQUEST.simpleString())
    return requests.select("request_id", "received_at", body.alias("_body")).select(
        "request_id", "received_at", F.struct(*_request(F.col("_body"), default_name)).alias("_r"))


def frozen(request: str) -> Column:
    """What ``config_snapshot`` holds for a request."""
    return F.to_json(request, {"ignoreNullFields": "false"})


def new_requests(requests: DataFrame, runs: DataFrame, default_name: str = "default") -> DataFrame:
    """The requests that no run of the ledger was created from: none has their time and content."""
    known = runs.select(F.col("created_at").alias("received_at"), F.col("config_snapshot").alias("_frozen"))
    fresh = request_bodies(requests, default_name).withColumn("_frozen", frozen("_r")).join(known, ["received_at", "_frozen"], "left_anti")
    return requests.join(fresh.select("request_id"), "request_id", "left_semi")


def create_runs(requests: DataFrame, datasets: DataFrame, runs: DataFrame, default_name: str = "default") -> DataFrame:
    """One pending run per accepted request, in the columns of the ledger ``runs``.

    Run ids follow the highest one of the ledger in the order of the requests.  A run is created
    when its request was received.  ``config_snapshot`` freezes the request with its defaults.
    default_name: the experiment of requests that name none.
    """
    accepted = validate_requests(requests, datasets).filter("verdict = 'accepted'").select("request_id")
    numbered = positions(accepted, [F.col("request_id")], "_place")
    request = request_bodies(requests, default_name).join(numbered, "request_id")
    last = runs.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("_last"))
    known = {RENAMED.get(name, name): F.col("_r")[name] for name in REQUEST_FIELDS} | {
        "run_id": F.col("_last") + F.col("_place"), "status": F.lit("pending"),
        "config_snapshot": frozen("_r"),
        "created_at": F.col("received_at"), "updated_at": F.col("received_at")}
    return request.crossJoin(F.broadcast(last)).select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RUN.fields])
