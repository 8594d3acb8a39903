"""Jobs checked against independent row-by-row Python versions on the test folders."""

import json
import os

import pandas as pd
import pytest

from curata.plans import ledger


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


KIND = {"string": lambda v: isinstance(v, str), "int": _is_int, "number": _is_num,
        "bool": lambda v: isinstance(v, bool), "object": lambda v: isinstance(v, dict)}
TOP = {"experiment_name": ("string", "default"), "model_name": ("string", "required"),
       "model_id": ("string", "required"), "task_type": ("string", "required"),
       "train_dataset_id": ("int", "optional"), "eval_dataset_id": ("int", "optional"),
       "training_params": ("object", "optional"), "ragas_metrics": ("object", "default"),
       "security_config": ("object", "optional"), "train_lakehouse_ref": ("object", "optional"),
       "eval_lakehouse_ref": ("object", "optional"), "register_model": ("bool", "default")}
TP = {"epochs": "int", "batch_size": "int", "learning_rate": "number", "warmup_steps": "int",
      "max_seq_length": "int", "gradient_accumulation_steps": "int", "fp16": "bool"}
LORA = {"r": "int", "lora_alpha": "int", "lora_dropout": "number"}
RG = {k: "bool" for k in ["faithfulness", "answer_relevancy", "context_precision", "context_recall"]}
SC = {**{k: "bool" for k in ["modelscan_enabled", "training_data_audit", "prompt_injection", "pii_leakage",
                             "toxicity", "bias", "hallucination", "dos_resilience"]},
      "max_probes_per_category": "int", "timeout_per_probe_seconds": "int"}


def _sub_bad(o, spec, nullable=()):
    if not isinstance(o, dict):
        return False
    for k, kind in spec.items():
        if k in o:
            v = o[k]
            if v is None:
                if k not in nullable:
                    return True
            elif not KIND[kind](v):
                return True
    return False


def _ref_bad(r):
    if r is None:
        return False
    if any(f not in r for f in ["namespace", "table", "snapshot_id"]):
        return True
    return any(f in r and (not isinstance(r[f], str) or not r[f].strip())
               for f in ["catalog", "namespace", "table", "reference", "snapshot_id"])


def _verdict(body, ids):
    try:
        o = json.loads(body)
    except ValueError:
        return "invalid"
    if not isinstance(o, dict):
        return "invalid"
    for k, (kind, rule) in TOP.items():
        if k not in o:
            if rule == "required":
                return "invalid"
            continue
        if o[k] is None:
            if rule in ("required", "default"):
                return "invalid"
            continue
        if not KIND[kind](o[k]):
            return "invalid"
    tp = o.get("training_params")
    if _sub_bad(tp, TP, ("lora",)):
        return "invalid"
    if isinstance(tp, dict) and tp.get("lora") is not None:
        lora = tp["lora"]
        if not isinstance(lora, dict) or _sub_bad(lora, LORA):
            return "invalid"
        tm = lora.get("target_modules", [])
        if not (isinstance(tm, list) and all(isinstance(x, str) for x in tm)):
            return "invalid"
    if _sub_bad(o.get("ragas_metrics"), RG) or _sub_bad(o.get("security_config"), SC):
        return "invalid"
    if _ref_bad(o.get("train_lakehouse_ref")) or _ref_bad(o.get("eval_lakehouse_ref")):
        return "invalid"
    for k in ["train_lakehouse_ref", "eval_lakehouse_ref"]:
        r = o.get(k)
        if r is not None and r.get("catalog", "nessie").strip().lower() != "nessie":
            return "catalog_mismatch"
    t = o["task_type"]
    if t == "security_eval":
        if o.get("security_config") is None:
            return "missing_security_config"
    else:
        if o.get("eval_dataset_id") is None and o.get("eval_lakehouse_ref") is None:
            return "missing_eval_dataset"
        if o.get("eval_dataset_id") is not None and o["eval_dataset_id"] not in ids:
            return "unknown_eval_dataset"
    if t == "finetune" and o.get("train_dataset_id") is None and o.get("train_lakehouse_ref") is None:
        return "missing_train_dataset"
    if o.get("train_dataset_id") and o["train_dataset_id"] not in ids:
        return "unknown_train_dataset"
    return "accepted"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_requests_row_by_row(spark, data_dirs, folder):
    d = data_dirs[folder]
    got = {r.request_id: r.verdict for r in ledger.validate_requests(spark, d).collect()}
    req = pd.read_parquet(os.path.join(d, "run_requests.parquet"))
    ids = set(pd.read_parquet(os.path.join(d, "datasets.parquet")).dataset_id)
    api = req[req.channel == "api"]
    want = {r.request_id: _verdict(r.body, ids) for r in api.itertuples()}
    assert got == want


def _resolve(ref, role, snaps):
    def clean(x):
        return (x or "").strip()

    def dflt(x, v):
        return clean(x) or v

    cat, ns, tb = dflt(ref["catalog"], "nessie"), clean(ref["namespace"]), clean(ref["table"])
    rf, sid = dflt(ref["reference"], "main"), clean(ref["snapshot_id"])
    if not ns or not tb or not sid:
        return ("incomplete", None)
    same = [s for s in snaps if s["table_name"] == f"{ns}.{tb}"]
    if not same:
        return ("no_manifest", None)
    match = [s for s in same if s["snapshot_id"] == sid]
    if not match:
        return ("snapshot_mismatch", None)
    m = match[0]
    if dflt(m["catalog"], "nessie") != cat:
        return ("catalog_mismatch", None)
    if dflt(m["reference"], "main") != rf:
        return ("reference_mismatch", None)
    order = ["training_export_path", "path"] if role == "train" else \
        ["evaluation_export_path", "training_export_path", "path"]
    path = next((m[k] for k in order if m[k]), None)
    return ("ok", path) if path else ("no_path", None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resolve_snapshot_paths_row_by_row(spark, data_dirs, folder):
    d = data_dirs[folder]
    got = {(r.run_id, r.role): (r.verdict, r.path) for r in ledger.resolve_snapshot_paths(spark, d).collect()}
    runs = pd.read_parquet(os.path.join(d, "runs.parquet"))
    snaps = pd.read_parquet(os.path.join(d, "snapshots.parquet")).to_dict("records")
    want = {}
    for r in runs.itertuples():
        for role, ref in (("train", r.train_lakehouse_ref), ("eval", r.eval_lakehouse_ref)):
            if ref is not None:
                want[(r.run_id, role)] = _resolve(ref, role, snaps)
    assert got == want
