"""Round trips of the layer writes and streaming jobs, in fresh temporary folders."""

import datetime as dt
import json
import os
import shutil
import hashlib
import subprocess
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F
from curata.operators.datasets import dataset_fingerprints
from curata.plans import medallion as PM
from tests.rows import table

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _datasets(spark):
    return table(spark, "datasets", [{"dataset_id": 1, "name": "alpha_train", "dataset_type": "train",
                                      "file_path": "/d/alpha_train.jsonl"},
                                     {"dataset_id": 2, "name": "alpha_eval", "dataset_type": "eval"}])


def _lines(spark, batch, rows, start):
    return table(spark, "qa_lines", [
        {"line_id": start + i, "dataset_id": ds, "batch_id": batch, "line_no": i + 1, "landed_at": NOW, "line": ln}
        for i, (ds, ln) in enumerate(rows)])


GOOD = json.dumps({"question": " q ", "answer": "a", "context": "c", "extra": 1})
BLANK = json.dumps({"question": "q", "answer": "   ", "context": "c"})


def parts_in_order_of_time(events, parts: int):
    """Events in the order in which they would arrive, cut into ``parts``; some come twice, some late."""
    rows = events.toPandas().sort_values("ts", kind="stable").reset_index(drop=True)
    late = rows.index.to_numpy() + (rows.index.to_numpy() % 7 == 0) * 25
    rows = rows.iloc[late.argsort(kind="stable")]
    size = -(-len(rows) // parts)
    return [pd.concat([rows.iloc[max(0, i - 20):i], rows.iloc[i:i + size]]) for i in range(0, len(rows), size)]


def test_expired_batches_leave_the_table_and_stay_away(spark, tmp_path):
    bronze, ds = str(tmp_path / "bronze"), _datasets(spark)
    old = _lines(spark, "it's old", [(1, GOOD)], 1).withColumn("landed_at", F.lit(NOW - dt.timedelta(days=40)))
    new = _lines(spark, "new", [(1, GOOD)], 2)
    for batch in (old, new):
        PM.run_bronze_ingest(spark, batch, ds, bronze, NOW, namespace="retention_t", table="qa")
    assert spark.table("retention_t.qa").count() == 2
    gone = PM.run_retention_cleanup(old.unionByName(new), ds, NOW, namespace="retention_t", table="qa").collect()
    assert [r.batch_id for r in gone] == ["it's old"]
    PM.run_bronze_ingest(spark, _lines(spark, "newer", [(1, GOOD)], 3), ds, bronze, NOW, namespace="retention_t", table="qa")
    assert sorted(r.batch_id for r in spark.table("retention_t.qa").collect()) == ["new", "newer"]


def test_fingerprints_match_file_bytes(spark, data_dirs):
    d = data_dirs["odd"]
    got = {r.dataset_id: (r.lines, r.fingerprint) for r in
           dataset_fingerprints(spark.read.parquet(d + "/qa_lines.parquet")).collect()}
    pdf = pd.read_parquet(d + "/qa_lines.parquet").sort_values(["dataset_id", "batch_id", "line_no", "line_id"])
    want = {int(k): (len(g), hashlib.sha256("".join(x + "\n" for x in g.line).encode()).hexdigest()[:16])
            for k, g in pdf.groupby("dataset_id")}
    assert got == want
