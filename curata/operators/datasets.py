"""Dataset registry and per-file health: row counts, fingerprints, registration."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.text import is_unicode_blank
from curata.operators.ranking import positions


def dataset_row_counts(datasets: DataFrame, qa_lines: DataFrame) -> DataFrame:
    """Non-blank landed lines per registered dataset (0 without lines)."""
    counts = qa_lines.filter(~F.coalesce(is_unicode_blank(F.col("line")), F.lit(True))) \
        .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_rows"))
    return datasets.select("dataset_id", "name").join(counts, "dataset_id", "left").select(
        "dataset_id", "name", F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows"))


def list_datasets(datasets: DataFrame, dataset_type: str | None = None) -> DataFrame:
    """Registered datasets (optionally of one type) ordered by name in code-point order."""
    chosen = datasets if dataset_type is None else datasets.filter(F.col("dataset_type") == F.lit(dataset_type))
    cols = ["dataset_id", "name", "description", "file_path", "dataset_type", "row_count", "created_at"]
    # binary collation orders UTF-8 bytes, which is code-point order
    ranked = positions(chosen.select(*cols), [F.col("name").cast("binary")])
    return ranked.select(F.col("position").cast("int").alias("position"), *cols)


def _file_digests(batches):
    """SHA-256 of each dataset's file from rows sorted by dataset then file order.

    Rows of one dataset are contiguous within the partition and arrive in file
    order, so each digest is fed line by line and memory stays constant.
    """
    current, digest, count = None, None, 0
    out_ids, out_lines, out_hex = [], [], []
    for pdf in batches:
        for ds, line in zip(pdf["dataset_id"].tolist(), pdf["line"].tolist()):
            if ds != current:
                if current is not None:
                    out_ids.append(current), out_lines.append(count), out_hex.append(digest.hexdigest())
                current, digest, count = ds, hashlib.sha256(), 0
            digest.update(line.encode("utf-8", "surrogatepass"))
            digest.update(b"\n")
            count += 1
        if out_ids:
            yield pd.DataFrame({"dataset_id": out_ids, "lines": out_lines, "sha256": out_hex})
            out_ids, out_lines, out_hex = [], [], []
    if current is not None:
        yield pd.DataFrame({"dataset_id": [current], "lines": [count], "sha256": [digest.hexdigest()]})


def dataset_fingerprints(qa_lines: DataFrame) -> DataFrame:
    """First 16 hex digits of the SHA-256 of each dataset's file (lines in batch, line order).

    SHA-256 is sequential, so one task hashes one dataset's file; rows are
    streamed in order, never collected.
    """
    ordered = qa_lines.select("dataset_id", "batch_id", "line_no", "line_id", "line") \
        .repartition("dataset_id").sortWithinPartitions("dataset_id", "batch_id", "line_no", "line_id") \
        .select("dataset_id", "line")
    digests = ordered.mapInPandas(_file_digests, "dataset_id long, lines long, sha256 string")
    return digests.select("dataset_id", "lines", F.substring("sha256", 1, 16).alias("fingerprint"))


def dataset_health(datasets: DataFrame, qa_lines: DataFrame, audit: DataFrame) -> DataFrame:
    """One health line per registered dataset."""
    fp = dataset_fingerprints(qa_lines).select("dataset_id", "fingerprint")
    stats = qa_lines.groupBy("dataset_id").agg(F.max("landed_at").alias("last_landed_at"))
    copies = qa_lines.groupBy("dataset_id", "batch_id", "line_no").agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") > 1).groupBy("dataset_id").agg(F.sum(F.col("_n") - 1).alias("_replayed"))
    counts = dataset_row_counts(datasets, qa_lines).select("dataset_id", F.col("rows").alias("lines"))
    return datasets.select("dataset_id", "name") \
        .join(counts, "dataset_id", "left") \
        .join(audit.select("dataset_id", "malformed", "blank_fields", "integrity_score"), "dataset_id", "left") \
        .join(fp, "dataset_id", "left").join(stats, "dataset_id", "left").join(copies, "dataset_id", "left") \
        .select("dataset_id", "name", "lines", "malformed", "blank_fields", "integrity_score", "fingerprint",
                "last_landed_at", F.coalesce(F.col("_replayed"), F.lit(0)).cast("long").alias("replayed_lines"))


def export_candidates(snapshots: DataFrame) -> DataFrame:
    """Dataset files named by snapshot export paths: (name, file_path, dataset_type)."""
    train = snapshots.select(F.col("training_export_path").alias("file_path"), F.lit("train").alias("dataset_type"))
    evals = snapshots.select(F.col("evaluation_export_path").alias("file_path"), F.lit("eval").alias("dataset_type"))
    paths = train.unionByName(evals).filter(F.col("file_path").isNotNull() & (F.col("file_path") != "")).distinct()
    base = F.regexp_extract("file_path", r"([^/]*)$", 1)
    return paths.select(F.regexp_replace(base, r"\.jsonl$", "").alias("name"), "file_path", "dataset_type")


def rows_by_path(datasets: DataFrame, qa_lines: DataFrame) -> DataFrame:
    """(file_path, rows): landed lines of each registered file, by its lowest dataset_id."""
    return dataset_row_counts(datasets, qa_lines).join(datasets.select("dataset_id", "file_path"), "dataset_id") \
        .groupBy("file_path").agg(F.min_by("rows", "dataset_id").alias("row_count"))


def new_datasets(datasets: DataFrame, snapshots: DataFrame, qa_lines: DataFrame) -> DataFrame:
    """Registry rows for the export files whose name is not registered yet, with ids not used before."""
    candidates = export_candidates(snapshots).join(datasets.select("name"), "name", "left_anti")
    # a path exported for both uses is training data, and 'train' sorts last
    first = candidates.groupBy("name").agg(F.max(F.struct("dataset_type", "file_path")).alias("c")) \
        .select("name", "c.file_path", "c.dataset_type")
    top = datasets.agg(F.coalesce(F.max("dataset_id"), F.lit(0)).alias("_top"))
    return positions(first, [F.col("name").cast("binary")], "_k").crossJoin(F.broadcast(top)) \
        .join(rows_by_path(datasets, qa_lines), "file_path", "left").select(
            (F.col("_top") + F.col("_k")).alias("dataset_id"), "name", "file_path", "dataset_type",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))


def register_datasets(datasets: DataFrame, snapshots: DataFrame, qa_lines: DataFrame) -> DataFrame:
    """The registry after inserting export files whose name is not registered yet."""
    new = new_datasets(datasets, snapshots, qa_lines)
    return datasets.select(*new.columns).unionByName(new)


def seeded_datasets(registry: DataFrame, seeds: DataFrame, file_rows: DataFrame) -> DataFrame:
    """The datasets that seed lists add to ``registry``, with the version in which each one appears.

    The lists are registered by ascending seeding_id.  A dataset enters with the first list that
    holds its name; a list that adds none writes no version.  file_rows: (file_path, row_count).
    """
    listed = F.struct("seeding_id", "entry_id", "file_path", "dataset_type")
    first = seeds.join(registry.select("name"), "name", "left_anti").groupBy("name").agg(F.min(listed).alias("s")) \
        .select("name", "s.*")
    last = registry.agg(F.coalesce(F.max("version"), F.lit(0)).alias("_last"))
    versions = positions(first.select("seeding_id").distinct(), [F.col("seeding_id")], "_place")
    return first.join(versions, "seeding_id").crossJoin(F.broadcast(last)).join(file_rows, "file_path", "left").select(
        "name", (F.col("_last") + F.col("_place")).alias("version"), "seeding_id", "file_path", "dataset_type",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def first_version(datasets: DataFrame) -> DataFrame:
    """The registry as version 0 of its history."""
    return datasets.select("name", F.lit(0).cast("long").alias("version"), F.lit(None).cast("long").alias("seeding_id"),
                           "file_path", "dataset_type", "row_count")


def _ship_by_value() -> None:
    """Send this module's Python task code with the job, so workers need not import the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
