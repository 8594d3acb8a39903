"""Sharding along a Hilbert curve: documents with similar metadata share a shard.

Length, source and language are quantised to a grid, whose cells a Hilbert curve visits in
an order that keeps neighbours together.  Shards are equal runs of that order, so a filter on
any of the dimensions skips most shards' files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from curata.llm.frames import stored

#: Each dimension has 2 ** BITS steps; three dimensions then make 4,096 cells at any size.
BITS = 4
#: Most rows of a cell that are sorted together: so many, and no more than one in RUN_SHARE of all.
RUN_ROWS, RUN_SHARE = 100_000, 1_000


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points (one row each) with ``bits`` bits a dimension."""
    x = coordinates.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of the sub-cubes, coarse to fine
        high, low = 1 << level, (1 << level) - 1
        for i in range(dims):
            turned = (x[i] & high) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, dims):  # Gray code between the dimensions
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):  # interleave the bits
        for i in range(dims):
            out = out << 1 | (x[i] >> level & 1)
    return out


@pandas_udf(LongType())
def curve_cell(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for columns in parts:
        yield pd.Series(hilbert_index(np.column_stack(columns), BITS))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per row of ``docs`` with its ``shard`` and its place (``slot``) in it.

    docs: ``doc_id``, ``text``, ``source``, ``lang``; all columns go along in ``document``.  Shards hold
    runs of the curve whose row counts differ by one at most.  Also returned: ``size`` (bytes
    of UTF-8 text plus 8), ``text_crc32`` and ``cell``.  A null text is empty; a null source
    or language is a value of its own; repeated rows each get a slot; no rows give no rows.
    """
    top = (1 << BITS) - 1
    text = F.coalesce("text", F.lit(""))
    step = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << BITS))
    log_size = F.least(F.floor(F.log2(F.octet_length(text) + F.lit(1))), F.lit(top))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       curve_cell(step("source"), step("lang"), log_size).alias("cell"), F.struct(*docs.columns).alias("document"))
    draw = F.xxhash64("doc_id", "text_crc32")
    # the documents stay where they are until their runs' places are known
    keys = stored(rows.select("cell", draw.alias("draw")))
    # at most 4,096 rows, whatever the input's size; a cell with many documents is cut into runs by hash
    most = max(1, min(RUN_ROWS, keys.count() // RUN_SHARE))
    cells = F.broadcast(stored(keys.groupBy("cell").agg(F.ceil(F.count("*") / most).alias("runs"))))
    run = lambda drawn: F.pmod(drawn, "runs").alias("run")
    counts = keys.join(cells, "cell").groupBy("cell", run(F.col("draw"))).count()
    # one row for each run, which most of the time holds many documents
    earlier = Window.orderBy("cell", "run").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = stored(counts.select("cell", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"),
                                  F.sum("count").over(whole).alias("total")))
    known = rows.join(cells, "cell").select(*rows.columns, run(draw)).join(starts, ["cell", "run"])
    rank = F.row_number().over(Window.partitionBy("start").orderBy("doc_id", "text_crc32"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")  # of the shard
    return (known.repartitionByRange("start").withColumn("place", F.col("start") + rank - 1)
            .withColumn("shard", F.expr(f"place * {shards} div total").cast("int"))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - first).alias("slot"), "cell", "document"))


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> DataFrame:
    """Write the documents as Parquet with one folder per shard, in curve order, and read them back.

    ``path`` must not exist.  Every row of ``docs`` is written once, whatever its doc_id.
    """
    placed = shard_documents(docs, shards).select("shard", "slot", "cell", "document")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def shard_table(docs: DataFrame, path: str) -> DataFrame:
    """The shard and slot of every document written to ``path``, with the law that the shard sizes follow."""
    text = F.coalesce("document.text", F.lit(""))
    return write_shards(docs, path).select(
        "document.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "cell")
