"""Hard negatives: vectors of other labels that come close to an anchor's own neighbours.

Every positive of an anchor asks for the best negatives up to its own score, so the windows
overlap.  The scores of the positives split the scale into disjoint slots.  Blocks of rows keep
the best few per anchor and slot, these are merged, and a window's answer begins with the slot
below its limit and goes on through the lower ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.frames import stored

#: Most anchors and rows that are compared in one piece, and scores held at once.
ANCHORS, ROWS, SCORES = 4_000, 16_000, 4_000_000


def whole_codes(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows with ``codes``, their components as whole numbers, and ``size``, how many there are."""
    known = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & known).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "label", codes.alias("codes"), F.size("embedding").alias("size"))


def scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[tuple, np.ndarray]]:
    """Each anchor with its exact inner products with all ``rows``."""
    codes = [np.stack(side["codes"].to_numpy()).astype(np.int64) for side in (anchors, rows)]
    most = np.prod([float(np.abs(c).max(initial=0)) for c in codes]) * codes[0].shape[1]
    if most < 2 ** 53:  # every sum is then exact in floating point, which is faster
        codes = [c.astype(np.float64) for c in codes]
    step = max(1, SCORES // len(rows))
    entries = anchors.itertuples(index=False)
    for begin in range(0, len(anchors), step):
        for scores in (codes[0][begin:begin + step] @ codes[1].T).astype(np.int64):
            yield next(entries), scores


def highest(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """Those k of ``places`` with the highest scores; of equal scores the first places."""
    if len(places) <= k:
        return places
    own = scores[places]
    least = np.partition(own, -k)[-k]
    above = places[own > least]
    return np.append(above, places[own == least][:k - len(above)])


def meet(anchors: DataFrame, rows: DataFrame, keys: list[str], compare, schema: str) -> DataFrame:
    """Apply ``compare`` to blocks of ``anchors`` and ``rows`` with equal ``keys``, so that all of them meet."""
    blocks = ceil(anchors.count() / ANCHORS) or 1
    row_blocks = ceil(rows.count() / ROWS) or 1
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n)).cast("int")
    left = anchors.withColumn("block", dealt(blocks, "vec_id")).withColumn("row_block", everywhere(row_blocks))
    right = rows.withColumn("row_block", dealt(row_blocks, "row")).withColumn("block", everywhere(blocks))
    keys = [*keys, "block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, schema)


def best(found: DataFrame, k: int, *within: str) -> DataFrame:
    """The k rows with the highest ``score``, then smallest ``other_id``, for each ``within``."""
    order = Window.partitionBy(*within).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def find_positives(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``anchor_id``, ``other_id`` and ``score`` of the k best rows that share an anchor's label."""
    def compare(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows, out = rows.sort_values("vec_id"), []
        ids = rows["vec_id"].to_numpy()
        for anchor, scores in scored(anchors, rows) if len(anchors) and len(rows) else ():
            chosen = highest(scores, np.flatnonzero(ids != anchor.vec_id), k)
            out += [(anchor.vec_id, ids[i], scores[i]) for i in chosen]
        return pd.DataFrame(out, columns=["anchor_id", "other_id", "score"])

    found = meet(anchors, rows, ["size", "label"], compare, "anchor_id long, other_id long, score long")
    return best(found, k, "anchor_id")


def fill_slots(anchors: DataFrame, rows: DataFrame, k: int, least: int) -> DataFrame:
    """The k best rows of other labels for each anchor and slot.

    anchors also have ``limits``, the scores of their positives in ascending order.  A slot is named by
    the limit that ends it and begins above the limit before.
    """
    def compare(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows, out = rows.sort_values("vec_id"), []
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for anchor, scores in scored(anchors, rows) if len(anchors) and len(rows) else ():
            limits = np.asarray(anchor.limits)
            fits = np.flatnonzero((labels != anchor.label) & (ids != anchor.vec_id) & (scores <= limits[-1])
                                  & (100 * scores >= least * limits[0]))
            slots = np.searchsorted(limits, scores[fits])
            for slot in np.unique(slots):
                chosen = highest(scores, fits[slots == slot], k)
                out += [(anchor.vec_id, limits[slot], ids[i], scores[i]) for i in chosen]
        return pd.DataFrame(out, columns=["anchor_id", "slot", "other_id", "score"])

    found = meet(anchors, rows, ["size"], compare, "anchor_id long, slot long, other_id long, score long")
    return best(found, k, "anchor_id", "slot")


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                   scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    vectors: ``vec_id``, ``embedding`` (array of float or double), ``label``; other columns are ignored.
    is_anchor: the rows to mine for, a condition on ``vec_id``; all rows are searched.
    A score is the inner product of components times ``scale``, rounded down, and fits in 64 bits.
    An anchor's ``positives`` are the best other rows of its label.  Each of them gets the best
    ``negatives`` rows of other labels that reach ``least`` percent of its score and do not exceed it;
    ties go to the smaller vec_id.  Rows without vec_id or label, or with a null vector or a null or
    infinite component or one that is not a number take no part.  Vectors meet those of the same length
    only.  Rows that repeat a vec_id are rows of their own, but mine once, and never for themselves.
    """
    rows = stored(whole_codes(vectors, scale))
    anchors = stored(rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "size", "codes")).alias("own"))
                     .select("vec_id", "own.*"))
    near = stored(find_positives(anchors, rows, positives))
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("score")).alias("limits"))
    slots = fill_slots(stored(anchors.join(limits, "vec_id")), rows, negatives, least)
    # a few rows per slot, best first
    merged = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("score")).alias("below"), F.col("other_id").alias("id"), "score"))).alias("found"))
    top = F.slice(F.filter("found", lambda n: n["score"] <= F.col("positive_score")), 1, negatives)
    chosen = F.filter(top, lambda n: n["score"] * 100 >= F.col("positive_score") * least)
    return (near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(merged, "anchor_id").select("*", F.posexplode(chosen).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).cast("long").alias("rank"),
                    F.col("negative.id").alias("negative_id"), "positive_score", F.col("negative.score").alias("negative_score")))
